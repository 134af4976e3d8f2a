"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. A document has a ``doc_id`` and a ``text``; mixing and
sharding also read its ``source``. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
