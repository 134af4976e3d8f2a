"""Access to the output tables written by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.sources import files
from stallbook.sources.batches import KeyedTable
from stallbook.sources.scratch import scratch_folder
from stallbook.sources.stored import StoredTable


class Outputs:
    """The named outputs under ``folder``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else scratch_folder(spark).path

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> StoredTable:
        """Return the table ``name``, to be written with the given partitioning and file format."""
        history_path = self.path(f"_history/{name}")
        return StoredTable(
            self.spark, self.path(name), history_path, partition_by, file_format
        )

    def keyed_table(
        self, name: str, keys: Sequence[str] = (), schema: StructType | str = ""
    ) -> KeyedTable:
        """Return the streaming upsert table ``name``. Only its writer needs keys and a schema."""
        return KeyedTable(self.spark, self.path(name), keys, schema)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the table ``name``, regardless of which job wrote it."""
        df = self._find(name)
        if df is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path(name)}")
        return df

    def register_views(self) -> None:
        """Register each top-level table as a temp view of the same name."""
        for name in filter(str.isidentifier, files.names(self.spark, self.path("*"))):
            if (df := self._find(name)) is not None:
                df.createOrReplaceTempView(name)

    def _find(self, name: str) -> DataFrame | None:
        if self.table(name).exists():
            return self.table(name).read()
        if self.keyed_table(name).folders():
            return self.keyed_table(name).read()
        # Spark's built-in streaming file sink tracks its files in its own metadata log.
        if files.exists(self.spark, self.path(f"{name}/_spark_metadata")):
            return self.spark.read.parquet(self.path(name))
        return None
