"""Helpers for reading corpus tables, staging intermediate results and preserving input columns."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import SHUFFLE_PARTITIONS, apply_defaults
from stallbook.sources.scratch import staged

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def text_bytes(docs: DataFrame, row_overhead: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus ``row_overhead`` bytes per row."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    return docs.agg(F.sum(size)).first()[0] or 0


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames in shared storage until the context exits.

    Staged tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    previous_setting = apply_defaults(spark).conf.get(_SHUFFLE_CLEANUP)
    with ExitStack() as stack:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP, previous_setting)
        yield lambda df: stack.enter_context(staged(spark, df))


def row_key() -> Column:
    """Return a hash of id and text that distinguishes documents with null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def document_join_key() -> Column:
    """Combine ``doc_id`` and ``row_key`` into a null-safe join key."""
    return F.struct("doc_id", "row_key").alias("identity")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id`` and ``row_key``."""
    keyed = docs.select(pack_row(), "doc_id", row_key()).select(
        "row", document_join_key()
    )
    return unpack_row(
        keyed.join(excluded.select(document_join_key()), "identity", "left_anti")
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``extra_cols``, replacing columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols),
        *(value.alias(name) for name, value in extra_cols.items()),
    )
