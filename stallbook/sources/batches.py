"""Idempotent writes for streaming micro-batches, based on the batch ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.sources.buckets import BUCKET, sort_by_bucket, bucket_filter, with_bucket
from stallbook.sources.stored import StoredTable
from stallbook.sources.versions import Versions

# A keyed table is fully compacted once it spans this many version folders.
COMPACT_AFTER = 32

_BATCH_ID = "batch_id"
_TOMBSTONE = "is_removed"


class CheckpointError(RuntimeError):
    """A stream's batch ID is behind its target table's, which indicates a lost checkpoint."""


def is_replayed_batch(table: "StoredTable | KeyedTable", batch_id: int) -> bool:
    """Return whether this batch is a replay. Only the last committed batch is ever replayed."""
    last_batch_id = table.note().get(_BATCH_ID, -1)
    if last_batch_id > batch_id:
        raise CheckpointError(
            f"{table.root} holds batch {last_batch_id}, but its stream is at {batch_id}"
        )
    return last_batch_id == batch_id


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch unless it is being replayed after a restart."""
    if not is_replayed_batch(table, batch_id):
        table.append(batch_df, {_BATCH_ID: batch_id})


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as versioned folders of changes.

    An upsert writes only the changed rows, and reads take each key from its latest batch. Apart
    from periodic compaction, write cost therefore scales with batch size rather than table size.
    Files are never moved, so reads can run concurrently with streaming writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | str,
    ):
        self.spark = spark
        self.root = root
        self._keys = keys
        self._schema = schema
        self._versions = Versions(spark, root)

    def folders(self) -> list[str]:
        """Return the version folders that make up the current snapshot."""
        return (self._versions.current() or {}).get("folders", [])

    def note(self) -> dict:
        """Return the metadata committed with the last batch."""
        return (self._versions.current() or {}).get("note", {})

    def superseded(self) -> list[str]:
        """Return the paths of versions that predate the last compaction and are no longer read."""
        oldest_active = min(self.folders(), default="")
        return [
            f"{self.root}/{name}"
            for name in self._versions.names()
            if name < oldest_active
        ]

    def upsert(
        self,
        batch_df: DataFrame,
        batch_id: int,
        remove_if: Column | bool = False,
        note: dict | None = None,
    ) -> None:
        """Upsert ``batch_df`` by key. Replaying the same batch is idempotent."""
        if (
            not is_replayed_batch(self, batch_id)
            and len(self.folders()) >= COMPACT_AFTER
        ):
            snapshot = self._newest(self._versions.require_current())
            self._add(sort_by_bucket(snapshot), [], self.note())
        metadata_cols = {
            _BATCH_ID: F.lit(batch_id).cast("long"),
            _TOMBSTONE: F.lit(remove_if),
        }
        changes = with_bucket(batch_df.withColumns(metadata_cols), self._keys[0])
        self._add(changes, self.folders(), {**(note or {}), _BATCH_ID: batch_id})

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on leading key columns."""
        manifest = self._versions.current()
        if manifest is None:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self._newest(manifest, matching).drop(_BATCH_ID, _TOMBSTONE, BUCKET)

    def _add(self, df: DataFrame, kept: list[str], note: dict) -> None:
        version = self._versions.next_name()
        df.write.parquet(f"{self.root}/{version}")
        layout = {"keys": self._keys, "schema": df.schema.jsonValue()}
        self._versions.publish(version, folders=[*kept, version], note=note, **layout)

    def _newest(self, manifest: dict, matching: DataFrame | None = None) -> DataFrame:
        keys = manifest["keys"]
        paths = [f"{self.root}/{name}" for name in manifest["folders"]]
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )
        if matching is not None:
            lookup_keys = matching.select(F.struct(*matching.columns).alias("wanted"))
            df = df.filter(bucket_filter(matching, keys[0]))
            df = df.join(
                lookup_keys, F.struct(*matching.columns) == F.col("wanted"), "left_semi"
            )
        if len(paths) > 1:
            # Keys are unique within a folder, so deduplication is only needed across folders.
            row_num = F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc(_BATCH_ID))
            )
            df = df.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")
        return df.filter(~F.col(_TOMBSTONE))
