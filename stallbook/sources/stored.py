"""Job outputs stored as plain tables at fixed paths, with crash-safe overwrites.

Each write is staged next to the table. Once it is complete, a manifest records what it adds and
what it replaces, and the directories are swapped by renaming::

    purchase_ledger/refym=201807/part-....parquet                 the table, readable by any tool
    purchase_ledger/refym=201808/part-....parquet
    _history/purchase_ledger/v00000002/_manifest.json
    _history/purchase_ledger/v00000002/replaced/refym=201808/...  the previous August partition

A failure before the manifest is written leaves the table unchanged; after that, the next access
completes the renames. Unchanged partitions are left in place, so a rerun adds no data to the
history. Data from earlier runs is never deleted. Each output supports one writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.sources import files
from stallbook.sources.files import TemporaryFolder
from stallbook.sources.versions import Versions

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
_SUCCESS = "_SUCCESS"
_IN_PLACE = "_in_place"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Values may contain line breaks, so files aren't splittable across tasks: limit their size.
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": 1_000_000},
    # IDs make up most of a table, and Snappy compresses them poorly.
    "parquet": {"compression": "zstd"},
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is something else, so use a sentinel built with Unicode noncharacters.
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\ufdd0null\ufdd0"}
}


class StoredTable:
    """A Parquet, CSV or JSON table at ``root``. Writes may attach lineage metadata as ``note``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_dir: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self._partition_by = partition_by
        self._format = file_format
        self._versions = Versions(spark, history_dir)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._settled() is not None

    def note(self) -> dict:
        """Return the metadata attached to the last committed write."""
        return (self._settled() or {}).get("note", {})

    def read(self) -> DataFrame:
        """Read the current table using the schema it was written with."""
        manifest = self._settled()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been stored at {self.root}")
        return self._load(self.root, manifest["layout"])

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current table, or return an empty DataFrame if nothing is committed yet."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def write(
        self, df: DataFrame, note: dict | None = None, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by the partition column.
        """
        manifest = self._settled()
        staging = self._draft(df, gathered)
        layout = self._layout(df)
        if manifest and manifest["layout"] == layout:
            self._swap(staging, self._changed_parts(staging.path, layout), layout, note)
        else:
            self._swap(staging, [_UNPARTITIONED], layout, note)
        return self._load(self.root, layout)

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append ``df`` to the table."""
        staging = self._draft(df)
        partition_glob = "*=*/" if self._partition_by else ""
        added = files.glob_relative_paths(
            self.spark, staging.path, f"{partition_glob}part-*"
        )
        self._swap(
            staging,
            added if self.exists() else [_UNPARTITIONED],
            self._layout(df),
            note,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable[str | None],
        note: dict | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any that end up empty."""
        partitions = list(map(self._partition, partition_values))
        self._swap(self._draft(df, gathered), partitions, self._layout(df), note)

    def replace_where(
        self, condition: Column, df: DataFrame, note: dict | None = None
    ) -> None:
        """Replace the rows matching ``condition`` with ``df``, rewriting the whole table."""
        merged = self.read().filter(~condition.eqNullSafe(True)).unionByName(df)
        self._swap(self._draft(merged), [_UNPARTITIONED], self._layout(merged), note)

    def _partition(self, value: str | None) -> str:
        return f"{self._partition_by}={value or _NULL_PARTITION}"

    def _layout(self, df: DataFrame) -> dict:
        schema = df.schema.toNullable().jsonValue()
        return {
            "format": self._format,
            "partition_by": self._partition_by,
            "schema": schema,
        }

    def _load(self, path: str, layout: dict) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        options = _READ_OPTIONS.get(layout["format"])
        df = self.spark.read.load(path, layout["format"], schema, **options or {})
        return df.select(*schema.names) if layout["partition_by"] else df

    def _draft(self, df: DataFrame, gathered: bool = False) -> TemporaryFolder:
        if not self.exists() and files.exists(self.spark, self.root):
            raise FileExistsError(
                f"{self.root} exists, but no job has stored a table there"
            )
        version_dir = f"{self._versions.root}/{self._versions.next_name()}"
        staging = TemporaryFolder(self.spark, f"{version_dir}/draft")
        if self._partition_by and not gathered:
            # Rebalance to avoid small files while still splitting large partitions.
            df = df.hint("rebalance", self._partition_by)
        options = _WRITE_OPTIONS.get(self._format, {})
        df.write.save(
            staging.path, self._format, "append", self._partition_by, **options
        )
        return staging

    def _changed_parts(self, staging_path: str, layout: dict) -> list[str]:
        """Return the partitions (or the unpartitioned table) that differ from the staged data."""

        def compute_checksums(path: str) -> set[tuple]:
            df = self._load(path, layout)
            cols = [df[index] for index in range(len(df.columns))]
            row_hash = F.xxhash64(*cols, *(col.isNull() for col in cols)).cast(
                "decimal(38)"
            )
            partition = (
                F.col(self._partition_by)
                if self._partition_by
                else F.lit(_UNPARTITIONED)
            )
            return set(
                df.groupBy(partition).agg(F.count("*"), F.sum(row_hash)).collect()
            )

        changed = {
            key
            for key, _, _ in compute_checksums(self.root)
            ^ compute_checksums(staging_path)
        }
        return sorted(map(self._partition, changed) if self._partition_by else changed)

    def _swap(
        self,
        staging: TemporaryFolder,
        paths: Sequence[str],
        layout: dict,
        note: dict | None,
    ) -> None:
        """Commit the staged ``paths`` and swap them into the table, with the success marker last."""
        if paths and _UNPARTITIONED not in paths:
            paths = [*paths, _SUCCESS]
        added, replaced = (
            [path for path in paths if files.exists(self.spark, f"{folder}/{path}")]
            for folder in (staging.path, self.root)
        )
        staging.keep()
        version = staging.path.split("/")[-2]
        note = note or {}
        self._versions.publish(
            version, added=added, replaced=replaced, layout=layout, note=note
        )
        self._settled()
        staging.remove()

    def _settled(self) -> dict | None:
        """Complete any pending renames and return the latest manifest, if the table exists."""
        manifest = self._versions.current()
        if manifest is None:
            return None
        version_dir = f"{self._versions.root}/{manifest['version']}"
        if not files.exists(self.spark, f"{version_dir}/{_IN_PLACE}"):
            for path in reversed(manifest["replaced"]):
                files.move_once(
                    self.spark, f"{self.root}/{path}", f"{version_dir}/replaced/{path}"
                )
            for path in manifest["added"]:
                files.move_once(
                    self.spark, f"{version_dir}/draft/{path}", f"{self.root}/{path}"
                )
            files.write_text(self.spark, f"{version_dir}/{_IN_PLACE}", "")
        return manifest if files.exists(self.spark, self.root) else None
