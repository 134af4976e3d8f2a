"""Readers for source tables stored as Parquet, CSV or Spark catalog tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from stallbook.session import apply_defaults
from stallbook.sources import files
from stallbook.sources.landing import CSV_FILES_AT_ANY_DEPTH, read_lines, scan_lines
from stallbook.sources.schemas import SCHEMAS

# Prefix a Spark catalog database name with this to use it in place of a source folder.
DATABASE_PREFIX = "database:"

# Quotes are escaped by doubling. A file whose header differs from its table's fails the job.
_CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}

# Internal table names mapped to export names, where they differ. Exports may also add a prefix.
_EXPORT_NAMES = {
    "shop_orders": "orders",
    "shop_customers": "customers",
    "category_translation": "category_name_translation",
}


class SourceError(ValueError):
    """A source table is missing, ambiguous or lacks a column."""


@dataclass(frozen=True)
class _Location:
    """A file path and format, or a Spark catalog table name if ``file_format`` is None."""

    path: str
    file_format: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType | None = None,
    ) -> DataFrame:
        if self.file_format:
            return reader.load(self.path, self.file_format, schema, **self.options)
        return reader.table(self.path).to(schema) if schema else reader.table(self.path)


def _table_property(name: str) -> cached_property:
    return cached_property(lambda sources: sources.table(name))


class Sources:
    """The source tables under ``folder``, each read with its declared schema.

    A table resolves to ``<name>.parquet``, either a file or a folder. The fallback is CSV files
    with headers: those in a ``<name>.csv`` folder, or those found recursively by name, such as
    ``sellers.csv``, ``sellers_dataset_2.csv`` or ``acme_sellers_dataset.csv``. CSV columns are
    matched by name, extra columns are ignored, and values that fail to parse become null.

    If ``folder`` is ``database:shop``, tables resolve to ``shop.<name>`` in the Spark catalog.
    """

    orders = _table_property("shop_orders")
    items = _table_property("order_items")
    sellers = _table_property("sellers")
    customers = _table_property("shop_customers")
    products = _table_property("products")
    translations = _table_property("category_translation")
    points = _table_property("geolocation")
    updates = _table_property("order_updates")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._is_database = self.folder.startswith(DATABASE_PREFIX)

    @cached_property
    def lines(self) -> DataFrame:
        """Raw landing file lines from the source_lines table, falling back to the folder itself."""
        if self._is_database or self.has("source_lines"):
            return self.table("source_lines")
        return read_lines(self.spark, self.folder)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists."""
        return self._find(name) is not None

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return self._load(self.spark.read, name, self._locate(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table ``name`` as a stream that picks up new files as they arrive."""
        location = self._locate(name)
        if location.file_format and not files.is_folder(self.spark, location.path):
            # The file stream source accepts a folder or a glob, but not a single file path.
            location = _Location(f"{self.folder}/{{{name}.parquet}}", "parquet")
        return self._load(self._stream_reader(files_per_batch), name, location)

    def stream_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream raw lines from the folder's CSV files as they arrive, using ``scan_lines``."""
        return scan_lines(self._stream_reader(files_per_batch), self.folder)

    def register_views(self) -> None:
        """Register each available table as a temp view of the same name."""
        for name in filter(self.has, SCHEMAS):
            self.table(name).createOrReplaceTempView(name)

    def verify(self, *names: str) -> None:
        """Raise ``SourceError`` unless these tables exist and have all their declared columns.

        Spark reads a missing Parquet column as null, and those nulls must not reach a core table.
        """
        validate_columns = inheritable_thread_target(self.spark)(self._checked_columns)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    validate_columns, names, [self._locate(name) for name in names]
                )
            )

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        if self._is_database:
            # Writes produce new file names. A table with no input files always counts as changed.
            paths = [sorted(self.table(name).inputFiles()) or uuid4() for name in names]
            return sha256(repr(paths).encode()).hexdigest()
        listings = [
            self.spark.read.load(
                location.path, "binaryFile", **location.options
            ).select(F.xxhash64("path", "length", "modificationTime").alias("stamp"))
            for location in map(self._locate, names)
        ]
        file_hashes = reduce(DataFrame.union, listings)
        file_count, checksum = file_hashes.agg(F.count("*"), F.bit_xor("stamp")).first()
        return f"{file_count}:{checksum}"

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, location: _Location
    ) -> DataFrame:
        read_schema = schema = SCHEMAS[name]
        if location.file_format == "csv":
            read_schema = StructType(
                [
                    (
                        schema[column]
                        if column in schema.names
                        else StructField(column, StringType())
                    )
                    for column in self._checked_columns(name, location)
                ]
            )
        return location.load(reader, read_schema).select(*schema.names)

    def _checked_columns(self, name: str, location: _Location) -> list[str]:
        actual_columns = [
            column.lower() for column in location.load(self.spark.read).columns
        ]
        missing = [
            column for column in SCHEMAS[name].names if column not in actual_columns
        ]
        if missing:
            raise SourceError(
                f"{name} in {self.folder} lacks the columns {', '.join(missing)}"
            )
        return actual_columns

    def _locate(self, name: str) -> _Location:
        location = self._find(name)
        if location is None:
            raise SourceError(
                f"{self.folder} holds no Parquet table or CSV file for {name}"
            )
        return location

    def _find(self, name: str) -> _Location | None:
        if self._is_database:
            table = f"{self.folder.removeprefix(DATABASE_PREFIX)}.{name}"
            return _Location(table) if self.spark.catalog.tableExists(table) else None
        stem = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{stem}.parquet"):
            return _Location(f"{stem}.parquet", "parquet")
        if files.is_folder(self.spark, f"{stem}.csv"):
            return _Location(f"{stem}.csv", "csv", _CSV_OPTIONS)
        return self._find_csv_files(name)

    def _find_csv_files(self, name: str) -> _Location | None:
        suffix = f"_{_EXPORT_NAMES.get(name, name)}"
        suffix_matches = sorted(
            view for view in self._csv_views if f"_{view}".endswith(suffix)
        )
        matches = [name] if name in self._csv_views else suffix_matches
        if not matches:
            return None
        if len(matches) > 1:
            raise SourceError(
                f"{name} in {self.folder} could be any of {', '.join(matches)}"
            )
        glob_options = {
            **CSV_FILES_AT_ANY_DEPTH,
            "pathGlobFilter": f"{matches[0]}{{.csv,_dataset*.csv}}",
        }
        return _Location(self.folder, "csv", {**_CSV_OPTIONS, **glob_options})

    @cached_property
    def _csv_views(self) -> set[str]:
        if not files.is_folder(self.spark, self.folder):
            raise SourceError(f"{self.folder} is not a folder")
        listing = self.spark.read.load(
            self.folder, "binaryFile", **CSV_FILES_AT_ANY_DEPTH
        )
        file_names = {unquote(path.rpartition("/")[2]) for path in listing.inputFiles()}
        return {
            name.partition(".csv")[0].partition("_dataset")[0] for name in file_names
        }
