"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Set to true for skewed sources, where individual orders hold a large share of all items.
SKEWED_ORDERS = "spark.stallbook.outsizedOrders"
# Set to true for feeds where duplicates of individual rows make up a large share of a batch.
HEAVY_DUPLICATES = "spark.stallbook.heavyRepeats"

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Even an empty state store would preallocate 4 MB of disk, and a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_enabled(spark: SparkSession, config_key: str) -> bool:
    """Return whether the given stallbook config flag is enabled in the session."""
    return spark.conf.get(config_key, "false").lower() == "true"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("stallbook")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())
