"""A Spark session tuned for the label jobs.

Results never depend on these settings: every job also runs on a caller-provided session. The jobs
themselves apply `JOIN_SETTINGS` and `STREAM_SETTINGS`, but only for keys that are not already set.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Let adaptive query execution choose join strategies and split skewed joins from runtime statistics.
JOIN_SETTINGS = {
    # One job or upload can account for much of a table. Fixing that skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a hash join if all partitions of one side are this small, else sort-merge, which can spill.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Ids and paths compress so well that estimates from file size would cause oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "5",
}

# The change feed's streaming state has no TTL, so keep it on disk in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One export generates more classes than the default codegen cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Omit the stage id from class names so that identical code is compiled and optimized only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Every sort, aggregate and hash table zeroes a whole memory page, by default up to 64 MB.
    "spark.buffer.pageSize": "2m",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # An application has one user, and isolated class loaders would each recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "labelyard",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Return a session with `SETTINGS`, overridden by `settings`.

    With `hive`, jobs register their tables in the Hive metastore, so they persist across sessions.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each of `settings` unless the session or cluster configuration already sets it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def at_least_partitions(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Use at least `n_partitions` initial shuffle partitions in a block. Spark coalesces small ones.

    An explicitly configured initial partition count is not overridden.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    has_enough_partitions = n_partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    if has_enough_partitions or spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, n_partitions)
    try:
        yield
    finally:
        spark.conf.unset(key)
