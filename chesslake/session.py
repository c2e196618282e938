"""SparkSession setup and tuning for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Game files decompress to 10x their size, so use smaller input partitions than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A monthly run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
# Exceeds the number of date partitions in a month, including those of late-arriving games.
_PARALLEL_LISTING_THRESHOLD = 100


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("chesslake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return the ``spark.chesslake.<name>`` setting as an integer, or ``default`` if unset."""
    return int(spark.conf.get(f"spark.chesslake.{name}", str(default)))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tuned_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, list small path sets on the driver and large ones with one task per core.

    By default, Spark launches one task per path once there are more than 32 paths.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return overridden(
        spark,
        {
            f"{_PARTITION_DISCOVERY_PREFIX}.threshold": _PARALLEL_LISTING_THRESHOLD,
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": num_cores,
        },
    )


def parallel_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, spread even small writes over all cores, as file count drives the cost."""
    return overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )
