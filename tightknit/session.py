"""SparkSession helpers with defaults tuned for graph jobs. Operators work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Iterative jobs repeatedly build the same expressions and run the same generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Edges are small but expensive to process, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def get_session(
    app_name: str = "tightknit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and directories come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map=_STARTUP_CONFIG | dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_RUNTIME_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
