"""SparkSession setup with the configuration the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Joins rely on adaptive execution to split hot keys such as the house account.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds every id seen so far, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stayledger", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session. Master, memory and cluster shuffle partitions come from ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if _needs_local_shuffle_partitions(spark):
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def shuffles_fitted_to_machine(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in a local session with no explicit setting.

    A streaming query keeps the configuration it started with. Adaptive execution cannot coalesce its
    partitions, so by default every micro-batch would open and commit 200 state stores.
    """
    if not _needs_local_shuffle_partitions(spark):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_CONF)


def _needs_local_shuffle_partitions(spark: SparkSession) -> bool:
    is_local = spark.sparkContext.master.startswith("local")
    return is_local and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None
