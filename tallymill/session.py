"""Spark session configuration tuned for these jobs. None of these settings affect results."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for wide joins can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A build generates far more classes than the default cache size of 100, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming tables keep state for every account and period, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows the planning of wide marts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "tallymill") -> SparkSession.Builder:
    """Return a builder configured with `SPARK_CONF`. Master, memory and partitions are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
