"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# These settings do not affect results. Streaming state never expires, so RocksDB is used to keep it off-heap.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.ui.enabled": "false",
    # Reduce planning and codegen overhead, since streaming and iterative jobs rerun the same small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName("holdlog")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
