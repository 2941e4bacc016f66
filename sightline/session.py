"""SparkSession defaults tuned for large runs. The jobs also work in any other session."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every ID seen, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Streaming and iterative jobs rerun the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def session_builder(name: str = "sightline") -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resource sizes."""
    return SparkSession.builder.appName(name).config(map=_DEFAULT_CONFIG)
