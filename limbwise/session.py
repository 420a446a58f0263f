"""SparkSession factory with tuned defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader so a restarted stream can reuse previously generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Sorted sample tables have one file per bucket, so window functions can reuse the sort order.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("limbwise").config(
        map={**_DEFAULTS, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
