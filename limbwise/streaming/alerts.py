"""Streaming job that emits one alert per delivered profile containing an unstable level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limbwise.operators.stability import with_unstable_levels
from limbwise.schema import PROFILE_KEY
from limbwise.streaming.job import StreamJob


class InstabilityAlerts(StreamJob):
    """Appends alerts to the ``alerts`` Parquet directory using Spark's exactly-once file sink.

    Duplicates can arrive at any time, so the state store retains delivery IDs indefinitely, but
    only those that raised an alert. Use the RocksDB state store if they exceed executor memory.
    """

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/alerts")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        alerts = with_unstable_levels(stream).select(
            "delivery_id",
            *PROFILE_KEY,
            F.size("unstable").cast("long").alias("unstable_count"),
            F.array_min("unstable.n2").alias("n2_min"),
            F.array_min("unstable.alt_temp").alias("alt_min"),
            F.array_max("unstable.alt_temp").alias("alt_max"),
        )
        deduplicated = alerts.filter(F.col("unstable_count") > 0).dropDuplicates(
            ["delivery_id"]
        )
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.output}/alerts"
        )
