"""Streaming job that updates each leg's mean profile as revisions supersede earlier deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.functions.moments import (
    MOMENTS_SCHEMA,
    merge_moments,
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.operators.binning import with_midpoint
from limbwise.operators.levels import flatten
from limbwise.operators.revisions import DELIVERY_PRECEDENCE, get_latest_deliveries
from limbwise.operators.selection import all_not_null
from limbwise.operators.summaries import filter_by_min_count
from limbwise.schema import PROFILE_KEY
from limbwise.storage.batches import BucketPartitionedTable, orbit_buckets
from limbwise.storage.outputs import publish
from limbwise.stores.profile_table import ProfileVersions
from limbwise.streaming.job import StreamJob

_SUBTOTALS_SCHEMA = f"orbit long, leg string, bin int, {MOMENTS_SCHEMA}"
_CONTRIBUTIONS_SCHEMA = f"{_SUBTOTALS_SCHEMA}, revision int, delivery_id long"


class LiveMeanProfile(StreamJob):
    """Maintains per-profile ``contributions``, per-bucket ``subtotals`` and the final ``summary``.

    Each micro-batch replaces whole contributions and re-aggregates only the affected buckets.
    Nothing is subtracted, so a superseded delivery leaves no residual rounding error. Each
    subtotal is stored under the lowest orbit it covers.
    """

    def __init__(
        self, spark: SparkSession, output: str | None = None, axis: Axis = ALTITUDE_2KM
    ) -> None:
        super().__init__(spark, output)
        self._buckets = orbit_buckets(spark)
        self._contributions = ProfileVersions(
            spark,
            f"{self.output}/contributions",
            _CONTRIBUTIONS_SCHEMA,
            list(DELIVERY_PRECEDENCE),
        )
        self._subtotals = BucketPartitionedTable(
            spark, f"{self.output}/subtotals", _SUBTOTALS_SCHEMA, self._buckets
        )
        self._axis = axis

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/summary")

    def absorb(self, deliveries: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of deliveries."""
        batch_key = str(batch_id)
        self._contributions.offer(self._contributions_of(deliveries), batch_key)
        affected_buckets = self._contributions.buckets_of(batch_key)
        per_bucket = self._contributions.newest(affected_buckets).groupBy(
            self._buckets.value, "leg", "bin"
        )
        first_orbit = F.min("orbit").alias("orbit")
        self._subtotals.replace(
            per_bucket.agg(first_orbit, *merge_moments()), affected_buckets
        )

        subtotals = self._subtotals.read().filter(all_not_null("bin"))
        summary = filter_by_min_count(
            subtotals.groupBy("leg", "bin").agg(*merge_moments_to_statistics()), 1
        )
        publish(with_midpoint(summary, self._axis), f"{self.output}/summary")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)

    def _contributions_of(self, deliveries: DataFrame) -> DataFrame:
        """Compute moments per profile and bin. Profiles with no binned samples get a null bin."""
        version_key = [*PROFILE_KEY, *DELIVERY_PRECEDENCE]
        latest = get_latest_deliveries(
            deliveries.select(*version_key, self._axis.column, "temp")
        )
        samples = flatten(latest, keep_empty=True)
        return samples.groupBy(*version_key, self._axis.index().alias("bin")).agg(
            *aggregate_partial_moments()
        )
