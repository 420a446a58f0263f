"""Mean profiles per block of orbits, updated incrementally without rereading earlier samples."""

from pyspark.sql import DataFrame, SparkSession

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.functions.moments import (
    MOMENTS_SCHEMA,
    STATISTICS_SCHEMA,
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.functions.numbers import floor_to
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.selection import all_not_null
from limbwise.settings import require_positive
from limbwise.storage.batches import (
    BatchPartitionedTable,
    BucketPartitionedTable,
    orbit_buckets,
)

_SUMMARY_KEY = ("leg", "block", "bin")
_PARTIALS_SCHEMA = f"leg string, block long, bin int, {MOMENTS_SCHEMA}"
_SUMMARY_SCHEMA = (
    f"leg string, block long, bin int, bin_mid double, {STATISTICS_SCHEMA}"
)


class BlockSummaries:
    """Per-batch partial aggregates (``partials``) and their merged totals (``summary``).

    Both are grouped by leg, block and bin. A block is identified by its first orbit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        axis: Axis = ALTITUDE_2KM,
        block_orbits: int = 20,
    ) -> None:
        require_positive(block_orbits=block_orbits)
        buckets = orbit_buckets(spark, "block")
        self._partials = BatchPartitionedTable(
            spark, f"{path}/partials", _PARTIALS_SCHEMA, buckets
        )
        self._summary = BucketPartitionedTable(
            spark, f"{path}/summary", _SUMMARY_SCHEMA, buckets
        )
        self._axis = axis
        self._block_orbits = block_orbits

    def add(self, samples: DataFrame, batch: str) -> None:
        """Merge a batch of samples into the summary. Idempotent for a given batch name."""
        moments = (
            assign_bins(samples.filter(all_not_null("temp")), bin=self._axis)
            .withColumn("block", floor_to("orbit", self._block_orbits))
            .groupBy(*_SUMMARY_KEY)
            .agg(*aggregate_partial_moments())
        )
        self._partials.append(moments, batch)
        affected_buckets = self._partials.buckets_of(batch)
        merged_df = (
            self._partials.read(affected_buckets)
            .groupBy(*_SUMMARY_KEY)
            .agg(*merge_moments_to_statistics())
        )
        self._summary.replace(with_midpoint(merged_df, self._axis), affected_buckets)

    def read(self) -> DataFrame:
        """Return the count, mean and standard deviation of temperature across all batches."""
        return self._summary.read()
