"""Streaming job that updates sliding orbit windows, handling late and out-of-order orbits."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.functions.moments import MOMENTS_SCHEMA, STATISTICS_SCHEMA
from limbwise.operators.orbit_windows import (
    compute_orbit_moments,
    compute_sliding_profiles,
)
from limbwise.operators.selection import clean_measures
from limbwise.operators.summaries import filter_by_min_count
from limbwise.settings import BUCKET_ORBITS, require_positive
from limbwise.storage.batches import (
    BUCKET_COUNT,
    BatchPartitionedTable,
    BucketPartitionedTable,
    orbit_buckets,
)
from limbwise.streaming.job import StreamJob

_ORBITS_SCHEMA = f"orbit long, leg string, bin int, {MOMENTS_SCHEMA}"
_WINDOWS_SCHEMA = f"leg string, anchor long, bin int, {STATISTICS_SCHEMA}"


class LiveWindows(StreamJob):
    """Appends per-orbit partial aggregates to ``orbits`` and upserts the affected ``windows``.

    Any orbit may still change, so the aggregates are stored in a table, not in streaming state.
    Each micro-batch recomputes the buckets it writes to and those whose windows overlap them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        width: int = 20,
        axis: Axis = ALTITUDE_2KM,
        min_count: int = 10,
    ) -> None:
        require_positive(width=width)
        super().__init__(spark, output)
        by_orbit = orbit_buckets(spark)
        by_anchor = orbit_buckets(spark, "anchor")
        self._orbits = BatchPartitionedTable(
            spark, f"{self.output}/orbits", _ORBITS_SCHEMA, by_orbit
        )
        self._windows = BucketPartitionedTable(
            spark, f"{self.output}/windows", _WINDOWS_SCHEMA, by_anchor
        )
        self._reach = math.ceil((width - 1) / BUCKET_ORBITS.get(spark))
        self._width = width
        self._axis = axis
        self._min_count = min_count

    def read(self) -> DataFrame:
        return self._windows.read()

    def absorb(self, samples: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of samples."""
        self._orbits.append(
            compute_orbit_moments(clean_measures(samples), self._axis), str(batch_id)
        )
        affected_buckets = _shift_buckets(
            self._orbits.buckets_of(str(batch_id)), range(-self._reach, 1)
        )
        orbit_moments = self._orbits.read(
            _shift_buckets(affected_buckets, range(self._reach + 1))
        )
        windows = filter_by_min_count(
            compute_sliding_profiles(orbit_moments, self._width), self._min_count
        )
        self._windows.replace(windows, affected_buckets)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)


def _shift_buckets(buckets: Iterable[int], offsets: range) -> set[int]:
    return {
        (bucket + offset) % BUCKET_COUNT for bucket in buckets for offset in offsets
    }
