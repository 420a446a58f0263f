"""Daily counts of distinct samples and profiles, tolerant of late and duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limbwise.functions.numbers import floor_div, single_bit_mask
from limbwise.functions.time import is_in_calendar_range, utc_date
from limbwise.operators.selection import clean_measures, all_not_null
from limbwise.storage.batches import (
    BatchPartitionedTable,
    BucketPartitionedTable,
    day_buckets,
)
from limbwise.streaming.job import StreamJob

_DAY_KEY = ["day", "leg"]
_WORD_KEY = [*_DAY_KEY, "orbit", "word"]
_LEVELS_PER_WORD = 64
_SEEN_SCHEMA = """day date, leg string, orbit long, word long, sample_bits long, temp_bits long,
    lat_min double, lat_max double"""
_DAYS_SCHEMA = """day date, leg string, sample_count long, temp_count long, profile_count long,
    lat_min double, lat_max double"""


class LiveCoverage(StreamJob):
    """Tracks samples as bitmaps in ``seen`` and upserts the affected aggregates into ``days``.

    Duplicates can arrive at any time, so keys can never expire. Deduplicating in streaming state
    would retain one row per sample indefinitely; bitmaps need about one row per profile.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        super().__init__(spark, output)
        self._seen = BatchPartitionedTable(
            spark, f"{self.output}/seen", _SEEN_SCHEMA, day_buckets()
        )
        self._days = BucketPartitionedTable(
            spark, f"{self.output}/days", _DAYS_SCHEMA, day_buckets()
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def absorb(self, samples: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of samples."""
        self._seen.append(_merge_bitmaps(_to_bitmaps(samples)), str(batch_id))
        affected_buckets = self._seen.buckets_of(str(batch_id))
        daily_coverage = (
            _merge_bitmaps(self._seen.read(affected_buckets))
            .groupBy(*_DAY_KEY)
            .agg(
                F.sum(F.bit_count("sample_bits")).alias("sample_count"),
                F.sum(F.bit_count("temp_bits")).alias("temp_count"),
                F.count_distinct("orbit").alias("profile_count"),
                *_latitude_range(),
            )
        )
        self._days.replace(daily_coverage, affected_buckets)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)


def _to_bitmaps(samples: DataFrame) -> DataFrame:
    level_mask = single_bit_mask(F.pmod("level", _LEVELS_PER_WORD))
    return clean_measures(samples.filter(is_in_calendar_range())).withColumns(
        {
            "day": utc_date(),
            "word": floor_div("level", _LEVELS_PER_WORD),
            "sample_bits": level_mask,
            "temp_bits": F.when(all_not_null("temp"), level_mask).otherwise(0),
            "lat_min": F.col("lat"),
            "lat_max": F.col("lat"),
        }
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    bitmap_aggs = [F.bit_or(name).alias(name) for name in ("sample_bits", "temp_bits")]
    return bitmaps.groupBy(*_WORD_KEY).agg(*bitmap_aggs, *_latitude_range())


def _latitude_range() -> list[Column]:
    return [F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max")]
