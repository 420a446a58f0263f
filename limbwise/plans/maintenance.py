"""Jobs that load the input tables into the persistent tables in ``limbwise.stores``.

Batch IDs are derived from a digest of the input. Rerunning a job with the same ``output`` therefore
resumes it if the input is unchanged, and otherwise merges the input as new data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.selection import split_into_batches, split_into_periods
from limbwise.schema import MEASURES, SAMPLE_KEY, SAMPLES
from limbwise.sources.tables import read_profile_feed, read_samples
from limbwise.storage.workspace import resolve_output_path
from limbwise.stores.block_summaries import BlockSummaries
from limbwise.stores.monthly_archive import MonthlyArchive
from limbwise.stores.revised_samples import RevisedSamples
from limbwise.stores.sorted_samples import SortedSamples

# ``monotonically_increasing_id`` starts each task's row IDs at a multiple of this value.
_ROW_IDS_PER_TASK = 2**33


def upsert_profile_revisions(
    spark: SparkSession, source: str, *, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Load the samples into the store, then upsert the feed, replacing entire profiles."""
    store = RevisedSamples(spark, resolve_output_path(spark, output))
    samples = read_samples(spark, source)
    feed = read_profile_feed(spark, source)
    if store.is_new():
        # A new store needs no replay check, so the batch ID can be resolved after the write.
        samples, get_digest = _observe_digest(samples)
        store.initialise(
            deduplicate_samples(samples, MEASURES),
            batch=lambda: f"samples-{get_digest()}",
        )
    else:
        store.initialise(
            deduplicate_samples(samples, MEASURES),
            batch=f"samples-{_compute_digest(samples)}",
        )
    digest = _compute_digest(feed)
    for batch_number, deliveries in enumerate(
        split_into_periods(feed, "delivered_at", batches), 1
    ):
        store.merge(deliveries, batch=f"{digest}-{batch_number}-of-{batches}")
    return store.publish()


def store_sorted_samples(
    spark: SparkSession,
    source: str,
    *,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write deduplicated samples to a bucketed table sorted by profile, and return them.

    Per-profile jobs that use this table as their source avoid shuffling the samples.
    """
    table = SortedSamples(spark, resolve_output_path(spark, output))
    table.write(read_samples(spark, source), buckets)
    return table.read().select(SAMPLES.names)


def monthly_leg_archive(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write samples partitioned by year, month and leg, and return a summary of each partition."""
    archive = MonthlyArchive(spark, resolve_output_path(spark, output))
    archive.write(read_samples(spark, source))
    return archive.inventory()


def incremental_bin_summaries(
    spark: SparkSession,
    source: str,
    *,
    batches: int = 3,
    block_orbits: int = 20,
    axis: Axis = ALTITUDE_2KM,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the stored mean profile for each leg and orbit block.

    Samples are not deduplicated, so pass only new samples to later runs, and resume an
    interrupted run with the same number of ``batches``.
    """
    store = BlockSummaries(
        spark, resolve_output_path(spark, output), axis, block_orbits
    )
    samples = read_samples(spark, source)
    digest = _compute_digest(samples)
    for batch_number, batch in enumerate(
        split_into_batches(samples, SAMPLE_KEY, batches), 1
    ):
        store.add(batch, f"{digest}-{batch_number}-of-{batches}")
    return store.read()


def _compute_digest(rows: DataFrame) -> str:
    """Compute a content digest that is independent of row order and physical location."""
    return _format_digest(
        rows.agg(*_digest_aggregates(F.xxhash64("*"))).first().asDict()
    )


def _observe_digest(rows: DataFrame) -> tuple[DataFrame, Callable[[], str]]:
    """Return the DataFrame with an observation attached, and a callable that returns its digest.

    The digest matches ``_compute_digest``. Request it only after an action has read every row.
    """
    if not rows.take(1):
        # Spark prunes an empty stage from the plan, along with its observation.
        return rows, lambda: _compute_digest(rows)

    # A re-executed task is observed twice, which shows up as a duplicate first-row ID.
    observation = Observation()
    row_id = F.col("_row_id")
    first_ids = F.collect_list(F.when(row_id % _ROW_IDS_PER_TASK == 0, row_id)).alias(
        "first_ids"
    )
    observed = (
        rows.withColumns(
            {"_hash": F.xxhash64("*"), "_row_id": F.monotonically_increasing_id()}
        )
        .observe(observation, *_digest_aggregates(F.col("_hash")), first_ids)
        .select(rows.columns)
    )

    def get_digest() -> str:
        metrics = observation.get
        counted_once = len(metrics["first_ids"]) == len(set(metrics["first_ids"]))
        return _format_digest(metrics) if counted_once else _compute_digest(rows)

    return observed, get_digest


def _digest_aggregates(row_hash: Column) -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.sum(row_hash.cast("decimal(20)")).alias("total"),
    ]


def _format_digest(metrics: dict) -> str:
    return f"{metrics['count']}-{int(metrics['total'] or 0) % 2**64:016x}"
