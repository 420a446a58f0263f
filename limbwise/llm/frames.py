"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.llm.arrays import slice_by_bytes
from limbwise.settings import MAX_TASKS

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def wrap_in_struct(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes with temporary columns."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unwrap_struct(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo ``wrap_in_struct`` and add result columns, replacing input columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    # In a single projection, a reference to a temporary column could resolve to an input column.
    result_df = df.select("row", *_alias_columns(result_columns))
    return result_df.select(
        *[F.col("row")[name].alias(name) for name in names], *result_columns
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, in slices of about ``slice_bytes``."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not rerun it for each use of its result.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(text_or_empty())


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark defaults to 64 MB, and each task holds several copies of a batch, all off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4000000b")


def get_num_partitions(spark: SparkSession, work_units: int) -> int:
    """Return a partition count of one per work unit, capped at ``MAX_TASKS`` to bound shuffles."""
    return min(work_units, MAX_TASKS.get(spark))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a factory; return a getter that calls it once per Python worker, not per task."""
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows.

    A pre-filter reduces the table to a few times that size, so the cost of the final selection is
    independent of the number of partitions.
    """
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(2**52)) / 2**52
    candidates = df.filter(hash_fraction < 4 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(hash_fraction, *df.columns).limit(max_rows)


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, each with a unique ``doc_id`` and a ``label`` of 0 or 1.

    Null ids, other labels and ids with conflicting labels are excluded.
    """
    label = F.col("label").cast("int")
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    return bounded_sample(consistent_labels.drop("highest"), max_rows)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
