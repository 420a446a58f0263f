"""A persistent sample table that upserts deliveries of reprocessed and new profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.operators.levels import flatten
from limbwise.operators.revisions import DELIVERY_PRECEDENCE, get_latest_deliveries
from limbwise.operators.selection import all_not_null
from limbwise.schema import MEASURES, PROFILE_FEED, PROFILE_KEY, SAMPLE_KEY
from limbwise.storage.batches import BatchPartitionedTable, BatchName
from limbwise.stores.profile_table import VersionedSamples

_COLUMNS = (*SAMPLE_KEY, "revision", *MEASURES)


class RevisedSamples:
    """The merged ``samples``, their ``versions``, and a ``quarantine`` of deliveries with null keys.

    Every row carries its delivery metadata, so the result is unaffected by the order, batching or
    duplication of deliveries. A merge appends only its own rows; ``publish`` then rewrites the
    affected partitions of ``samples`` once for any number of merges.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._samples = VersionedSamples(spark, path, DELIVERY_PRECEDENCE, seeded=True)
        self._quarantine = BatchPartitionedTable(
            spark, f"{path}/quarantine", PROFILE_FEED.toDDL()
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed batches yet."""
        return not self._samples.versions.names()

    def initialise(
        self, samples: DataFrame, batch: BatchName = "initial samples"
    ) -> None:
        """Seed the table with distinct samples, which any delivery or later seed supersedes."""
        null_precedence = {
            name: F.lit(None).cast(data_type)
            for name, data_type in DELIVERY_PRECEDENCE.items()
        }
        self._samples.versions.offer(samples.withColumns(null_precedence), batch)

    def merge(self, deliveries: DataFrame, batch: str) -> None:
        """Upsert whole profiles. The batch is applied atomically."""
        self._quarantine.append(deliveries.filter(~all_not_null(*PROFILE_KEY)), batch)
        self._samples.versions.offer(
            flatten(get_latest_deliveries(deliveries), keep_empty=True), batch
        )

    def read(self) -> DataFrame:
        """Return the latest samples across all merges, with their source ``revision``."""
        return self._samples.newest().select(*_COLUMNS)

    def publish(self) -> DataFrame:
        """Update the published ``samples`` table to match ``read``, and return its rows."""
        self._samples.publish()
        return self._samples.published().select(*_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the deliveries quarantined for a null orbit or leg."""
        return self._quarantine.read()
