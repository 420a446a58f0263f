"""Versioned tables that resolve each profile to its latest version regardless of arrival order."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.numbers import all_of
from limbwise.operators.revisions import get_latest_versions
from limbwise.operators.selection import all_not_null
from limbwise.schema import SAMPLE_COLUMNS
from limbwise.storage.batches import (
    BatchPartitionedTable,
    BatchName,
    BucketPartitionedTable,
    orbit_buckets,
)

_PUBLISHED = "_PUBLISHED"


class ProfileVersions(BatchPartitionedTable):
    """Full version history, ranked by ``precedence`` (nulls lowest) and then by ``arrival``.

    A ``seeded`` table may start with a large batch whose precedence columns are null. That batch
    cannot supersede anything, so its files are skipped when scanning for revised profiles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        precedence: Sequence[str] = (),
        *,
        seeded: bool = False,
    ) -> None:
        super().__init__(spark, path, f"{columns}, arrival long", orbit_buckets(spark))
        self._precedence = [*precedence, "arrival"]
        is_seed = all_of(map(F.isnull, precedence)) & (F.col("arrival") == 0)
        self._is_seed = is_seed if seeded else None

    def offer(self, df: DataFrame, batch: BatchName) -> None:
        """Append a batch containing one version per profile, without rewriting existing rows.

        An empty version needs a tombstone row so that it supersedes older versions, including
        those that arrive later.
        """
        self.append(df.withColumn("arrival", F.lit(len(self.names()))), batch)

    def newest(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return each profile's highest-ranking version, optionally pruning to ``buckets``."""
        versions = self.read(buckets).withColumn(
            "precedence", F.struct(*self._precedence)
        )
        return get_latest_versions(versions, self._is_seed).drop(
            "precedence", "arrival"
        )


class VersionedSamples:
    """A ``versions`` history table and a ``samples`` table with each profile's latest version.

    ``provenance`` maps the columns identifying a version's source to their types, in precedence
    order. An empty version is a row with a null level. See ``ProfileVersions`` for ``seeded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        provenance: Mapping[str, str],
        *,
        seeded: bool = False,
    ) -> None:
        columns = ", ".join([SAMPLE_COLUMNS, *map(" ".join, provenance.items())])
        self.versions = ProfileVersions(
            spark, f"{path}/versions", columns, list(provenance), seeded=seeded
        )
        self._samples = BucketPartitionedTable(
            spark, f"{path}/samples", columns, orbit_buckets(spark)
        )

    def newest(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest samples across all batches, including unpublished ones."""
        return self.versions.newest(buckets).filter(all_not_null("level"))

    def publish(self, batches: Collection[str] | None = None) -> None:
        """Rewrite the stale ``samples`` buckets for the given batches (all batches by default)."""
        versions = self.versions
        batches = versions.names() if batches is None else batches
        if unpublished := [
            batch
            for batch in batches
            if not versions.folder(batch).contains(_PUBLISHED)
        ]:
            buckets = set().union(*map(versions.buckets_of, unpublished))
            self._samples.replace(self.newest(buckets), buckets)
            for batch in unpublished:
                versions.folder(batch).touch(_PUBLISHED)

    def published(self) -> DataFrame:
        """Read the published ``samples`` table as external readers see it."""
        return self._samples.read()
