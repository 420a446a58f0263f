"""Settings validation, and size limits that affect the execution strategy but never the results."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        require_positive(**{self.key: value})
        return value


# Groups with more rows than this are treated as oversized and split for processing.
MAX_GROUP_ROWS = Limit("spark.limbwise.maxGroupRows", 100_000)

# Approximate maximum rows per task for steps that sort and aggregate whole groups.
TASK_ROWS = Limit("spark.limbwise.taskRows", 500_000)

# Shuffle overhead grows with partition count, so above this cap a task handles several work units.
MAX_TASKS = Limit("spark.limbwise.maxTasks", 100_000)

# A lookup table with more rows than this is shuffled instead of broadcast.
MAX_BROADCAST_ROWS = Limit("spark.limbwise.maxBroadcastRows", 1_000_000)

# Long profiles are processed in chunks of this many consecutive level numbers.
CHUNK_LEVELS = Limit("spark.limbwise.stretchLevels", 4096)

# Consecutive orbit numbers per file bucket in the merge stores and streams.
BUCKET_ORBITS = Limit("spark.limbwise.bucketOrbits", 1000)


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` for the first setting that is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value!r}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(choices)}")
