"""Samples partitioned by UTC year, month and leg, so each month can be processed independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limbwise.functions.time import utc_date, utc_datetime, year_and_month
from limbwise.operators.levels import oversized_profile_salt
from limbwise.schema import SAMPLE_COLUMNS
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import rebalance_for_write, publish, replace_partitions

_PARTITION_COLUMNS = ("year", "month", "leg")
_ARCHIVE_SCHEMA = f"{SAMPLE_COLUMNS}, datetime timestamp_ntz, year int, month int"


class MonthlyArchive:
    """Plain Parquet folders such as ``year=2015/month=2/leg=i``, which any tool can read.

    Each sample lies under its own month. Those without a date lie under year 0, month 0.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)

    def write(self, samples: DataFrame) -> None:
        """Overwrite the entire archive."""
        publish(
            _partition_by_month(samples),
            self._root.path,
            partition_by=_PARTITION_COLUMNS,
        )

    def rewrite_month(self, samples: DataFrame, year: int, month: int) -> None:
        """Overwrite one month with the matching samples, clearing it if there are none."""
        month_df = _partition_by_month(samples).filter(
            (F.col("year") == year) & (F.col("month") == month)
        )
        replace_partitions(
            month_df,
            self._root.path,
            _PARTITION_COLUMNS,
            [{"year": year, "month": month}],
        )

    def read(self) -> DataFrame:
        """Read all samples, with their ``datetime``, ``year`` and ``month``."""
        return self._read_folder("")

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read one month's samples without listing or scanning other partitions."""
        return self._read_folder(f"year={year:d}/month={month:d}")

    def inventory(self) -> DataFrame:
        """Return the row count, orbit coverage and time range for each year, month and leg."""
        return (
            self.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("orbit").alias("orbit_count"),
                F.min("orbit").alias("first_orbit"),
                F.max("orbit").alias("last_orbit"),
                F.min("datetime").alias("first_time"),
                F.max("datetime").alias("last_time"),
            )
        )

    def _read_folder(self, subpath: str) -> DataFrame:
        schema = StructType.fromDDL(_ARCHIVE_SCHEMA)
        root = self._root
        paths = [f"{root.path}/{subpath}"] if root.contains(subpath) else []
        df = (
            self._spark.read.schema(schema)
            .option("basePath", root.path)
            .parquet(*paths)
        )
        # Spark reads an empty partition value back as null, and a leg is never null.
        return df.select(schema.names).fillna({"leg": ""})


def _partition_by_month(samples: DataFrame) -> DataFrame:
    dated_df = samples.withColumns(
        {"datetime": utc_datetime(), **year_and_month(utc_date())}
    )
    filled_df = dated_df.fillna({"year": 0, "month": 0})
    return rebalance_for_write(
        filled_df, *_PARTITION_COLUMNS, oversized_profile_salt(samples.sparkSession)
    )
