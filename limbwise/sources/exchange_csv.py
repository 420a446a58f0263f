"""The exchange CSV format: the nine measures, then ``orbit``, ``inout`` and ``datetime``.

External exports contain truncated lines, repeated headers and overflowed numbers. Spark's CSV
reader would silently trim, unquote or null many of those, so the files are read as text lines and
validated field by field against the declared schema.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from limbwise.functions.numbers import missing_last
from limbwise.functions.time import utc_datetime
from limbwise.operators.ordering import with_position
from limbwise.operators.selection import clean_measures
from limbwise.operators.skew import join_lookup
from limbwise.schema import MEASURES, PROFILE_KEY, SAMPLE_KEY, schema_of
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import cached, stage

_LOG = logging.getLogger(__name__)

EXCHANGE_SCHEMA = schema_of(
    **dict.fromkeys(MEASURES, DoubleType()),
    orbit=LongType(),
    inout=StringType(),
    datetime=TimestampNTZType(),
)
HEADER = ",".join(EXCHANGE_SCHEMA.names)

# The grammar of a data line. Possessive quantifiers keep matching linear on very long lines.
_NUMBER = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|nan|-?inf)?"
)
_MEASURE_FIELDS = rf"\A(?:{_NUMBER},){{{len(MEASURES)}}}"
_KEY_FIELDS = r"[0-9]{1,18},[io],"
_DATETIME_FIELD = r"(?:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"


def to_exchange_format(samples: DataFrame) -> DataFrame:
    """Convert samples to the exchange schema."""
    return samples.select(
        *MEASURES,
        "orbit",
        F.col("leg").alias("inout"),
        utc_datetime().alias("datetime"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``file_name``, ``line_no`` and ``line``. Large files are read in parallel."""
    block_key = ["file_name", "block_start"]
    # Row IDs are consecutive within a file block, so line numbers can be derived without a sort.
    # Stage them because a second scan might split the files differently.
    lines = stage(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = blocks.select(
        *block_key, (last_line_no - F.col("last_id")).alias("shift")
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return join_lookup(lines, offsets, block_key).select("file_name", line_no, "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and parse each remaining line into typed fields or a rejection ``reason``."""
    fields = F.col("_fields")
    typed_columns = [
        F.get(fields, position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(EXCHANGE_SCHEMA)
    ]
    parsed = (
        lines.filter(F.col("line") != HEADER)
        .withColumn("_fields", F.split("line", ","))
        .select(
            "file_name",
            "line_no",
            "line",
            _rejection_reason().alias("reason"),
            *typed_columns,
        )
    )
    return clean_measures(parsed).withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as samples, without a ``level`` column."""
    return parsed.filter(F.isnull("reason")).select(
        "orbit", F.col("inout").alias("leg"), *MEASURES, "datetime"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, reason, field count and raw text of each rejected line."""
    return parsed.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", _field_count().alias("field_count"), "line"
    )


@contextmanager
def screened_lines(lines: DataFrame, quarantine: str) -> Iterator[DataFrame]:
    """Parse lines once, write rejected lines to ``quarantine`` and yield the valid samples."""
    with cached(parse_lines(lines)) as parsed:
        if rejected_count := publish(rejected_lines(parsed), quarantine).count():
            _LOG.warning("%d lines were rejected; see %s", rejected_count, quarantine)
        yield select_valid_rows(parsed)


def with_levels(samples: DataFrame) -> DataFrame:
    """Derive ``level``, which the format lacks, by numbering each profile's rows by altitude.

    The remaining fields break ties from left to right. The order is ascending, with nulls last.
    """
    sort_keys = [*map(missing_last, MEASURES), F.isnull("datetime"), "datetime"]
    numbered = with_position(samples, PROFILE_KEY, sort_keys, "level")
    return numbered.select(*SAMPLE_KEY, *MEASURES, "datetime")


def _field_count() -> Column:
    return F.size(F.split("line", ","))


def _rejection_reason() -> Column:
    """Return a line's first validation error. Valid lines, the common case, run only one regex."""
    line = F.col("line")
    datetime = F.substring_index(line, ",", -1)
    is_valid_datetime = (datetime == "") | datetime.try_cast(
        "timestamp_ntz"
    ).isNotNull()
    return (
        F.when(
            line.rlike(_MEASURE_FIELDS + _KEY_FIELDS + _DATETIME_FIELD)
            & is_valid_datetime,
            None,
        )
        .when(line == "", "blank")
        .when(_field_count() != len(EXCHANGE_SCHEMA), "field_count")
        .when(~line.rlike(_MEASURE_FIELDS), "bad_number")
        .when(~line.rlike(_MEASURE_FIELDS + _KEY_FIELDS), "bad_key")
        .otherwise("bad_datetime")
    )
