"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "sen", "dor", "ña", "vi", "ul", "ber", "o")
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "row",
    "key",
    "rank",
    "count",
    "part",
    "origin",
    "serial",
    "offset",
    "start",
    "digest",
    "place",
    "winner",
    "label",
    "Score",
    "shard",
    "text_id",
    "body",
    "ids",
    "pii",
    "fingerprint",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(seed)
    words = []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        ends_sentence = index % 9 == 8 or index == num_words - 1
        words.append(
            (word.title() if index % 9 == 0 else word)
            + (".\n" if ends_sentence else " ")
        )
    return "".join(words).strip()


def make_edge_case_documents() -> list[Document]:
    """Build documents with null or duplicate IDs, null/empty/blank/long text and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_text(1, 120)),
        (None, None),
        (4, generate_text(2, 150)),
        (4, generate_text(2, 150)),
        (5, generate_text(3, 90)),
        (5, generate_text(4, 90)),
        (-6, "Ünï 字字 🙂 ▁ \x00 x"),
        (2**62, generate_text(5, 60_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a corpus DataFrame with extra columns, all ``"mine"``, to test name conflicts."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("mine"))
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``label`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that all conflicting columns are unchanged, except those in ``overwritten``."""
    preserved = [
        name for name in _CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert rows
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert [row[name] for name in preserved] == ["mine"] * len(preserved)
