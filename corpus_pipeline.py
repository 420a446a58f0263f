"""Convert a raw corpus to packed training sequences in five stages of ``limbwise.llm`` operators.

Each stage takes a Spark session, the full output of the previous stage, and the source directory.
All but the last preserve their input columns. Null texts are treated as empty, ids may be null or
duplicated, other columns may have any name, and an empty corpus produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.llm import queries
from limbwise.llm.exact_dedup import drop_exact_duplicates
from limbwise.llm.frames import wrap_in_struct, unwrap_struct
from limbwise.llm.pii import PiiTagger
from limbwise.llm.quality import RatedCorpus
from limbwise.llm.simhash import drop_near_duplicates
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import replace_folder
from limbwise.storage.workspace import resolve_output_path

_FINISHED = "_FINISHED"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rank, treating identical texts alike. Without labels, keep all rows."""
    return RatedCorpus.fit(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    ).kept()


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (a single row on ties)."""
    return drop_exact_duplicates(docs)


def drop_simhash_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (a single row on ties)."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.SIMHASH_RADIUS
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII without dropping rows, and update ``n_chars`` where the text changes."""
    redacted_df = PiiTagger.fit(docs).redact(wrap_in_struct(docs, text=F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", new_length.otherwise(F.col("row.n_chars")))
    return unwrap_struct(redacted_df.select(row.alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row. Return each chunk with its ids and position in a sequence."""
    # The earlier stages' Python workers are still alive, which leaves less memory for caches.
    return queries.pack_for_training(docs, cache_bytes=16 * 2**20)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_simhash_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the packed chunks.

    Each stage's result is written as Parquet to ``<output>/<stage>`` and read back for the next.
    A rerun with the same source and output resumes after the completed stages, so use a new output
    path when the source data changes. ``output`` defaults to a directory on shared storage.
    """
    output_root = resolve_output_path(spark, output)
    docs = queries.read_documents(spark, sf_dir)
    source = Folder(spark, sf_dir).full_path()
    is_resuming = True
    for stage_name, apply_stage in STAGES:
        folder = Folder(spark, f"{output_root}/{stage_name}")
        is_resuming &= (
            folder.contains(_FINISHED) and folder.read_text(_FINISHED) == source
        )
        if not is_resuming:
            stage_df = apply_stage(spark, docs, sf_dir)
            replace_folder(
                spark, folder.path, partial(_write_stage_output, stage_df, source)
            )
        docs = spark.read.parquet(folder.path)
    return docs


def _write_stage_output(rows: DataFrame, source: str, folder: Folder) -> None:
    rows.write.parquet(folder.path, mode="append")
    folder.write_text(_FINISHED, source)
