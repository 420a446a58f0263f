"""Predefined corpus jobs with production settings. Each takes a Spark session and a source.

A source is a directory containing ``documents.parquet`` and, where needed, ``labels``,
``embeddings`` or ``conversations``. The jobs return hashes instead of texts and token ids, which
makes two runs cheap to compare; call the operators directly to get the full data.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.llm.alignment import TokenAligner
from limbwise.llm.exact_dedup import mark_exact_duplicates
from limbwise.llm.frames import text_or_empty
from limbwise.llm.minhash import group_by_jaccard
from limbwise.llm.packing import pack_documents
from limbwise.llm.permutation_index import PermutationIndex
from limbwise.llm.pii import PiiTagger
from limbwise.llm.prefix_trie import build_prefix_trie
from limbwise.llm.quality import RatedCorpus
from limbwise.llm.sentence_pieces import SentencePieceTokenizer
from limbwise.llm.sharding import assign_shards
from limbwise.llm.signatures import MinHash
from limbwise.llm.simhash import group_near_duplicates
from limbwise.llm.substring_dedup import remove_repeats
from limbwise.llm.toxicity import ToxicityModel

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2

_BYTE_PAIRS = "byte_bpe_50k.json"
_SENTENCE_PIECES = "piece_bpe_32k.model"


def hilbert_shards(spark: SparkSession, source: str, *, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot on a Hilbert curve over language, source and size."""
    metadata_df = read_documents(spark, source).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(metadata_df, ["lang", "source", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def find_repeated_substrings(
    spark: SparkSession, source: str, *, min_bytes: int = 400, report_bytes: int = 250
) -> DataFrame:
    """Return repeated-substring statistics and a hash of the deduplicated text per document.

    ``n_repeated`` also counts the bytes in repeats of at least ``report_bytes`` that are too short
    to be removed. The default detects passages as short as about fifty words.
    """
    docs = read_documents(spark, source).select("doc_id", "text")
    size = F.octet_length(text_or_empty()).cast("long")
    zero = F.lit(0).cast("long")
    repeated_bytes = F.aggregate(
        "repeated_spans", zero, lambda acc, s: acc + s["end"] - s["start"]
    )
    return remove_repeats(docs, min_bytes=min_bytes, report_bytes=report_bytes).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        repeated_bytes.alias("n_repeated"),
        (F.size("repeated_spans") > 0).alias("has_repeat"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability. Training excludes the 20% holdout set."""
    docs = read_documents(spark, source)
    model = ToxicityModel.fit(docs, read_training_labels(spark, source, "toxic"))
    return _build_score_report(model.apply(docs, cutoff=0.5))


def find_simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    docs = read_documents(spark, source)
    groups = group_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, radius=SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def find_pii_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern-matched spans."""
    docs = read_documents(spark, source)
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    tagged_df = PiiTagger.fit(docs).find(docs)
    return tagged_df.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def find_nearest_embeddings(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine similarity, searching all embeddings.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return PermutationIndex.build(vectors).search(queries, k)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked_df = mark_exact_duplicates(read_documents(spark, source))
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality; 0.3 or higher passes. Training excludes the 20% holdout set."""
    docs = read_documents(spark, source)
    corpus = RatedCorpus.fit(
        docs, read_training_labels(spark, source, "quality"), ["doc_id"]
    )
    return _build_score_report(corpus.scored(cutoff=0.3))


def get_packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    return pack_for_training(read_documents(spark, source), tokenizer_dir).drop("ids")


def run_sentence_piece_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        _get_vocabulary_path(tokenizer_dir, _SENTENCE_PIECES), add_end=True
    )
    ids_string = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokenizer.round_trip(read_documents(spark, source)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation prefix, how many conversations share it, and the words saved."""
    return build_prefix_trie(read_conversations(spark, source)).with_ending_digests()


def find_minhash_groups(
    spark: SparkSession, source: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Return each document's shingle count and its Jaccard near-duplicate group's smallest id."""
    return group_by_jaccard(
        read_documents(spark, source), MinHash(shingle_words, percent)
    )


def compute_token_alignment(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical that is."""
    paths = (
        _get_vocabulary_path(tokenizer_dir, name)
        for name in (_BYTE_PAIRS, _SENTENCE_PIECES)
    )
    return TokenAligner(*paths).survey(read_documents(spark, source)).documents


def read_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's conversations table, which has one row per turn."""
    return spark.read.parquet(f"{source}/conversations.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's documents table."""
    return spark.read.parquet(f"{source}/documents.parquet")


def read_training_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Read one column of a source's labels as ``label``, excluding rows held out for evaluation."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    return labels.filter(~_is_held_out()).select("doc_id", F.col(column).alias("label"))


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None, **sizes: int
) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens.

    Returns one row per document chunk, with its ``ids`` and their CRC-32.
    """
    vocabulary_path = _get_vocabulary_path(tokenizer_dir, _BYTE_PAIRS)
    return pack_documents(docs, vocabulary_path, window=2048, end_id=1, **sizes).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _build_score_report(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder with {name}"
        )
    return Path(tokenizer_dir, name)
