"""Keep one row per near-duplicate cluster without shuffling the retained texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.llm.frames import wrap_in_struct, unwrap_struct, text_or_empty
from limbwise.operators.skew import join_lookup
from limbwise.storage.workspace import stage_with_totals


def row_key() -> Column:
    """Build a key that distinguishes rows with the same id by text hash and sorts null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("content"),
    )


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row per ``leader`` in ``clusters``, plus all rows whose ``key`` is in no cluster.

    Both columns hold a ``row_key``. Only the keys of rows to be dropped are joined to the texts.
    """
    # Cast the join key to string so that its type matches on both sides of the joins.
    duplicate_keys, totals = stage_with_totals(
        clusters.groupBy(
            F.col("key").cast("string").alias("key"), F.expr("key = leader AS leads")
        )
        .count()
        .filter("NOT leads OR count > 1"),
        keys=F.count("*"),
        repeated_leaders=F.count_if("leads"),
    )
    rows = wrap_in_struct(docs, key=row_key().cast("string"))
    deduplicated = join_lookup(
        rows, duplicate_keys, ["key"], "left_anti", max_rows=totals["keys"]
    )
    if leader_count := totals["repeated_leaders"]:
        leader_rows = join_lookup(
            rows,
            duplicate_keys.filter("leads"),
            ["key"],
            "left_semi",
            max_rows=leader_count,
        )
        deduplicated = deduplicated.unionByName(leader_rows.dropDuplicates(["key"]))
    return unwrap_struct(deduplicated)
