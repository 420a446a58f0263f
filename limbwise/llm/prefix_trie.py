"""Build a trie of conversation prefixes and count the training tokens saved by deduplicating them.

Each turn is hashed to a 128-bit digest of its role and text, and a conversation is represented by
its *path* of digests. Sorted paths traverse the trie depth first, so any contiguous range is a
*shard* whose subtrie can be encoded as balanced parentheses. Shards are split purely by size, even
between duplicate conversations. Only nodes on a shard's first and last paths, its *spines*, can
also appear in other shards. Spark merges these few nodes; all others need no further aggregation.

Row size is also bounded regardless of conversation length. Long conversations are split into
*tiers* of turns. Each tier's root is keyed by a hash of the preceding tiers, and its totals are
propagated to the tiers above.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import floor_to
from limbwise.llm.arrays import bounds_of, flatten_bytes, concat_ranges, slice_by_bytes
from limbwise.llm.frames import get_num_partitions, text_or_empty
from limbwise.llm.parentheses import BalancedParentheses
from limbwise.operators.ordering import with_position
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import ScratchSpace, stage_with_totals

NODE_KEY = ("conv_id", "depth")

_DIGEST_BYTES = 16
_WORD = r"[^\x20\x09-\x0D]+"
_TURNS_PER_TASK = 2_000_000
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SHARD_NODES_SCHEMA = """shard long, conv_id long, depth long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, words long, ends array<long>,
    is_leaf boolean, spine binary, parent_spine binary"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and the smallest ``conv_id`` passing through them.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and the
    subtree totals ``n_leaves`` and ``saved_tokens``. Each node saves the word count of its last
    turn times ``n_convs - 1``. In ``endings``, ``ends`` lists the conversations that end at a
    node, as sorted chunks of bounded length with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn (both null for the root).

        Given the turns the trie was built from, this returns the dataset with shared prefixes
        deduplicated. To reconstruct a conversation, follow parent links from its terminal node.
        """
        content_cols = {name: text_or_empty(name) for name in ("role", "text")}
        hashed_turns = _hash_turns(
            turns, *[col.alias(name) for name, col in content_cols.items()]
        )
        valid_turns = hashed_turns.dropna(subset="conv_id")
        indexed = with_position(valid_turns, ["conv_id"], ["turn", "digest"], "place")
        last_turns = indexed.select(
            "conv_id", (F.col("place") + 1).alias("depth"), *content_cols
        )
        return self.nodes.join(last_turns.hint("merge"), list(NODE_KEY), "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of their sorted, comma-joined ``ends``."""
        ids_csv = F.array_join(F.col("ends").cast("array<string>"), ",").cast("binary")
        digests = (
            self.endings.select(
                *NODE_KEY, F.get("ends", 0).alias("first"), ids_csv.alias("listed")
            )
            .repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "first")
            .mapInArrow(_digest_runs, "conv_id long, depth long, ends_sha256 string")
        )
        joined = self.nodes.join(digests.hint("merge"), list(NODE_KEY), "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    shard_turns: int = 2**16,
    tier_turns: int = 1024,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken deterministically by digest.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are
    hashed in full regardless of length. Rows with a null ``conv_id`` are dropped. ``conversations``
    may supply additional ids, which end at the root. Other columns are ignored, whatever their
    names. If there are no conversations, the trie is empty and has no root.

    ``shard_turns`` and ``tier_turns`` limit per-task memory and do not affect the result.
    """
    require_positive(shard_turns=shard_turns, tier_turns=tier_turns)
    with ScratchSpace() as scratch:
        hashed_turns = scratch.stage(_hash_turns(turns))
        paths, totals = stage_with_totals(
            _paths(hashed_turns, conversations, tier_turns),
            turns=F.sum(F.size("words")),
            deepest=F.max("top"),
        )
    spark = turns.sparkSession
    min_tasks = math.ceil((totals["turns"] or 0) / _TURNS_PER_TASK)
    tasks = get_num_partitions(
        spark, max(min_tasks, spark.sparkContext.defaultParallelism)
    )
    build_trie = partial(
        _build_trie_from_paths,
        tasks=tasks,
        shard_turns=shard_turns,
        tier_turns=tier_turns,
    )

    rooted_paths = _prepend_root(paths)
    if totals["deepest"]:
        is_long = (F.col("top") > 0) | (F.size("words") > tier_turns)
        long_paths = _prepend_root(paths.filter(is_long), *_hash_preceding_tiers())
        lower_tiers = build_trie(long_paths.filter(F.col("top") > 0)).nodes
        rooted_paths = rooted_paths.filter(~is_long).unionByName(
            _with_subtree_totals(long_paths, lower_tiers)
        )
    nodes, endings = build_trie(rooted_paths)
    return PrefixTrie(
        nodes.filter(F.isnotnull("parent_conv_id") | (F.col("depth") == 0)), endings
    )


def _digest(*cols: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(":", *cols), 256).substr(1, 2 * _DIGEST_BYTES))


def _hash_turns(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    return turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        _digest(F.length(role), role, text).alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"),
        *extra_cols,
    )


def _paths(
    hashed_turns: DataFrame, conversations: DataFrame | None, tier_turns: int
) -> DataFrame:
    """Build one ``path`` per conversation and tier, starting at depth ``top``.

    ``words`` holds the word counts, starting with the root's. A trailing sentinel row with a null
    digest ensures that every conversation ends in a tier that is not full.
    """
    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    rows = hashed_turns.unionByName(ids.distinct(), allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    indexed = with_position(
        rows, ["conv_id"], [F.isnull("digest"), "turn", "digest"], "place"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", "digest", "words"))
    ).alias("turns")
    tiers = indexed.groupBy("conv_id", floor_to("place", tier_turns).alias("top")).agg(
        sorted_turns
    )
    path = F.array_join(F.col("turns.digest").cast("array<string>"), "").cast("binary")
    word_counts = F.array_prepend(F.array_compact("turns.words"), 0)
    return tiers.select(
        "conv_id", "top", path.alias("path"), word_counts.alias("words")
    )


def _hash_preceding_tiers() -> list[Column]:
    """Return two hashes of all preceding tiers, both null for the first tier.

    The window is cheap because there are far fewer tiers than turns.
    """
    window = Window.partitionBy("conv_id").orderBy("top")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return [
        F.bit_xor(F.xxhash64(F.lit(seed), "top", "path")).over(preceding)
        for seed in (0, 1)
    ]


def _prepend_root(paths: DataFrame, *root_keys: Column) -> DataFrame:
    """Prepend the root digest to each path and initialise its lower-tier totals to zero."""
    rooted_paths = paths.withColumn(
        "path", F.concat(_digest(F.col("top"), *root_keys), "path")
    )
    return rooted_paths.withColumns(
        dict.fromkeys(_TOTAL_COLUMNS, F.lit(0).cast("long"))
    )


def _with_subtree_totals(paths: DataFrame, lower_tiers: DataFrame) -> DataFrame:
    """Add the totals of the subtree below each path's last node.

    A tier root's totals propagate through its smallest ``conv_id``. That root is already counted
    as one leaf in the tier above.
    """
    roots = lower_tiers.filter(F.isnull("parent_conv_id")).withColumnRenamed(
        "depth", "top"
    )
    bottom_up = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    deeper_window = bottom_up.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        "n_children": F.lag("n_children").over(bottom_up),
        "n_leaves": F.sum(F.col("n_leaves") - 1).over(deeper_window),
        "saved_tokens": F.sum("saved_tokens").over(deeper_window),
    }
    joined = paths.drop(*_TOTAL_COLUMNS).join(
        roots.hint("merge"), ["conv_id", "top"], "left"
    )
    return joined.withColumns(totals).fillna(0, _TOTAL_COLUMNS).select(paths.columns)


def _build_trie_from_paths(
    paths: DataFrame, tasks: int, shard_turns: int, tier_turns: int
) -> PrefixTrie:
    build_nodes = partial(
        _build_shard_nodes, shard_turns=shard_turns, tier_turns=tier_turns
    )
    shard_nodes, totals = stage_with_totals(
        paths.repartitionByRange(tasks, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("serial", F.monotonically_increasing_id())
        .mapInArrow(build_nodes, _SHARD_NODES_SCHEMA),
        spines=F.count("spine"),
    )
    spines = _merge_spine_nodes(shard_nodes.filter(F.isnotnull("spine")))

    def with_merged_id(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        ids = spines.select(
            F.col("spine").alias(join_key), F.col("conv_id").alias("merged")
        )
        joined = join_lookup(df, ids, [join_key], "left", max_rows=totals["spines"])
        return joined.withColumn(id_col, F.coalesce("merged", id_col))

    nodes = shard_nodes.filter(F.isnull("spine")).select(spines.columns).union(spines)
    nodes = with_merged_id(nodes, "parent_spine", "parent_conv_id")
    endings = with_merged_id(shard_nodes.filter(F.size("ends") > 0), "spine", "conv_id")
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", "n_convs", *_TOTAL_COLUMNS),
        endings.select(*NODE_KEY, "ends"),
    )


def _merge_spine_nodes(spines: DataFrame) -> DataFrame:
    """Aggregate spine nodes across shards, correcting for double counting at shard boundaries.

    A node ``resumed`` from an earlier shard is not a new child, and its first conversation in this
    shard also counts towards ``saved_tokens``. A leaf ``continued`` in a later shard is counted
    there, provided it is still a leaf.
    """
    shard = F.col("shard")
    resumed = F.col("resumed")
    continued = F.col("continued")
    node_window = Window.partitionBy("spine")
    shard_window = Window.partitionBy(shard)
    bottom_up = shard_window.orderBy(F.desc("depth"))
    has_resumed_child = resumed & (F.count_if(resumed).over(bottom_up) > 1)
    overcounted_leaves = F.count_if(continued & F.col("is_leaf")).over(bottom_up)
    uncounted_savings = F.sum(F.when(resumed, F.col("words"))).over(bottom_up)
    corrections = {
        "n_children": -has_resumed_child.cast("long"),
        "n_leaves": F.when(continued, -overcounted_leaves).otherwise(0),
        "saved_tokens": F.when(resumed, uncounted_savings).otherwise(0),
    }
    return (
        spines.withColumn("resumed", shard > F.min(shard).over(node_window))
        .withColumn("continued", shard < F.max(shard).over(node_window))
        .withColumns({name: F.col(name) + delta for name, delta in corrections.items()})
        .groupBy("spine", "parent_spine", "depth")
        .agg(
            *[F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")],
            *[F.sum(name).alias(name) for name in ("n_convs", *_TOTAL_COLUMNS)],
        )
    )


def _build_shard_nodes(
    batches: Iterator[pa.RecordBatch], shard_turns: int, tier_turns: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in slice_by_bytes(batch["path"], shard_turns * _DIGEST_BYTES):
            yield _ShardTrie(batch[shard_slice]).nodes(tier_turns)


class _ShardTrie:
    """A trie over one shard of sorted paths, with nodes numbered in preorder."""

    def __init__(self, paths: pa.RecordBatch) -> None:
        self._paths = paths
        data, bounds = flatten_bytes(paths["path"])
        self._digests = data.view(f"V{_DIGEST_BYTES}")
        self._starts = bounds[:-1] // _DIGEST_BYTES
        self._lengths = np.diff(bounds) // _DIGEST_BYTES
        common_prefix_lengths = self._shared_with_previous()
        n_open = self._lengths - common_prefix_lengths
        n_close = self._lengths - np.append(common_prefix_lengths[1:], 0)
        is_open = np.tile([True, False], len(paths)).repeat(
            np.stack((n_open, n_close), 1).ravel()
        )

        self._tree = BalancedParentheses(is_open)
        self._opens = is_open.nonzero()[0]
        self._closes = self._tree.find_close(self._opens)
        self._level = self._tree.excess(self._opens) - 1
        self._subtree_end = self._tree.rank_open(self._closes)
        # Each path ends at the most recently opened node, so a subtree's paths are contiguous.
        self._end_node = n_open.cumsum() - 1
        path_offsets = bounds_of(
            np.bincount(self._end_node, minlength=len(self._opens))
        )
        self._first_path, self._path_end = (
            path_offsets[:-1],
            path_offsets[self._subtree_end],
        )

    def nodes(self, tier_turns: int) -> pa.RecordBatch:
        """Return every node with its shard-local totals."""
        paths = self._paths
        tree = self._tree
        n_nodes = len(self._opens)
        ids = paths["conv_id"].to_numpy()
        parent = self._parents()
        is_root = self._level == 0
        path_ranges = np.stack((self._first_path, self._path_end), 1).ravel()
        min_ids = np.minimum.reduceat(np.append(ids, 0), path_ranges)[::2]
        n_convs = self._path_end - self._first_path
        n_words = (
            paths["words"]
            .flatten()
            .to_numpy()[self._starts[self._first_path] + self._level]
        )
        cumulative_savings = bounds_of((n_convs - 1) * n_words)
        totals = {
            "n_children": np.bincount(parent[~is_root], minlength=n_nodes),
            "n_leaves": tree.rank_leaf(self._closes) - tree.rank_leaf(self._opens),
            "saved_tokens": cumulative_savings[self._subtree_end]
            - cumulative_savings[:-1],
        }
        is_last_tier = self._lengths <= tier_turns
        end_offsets = bounds_of(
            np.bincount(self._end_node[is_last_tier], minlength=n_nodes)
        )
        spine_keys = self._spine_names()
        return pa.record_batch(
            {
                "shard": np.full(n_nodes, paths["serial"][0].as_py()),
                "conv_id": min_ids,
                "depth": paths["top"].to_numpy()[self._first_path] + self._level,
                "parent_conv_id": pa.array(min_ids[parent], mask=is_root),
                "n_convs": n_convs,
                **{
                    name: total + self._from_below(name)
                    for name, total in totals.items()
                },
                "words": n_words.astype(np.int64),
                "ends": pa.ListArray.from_arrays(
                    end_offsets.astype(np.int32), ids[is_last_tier]
                ),
                "is_leaf": self._closes == self._opens + 1,
                "spine": spine_keys,
                "parent_spine": spine_keys.take(pa.array(parent, mask=is_root)),
            }
        )

    def _shared_with_previous(self) -> np.ndarray:
        min_len = np.minimum(self._lengths[1:], self._lengths[:-1])
        curr = self._digests[concat_ranges(self._starts[1:], min_len)]
        prev = self._digests[concat_ranges(self._starts[:-1], min_len)]
        mismatch_idx = np.where(
            curr != prev, concat_ranges(0, min_len), min_len.repeat(min_len)
        )
        return np.append(0, np.minimum.reduceat(mismatch_idx, bounds_of(min_len)[:-1]))

    def _parents(self) -> np.ndarray:
        """Return each node's parent index. A root is its own parent."""
        parent = np.arange(len(self._opens))
        non_root = self._level > 0
        node_by_close = np.zeros(2 * len(parent), np.intp)
        node_by_close[self._closes] = parent
        parent[non_root] = node_by_close[
            self._tree.find_close(self._opens[non_root], ancestor=1)
        ]
        return parent

    def _from_below(self, col_name: str) -> np.ndarray:
        """Return the lower tiers' contribution to ``col_name`` for each node.

        Child counts apply only to a path's last node; other totals apply to every node on the path.
        """
        prefix_sums = bounds_of(self._paths[col_name].to_numpy())
        if col_name == "n_children":
            return np.diff(prefix_sums[self._first_path], append=prefix_sums[-1])
        return prefix_sums[self._path_end] - prefix_sums[self._first_path]

    def _spine_names(self) -> pa.Array:
        """Return a digest of the root-to-node path for each spine node, and null for the others."""
        keys = np.full(len(self._opens), None)
        for node in (
            (self._first_path == 0) | (self._path_end == len(self._paths))
        ).nonzero()[0]:
            prefix = self._digests[self._starts[self._first_path[node]] :][
                : self._level[node] + 1
            ]
            keys[node] = hashlib.sha256(prefix.tobytes()).digest()[:_DIGEST_BYTES]
        return pa.array(keys, pa.binary())


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks. SHA-256 is sequential, so they are streamed, never collected."""

    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(chunks)[-1])
            for chunk in chunks:
                digest.update(b"," + chunk[-1])
            yield *node_key, digest.hexdigest()

    for output_rows in batched(iter_digests(), 10_000):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), [*NODE_KEY, "ends_sha256"]
        )
