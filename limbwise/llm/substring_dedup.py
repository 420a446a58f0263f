"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. It is repeated if its suffix shares that many
bytes with a neighbour in a suffix array. A single array over the corpus would run as one task, so
the windows are first partitioned such that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer: the smallest hash of the shorter substrings inside it.
   Identical windows have the same anchor, so a window with a unique anchor needs no sorting.
2. An anchor's *bucket* (the ``home`` column) is the byte range containing it in one representative
   text. Consecutive windows in one bucket form a *passage*, and a bucket's passages share a shard.
   Identical passages are deduplicated before sorting, with their count stored in ``copies``.
3. A skewed bucket, such as a licence quoted in many contexts, is repartitioned with smaller buckets
   and longer anchors, and if necessary once more with whole windows as anchors. Its passages are
   then substrings of a short range, so their number is bounded regardless of corpus size. Long
   anchors change every few bytes, so in these rounds each task deduplicates the anchors of many
   passages into a *dictionary*. Only the dictionary is joined to the buckets, and each passage gets
   its buckets from the few dictionary ranges that it *references*.

Hashes are only used for partitioning; ``induced_sort`` compares the actual bytes to decide what is
removed. When shorter repeats are also reported, the short windows are partitioned and each passage
includes the trailing bytes needed to complete its long windows, so one suffix array serves both.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import floor_div
from limbwise.llm.arrays import (
    group_batches_by,
    bounds_of,
    combine_hashes,
    flatten_bytes,
    run_bounds,
    slice_by_bytes,
)
from limbwise.llm.frames import (
    wrap_in_struct,
    get_num_partitions,
    unwrap_struct,
    text_or_empty,
)
from limbwise.llm.induced_sort import MAX_DEPTH, Neighbours, iter_suffix_array_blocks
from limbwise.llm.spill import MemoryLimits, Records
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import ScratchSpace, stage, stage_with_totals

_TEXT_COLUMNS = ("text_id", "body", "routed", "copies")
_SPANS_SCHEMA = "text_id long, window int, start long, end long"
_RUNS_SCHEMA = "text_id long, start long, end long, anchor long, occurrences long"
_DEDUPLICATED_RUNS_SCHEMA = f"{_RUNS_SCHEMA}, page long, quoted_by long, shift long"
_SEPARATOR = 256
_WINDOWS_PER_BATCH = 2**15
_WINDOWS_PER_HOME = 64
_WINDOWS_PER_PAGE = 2048
_POSITION_MASK = np.uint64(2**17 - 1)
_BYTE_HASHES = combine_hashes(1, *[np.arange(256, dtype=np.uint64)] * 2) | np.uint64(1)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    shard_bytes: int = 3 * 2**20,
    memory: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Add ``removed_spans`` (maximal removed UTF-8 byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it is in a substring of ``min_bytes`` that also starts elsewhere, in the
    same text or another. All occurrences are removed, including overlapping ones, and matches never
    cross text boundaries. Duplicate rows count as copies of each other. Null, empty and shorter
    texts lose no bytes. A span may split a character; use ``make_valid_utf8`` to decode the result.

    ``repeated_spans`` holds the ranges that would be removed at ``report_bytes``, if that is
    smaller. Texts are never truncated. Existing output columns are overwritten, and empty input
    gives empty output. ``shard_bytes`` and ``memory`` affect only task size, not the result.
    """
    window = min_bytes if report_bytes is None else min(report_bytes, min_bytes)
    require_positive(min_bytes=min_bytes, report_bytes=window, shard_bytes=shard_bytes)
    if min_bytes > MAX_DEPTH:
        raise ValueError(f"min_bytes must be at most {MAX_DEPTH}, not {min_bytes!r}")
    docs_with_id = _with_text_id(docs)
    body = text_or_empty("row.text").cast("binary")
    text_columns = {"body": body, "routed": F.length(body), "copies": F.lit(1)}
    texts = docs_with_id.withColumns(text_columns).select(*_TEXT_COLUMNS)

    def collect_spans(length: int) -> Column:
        span = F.when(F.col("window") == length, F.struct("start", "end"))
        return F.sort_array(F.collect_list(span))

    with ScratchSpace() as scratch:
        search = _RepeatSearch(window, min_bytes, shard_bytes, memory, scratch)
        spans_by_text, totals = stage_with_totals(
            _merge_spans(search.repeated_spans(texts), 0, "window")
            .groupBy("text_id")
            .agg(
                collect_spans(min_bytes).alias("removed"),
                collect_spans(window).alias("repeated"),
            ),
            spans=F.sum(F.size("removed") + F.size("repeated")),
        )
    joined = join_lookup(
        docs_with_id, spans_by_text, ["text_id"], "left", max_rows=totals["spans"] or 0
    )
    removed, repeated = (
        F.coalesce(name, F.array()) for name in ("removed", "repeated")
    )
    kept_bytes = _remove_spans(body, removed)
    return unwrap_struct(
        joined, removed_spans=removed, kept_bytes=kept_bytes, repeated_spans=repeated
    )


def _with_text_id(docs: DataFrame) -> DataFrame:
    """Wrap rows in a struct with a unique ``text_id``, staging them only if ids must be generated."""
    if docs.select("doc_id").dtypes[0][1] in ("int", "bigint"):
        row_count, distinct_id_count = docs.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            return wrap_in_struct(docs, text_id=F.col("doc_id").cast("long"))
    return stage(wrap_in_struct(docs, text_id=F.monotonically_increasing_id()))


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed search for repeated substrings of two lengths, ``window`` and ``longest``.

    A span has a ``text_id``, one of these lengths, a ``start`` and an exclusive ``end``.
    """

    window: int
    longest: int
    shard_bytes: int
    memory: MemoryLimits
    scratch: ScratchSpace

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor length in bytes for each partitioning round."""
        return sorted(
            {math.ceil(self.window / 2), self.window - self.window // 16, self.window}
        )

    def repeated_spans(self, texts: DataFrame, round_index: int = 0) -> DataFrame:
        """Return spans that exactly cover the repeats in rows of ``text_id`` and ``body``.

        A repeat counts only if its first window is within the first ``routed`` bytes of the body.
        Each row represents ``copies`` identical rows.
        """
        passages = self._passages(texts, round_index)
        content = F.concat(
            F.col("routed").cast("string").cast("binary"), F.lit(b":"), "body"
        )
        digest = F.unhex(F.sha2(content, 256)).alias("digest")
        unique_passages = self.scratch.stage(
            passages.groupBy("home", "body", "routed")
            .agg(F.sum("copies").alias("copies"))
            .select("*", digest, F.length("body").alias("bytes"))
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        spans = self._sort_shards(unique_passages, round_index)
        digests = unique_passages.select("text_id", "digest")
        spans_by_digest = self.scratch.stage(
            spans.join(digests, "text_id").drop("text_id")
        )
        return (
            passages.select("text_id", "offset", digest)
            .join(spans_by_digest, "digest")
            .selectExpr(
                "text_id", "window", "offset + start AS start", "offset + end AS end"
            )
        )

    def _passages(self, texts: DataFrame, round_index: int) -> DataFrame:
        anchor_bytes = self.anchor_lengths[round_index]
        find_runs, schema = (
            (_deduplicate_anchor_runs, _DEDUPLICATED_RUNS_SCHEMA)
            if round_index
            else (_find_anchor_runs, _RUNS_SCHEMA)
        )
        runs = self.scratch.stage(
            texts.withColumn("body", F.substring("body", 1, "routed")).mapInArrow(
                partial(find_runs, window=self.window, anchor_bytes=anchor_bytes),
                schema,
            )
        )
        anchor_runs = runs.filter(F.isnotnull("anchor"))
        bucket_bytes = self.window * (
            1 if round_index or anchor_bytes == self.window else _WINDOWS_PER_HOME
        )
        bucket = F.shiftleft(F.xxhash64("text_id"), 24).bitwiseXOR(
            floor_div("start", bucket_bytes)
        )
        # Stage this so that the join uses a plain shuffle, where AQE can split skewed anchors.
        anchor_buckets = self.scratch.stage(
            anchor_runs.groupBy("anchor")
            .agg(F.min(bucket).alias("home"), F.sum("occurrences").alias("total"))
            .filter(F.col("total") > 1)
            .drop("total")
        )
        bucketed_runs = anchor_runs.join(anchor_buckets.hint("merge"), "anchor")
        if round_index:
            bucketed_runs = _resolve_run_references(
                bucketed_runs, runs.filter(F.isnull("anchor")), self.window
            )
        candidates = _merge_spans(bucketed_runs, self.window - 1, "home")
        candidates, totals = stage_with_totals(
            candidates, self.scratch.stage, rows=F.count("*")
        )
        self.scratch.discard(runs, anchor_buckets)
        offset = F.col("start")
        routed = F.col("end") - F.col("start")
        body = F.substring("body", offset + 1, routed + (self.longest - self.window))
        columns = [
            offset.alias("offset"),
            "home",
            body.alias("body"),
            routed.alias("routed"),
        ]
        joined = join_lookup(texts, candidates, ["text_id"], max_rows=totals["rows"])
        return self.scratch.stage(joined.select("text_id", "copies", *columns))

    def _sort_shards(self, passages: DataFrame, round_index: int) -> DataFrame:
        """Find repeated spans in deduplicated passages. One long passage does not count as skew."""
        total_bytes = F.sum("bytes")
        is_last_round = self.anchor_lengths[round_index] == self.window
        is_skewed = F.lit(not is_last_round) & (
            total_bytes - 2 * F.max("bytes") > self.shard_bytes
        )
        bucket_sizes = passages.groupBy("home").agg(
            total_bytes.alias("load"), is_skewed.alias("crowded")
        )
        bytes_by_skew = dict(bucket_sizes.groupBy("crowded").sum("load").collect())
        skewed_buckets = (
            stage(bucket_sizes.filter("crowded").select("home"))
            if True in bytes_by_skew
            else None
        )
        non_skewed = (
            passages
            if skewed_buckets is None
            else passages.join(skewed_buckets, "home", "left_anti")
        )
        num_shards = bytes_by_skew.get(False, 0) // self.shard_bytes + 1
        num_tasks = get_num_partitions(passages.sparkSession, num_shards)
        shards_per_task = math.ceil(num_shards / num_tasks)
        # With one shard per task, a literal shard id lets Spark optimise away the sort.
        shard = (
            F.pmod(F.xxhash64("home"), F.lit(shards_per_task))
            if shards_per_task > 1
            else F.lit(0)
        )
        windows = sorted({self.window, self.longest})
        spans = (
            non_skewed.repartition(num_tasks, "home")
            .select(shard.alias("shard"), *_TEXT_COLUMNS)
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_find_repeats_in_shards, windows=windows, memory=self.memory),
                _SPANS_SCHEMA,
            )
        )
        if skewed_buckets is None:
            return spans
        num_partitions = get_num_partitions(
            passages.sparkSession, bytes_by_skew[True] // self.shard_bytes + 1
        )
        # Spread a bucket over many tasks, but keep its passages adjacent to share dictionaries.
        skewed = (
            passages.join(skewed_buckets, "home", "left_semi")
            .repartitionByRange(num_partitions, "home", "text_id")
            .sortWithinPartitions("home")
        )
        return spans.unionByName(
            self.repeated_spans(skewed.select(*_TEXT_COLUMNS), round_index + 1)
        )


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], windows: list[int], memory: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    for shard in group_batches_by(batches, "shard"):
        text, ids, routed, copies, bounds = _concatenate_passages(shard, memory)
        limits = bounds[:-1] + routed - windows[0] + 1
        longest_match = memory.zeros(len(text), np.uint16)
        for start, stop in zip(bounds[:-1][copies > 1], limits[copies > 1]):
            longest_match[start:stop] = MAX_DEPTH
        suffixes = iter_suffix_array_blocks(text, _SEPARATOR + 1, windows[-1], memory)
        matches = _find_suffix_matches(suffixes, windows[0], bounds, limits)
        for positions, match_lengths in memory.regrouped(matches, len(text)):
            np.maximum.at(longest_match, positions, match_lengths.astype(np.uint16))
        for window, block in product(windows, memory.blocks(len(text))):
            starts = (longest_match[block] >= window).nonzero()[0] + block.start
            yield _windows_to_spans(starts, window, ids, bounds)


def _find_suffix_matches(
    suffixes: Iterator[Neighbours],
    min_length: int,
    bounds: np.ndarray,
    limits: np.ndarray,
) -> Iterator[Records]:
    """Yield the position and LCP of suffixes sharing ``min_length`` or more symbols with a neighbour.

    Suffixes at or past their passage's limit are skipped: passages overlap, so they could self-match.
    """
    prev_position, carried_lcp = 0, 0
    for positions, _, lcp in suffixes:
        lcp = np.append(lcp, MAX_DEPTH)
        eligible = (np.maximum(lcp[:-1], lcp[1:]) >= min_length).nonzero()[0]
        eligible = eligible[
            positions[eligible]
            < limits[bounds.searchsorted(positions[eligible], "right") - 1]
        ]
        min_lcp = np.minimum.reduceat(lcp, np.append(0, eligible + 1))
        min_lcp[0] = min(min_lcp[0], carried_lcp)
        candidates = np.append(prev_position, positions[eligible])
        matched = (min_lcp[:-1] >= min_length).nonzero()[0]
        yield candidates[matched], min_lcp[matched]
        yield candidates[matched + 1], min_lcp[matched]
        prev_position = candidates[-1]
        carried_lcp = min_lcp[-1]


def _windows_to_spans(
    starts: np.ndarray, window: int, ids: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    """Merge a shard's consecutive windows into spans, dropping windows that cross passages."""
    passage_idx = bounds.searchsorted(starts, "right") - 1
    in_bounds = starts + window < bounds[passage_idx + 1]
    starts = starts[in_bounds]
    passage_idx = passage_idx[in_bounds]
    runs = run_bounds(starts - np.arange(len(starts)))
    starts -= bounds[passage_idx]
    return pa.record_batch(
        {
            "text_id": ids[passage_idx[runs[:-1]]],
            "window": np.full(len(runs) - 1, window, np.int32),
            "start": starts[runs[:-1]],
            "end": starts[runs[1:] - 1] + window,
        }
    )


def _concatenate_passages(
    batches: Iterator[pa.RecordBatch], memory: MemoryLimits
) -> tuple[np.ndarray, ...]:
    """Return a shard's separator-terminated passages as one array, with their metadata and offsets."""
    text = memory.zeros(0, np.uint16)
    size = 0
    metadata = []
    for batch in batches:
        data, bounds = flatten_bytes(batch["body"])
        symbols = np.insert(data.astype(np.uint16), bounds[1:], _SEPARATOR)
        if size + len(symbols) > len(text):
            old_text = text[:size]
            text = memory.zeros(2 * size + len(symbols), np.uint16)
            text[:size] = old_text
        text[size : size + len(symbols)] = symbols
        size += len(symbols)
        columns = [batch[name] for name in ("text_id", "routed", "copies")]
        metadata.append(np.stack([*columns, np.diff(bounds) + 1]))
    *columns, lengths = np.hstack(metadata)
    return text[:size], *columns, bounds_of(lengths)


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a span for each run of windows sharing an anchor, with the anchor's occurrence count."""
    for batch in batches:
        for rows in slice_by_bytes(batch["body"], 2**19):
            data, bounds = flatten_bytes(batch["body"][rows])
            if len(data) < window:
                continue
            changes, anchors = _find_anchor_changes(data, window, anchor_bytes)
            limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
            splits = np.sort(np.concatenate((changes, bounds, limits)))
            text_idx = bounds[:-1].searchsorted(splits[:-1], "right") - 1
            is_valid = (splits[:-1] < splits[1:]) & (splits[:-1] < limits[text_idx])
            starts = splits[:-1][is_valid]
            stops = splits[1:][is_valid]
            text_idx = text_idx[is_valid]
            anchors = anchors[changes.searchsorted(starts, "right") - 1]
            runs = np.union1d(run_bounds(anchors), run_bounds(text_idx))
            first_idx = runs[:-1]
            text_offsets = bounds[text_idx[runs[:-1]]]
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"][rows].take(text_idx[first_idx]),
                    "start": starts[first_idx] - text_offsets,
                    "end": stops[runs[1:] - 1] - text_offsets + window - 1,
                    "anchor": anchors[first_idx].view(np.int64),
                    "occurrences": np.diff(runs)
                    * batch["copies"][rows].to_numpy()[text_idx[first_idx]],
                }
            )


def _deduplicate_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each ``_find_anchor_runs`` batch, laying out its distinct runs as one text.

    Rows with a null anchor are references: dictionary spans that occur ``shift`` bytes later in the
    text ``quoted_by``. A reference only covers runs that start on the same dictionary ``page``.
    """
    for runs in _find_anchor_runs(batches, window, anchor_bytes):
        ids, starts, ends, anchors, occurrences = (
            column.to_numpy() for column in runs.columns
        )
        window_counts = ends - starts - window + 1
        first_occurrence = _find_first_occurrences(anchors, window_counts)
        is_first = first_occurrence == np.arange(len(ids))
        dict_offsets = bounds_of(window_counts * is_first)[first_occurrence]
        shifts = starts - dict_offsets
        pages = dict_offsets // _WINDOWS_PER_PAGE
        totals = np.zeros(len(ids), np.int64)
        np.add.at(totals, first_occurrence, occurrences)

        unique_idx = is_first.nonzero()[0]
        ref_bounds = reduce(np.union1d, map(run_bounds, (ids, shifts, pages)))
        first_idx = np.append(unique_idx, ref_bounds[:-1])
        last_idx = np.append(unique_idx, ref_bounds[1:] - 1)
        is_reference = np.arange(len(first_idx)) >= len(unique_idx)
        yield pa.record_batch(
            {
                "text_id": ids[:1].repeat(len(first_idx)),
                "start": dict_offsets[first_idx],
                "end": (ends - shifts)[last_idx],
                "anchor": pa.array(anchors[first_idx], mask=is_reference),
                "occurrences": pa.array(totals[first_idx], mask=is_reference),
                "page": pages[first_idx],
                "quoted_by": pa.array(ids[first_idx], mask=~is_reference),
                "shift": pa.array(shifts[first_idx], mask=~is_reference),
            }
        )


def _find_first_occurrences(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same values in all columns."""
    order = np.lexsort(columns)
    group_bounds = reduce(np.union1d, (run_bounds(column[order]) for column in columns))
    first_idx = np.empty_like(order)
    first_idx[order] = order[group_bounds[:-1]].repeat(np.diff(group_bounds))
    return first_idx


def _resolve_run_references(
    bucketed_runs: DataFrame, references: DataFrame, window: int
) -> DataFrame:
    """Map the buckets of dictionary runs back to the text spans that reference them."""
    ref_ranges = references.selectExpr(
        "text_id", "page", "quoted_by", "shift", "start low", "end high"
    )
    start = F.greatest("start", "low")
    end = F.least("end", "high")
    shift = F.col("shift")
    return (
        _merge_spans(bucketed_runs, window - 1, "page", "home")
        .join(ref_ranges.hint("merge"), ["text_id", "page"])
        .filter(end - start >= window)
        .withColumns(
            {"text_id": F.col("quoted_by"), "start": start + shift, "end": end + shift}
        )
        .select("text_id", "home", "start", "end")
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    changes, anchors, prev_position = [], [], -1
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _BYTE_HASHES.take(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1]
        )
        for multiplier, step in zip(_BYTE_HASHES, _doubling_steps(anchor_bytes)):
            hashes = hashes[:-step] * multiplier + hashes[step:]
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = run_bounds(minimizers)[:-1]
        positions = (minimizers[run_starts] & _POSITION_MASK).astype(np.intp)
        has_changed = positions + batch_start != prev_position
        changes.append(run_starts[has_changed] + batch_start)
        anchors.append(hashes[positions[has_changed]])
        prev_position = positions[-1] + batch_start
    return [np.concatenate(changes), np.concatenate(anchors)]


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one item to ``length`` by doubling."""
    width = 1
    while width < length:
        yield (step := min(width, length - width))
        width += step


def _merge_spans(spans: DataFrame, min_overlap: int, *keys: str) -> DataFrame:
    """Merge spans with the same text and ``keys`` that overlap by at least ``min_overlap`` bytes."""
    window_spec = Window.partitionBy("text_id", *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("text_id")
        .withColumn("opens", F.col("start") + min_overlap > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("text_id", *keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(body)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(body, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
