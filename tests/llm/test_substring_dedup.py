import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limbwise.llm import induced_sort
from limbwise.llm.frames import MAX_TASKS
from limbwise.llm.induced_sort import iter_suffix_array_blocks
from limbwise.llm.queries import find_repeated_substrings
from limbwise.llm.spill import MemoryLimits, SpillingQueue
from limbwise.llm.substring_dedup import remove_repeats
from limbwise.storage.workspace import ScratchSpace
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(texts, window):
    """Return the removed spans and retained bytes for each distinct text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return [
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        ]

    counts = Counter(itertools.chain.from_iterable(map(hash_windows, encoded_texts)))
    results = {}
    for text, data in zip(texts, encoded_texts):
        removal_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removal_mask[start : start + window] = True
        boundaries = (
            np.diff(removal_mask, prepend=False, append=False).nonzero()[0].tolist()
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results[text] = (list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
    return results


def assert_matches_brute_force(spark, docs, window, **options):
    rows = remove_repeats(documents(spark, docs), min_bytes=window, **options).collect()
    expected = brute_force_dedup([text for _, text in docs], window)
    expected_report = brute_force_dedup(
        [text for _, text in docs], options.get("report_bytes", window)
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.text
        ]
        assert list(map(tuple, row.repeated_spans)) == expected_report[row.text][0]
    return rows


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(
        st.tuples(st.text("abc", max_size=12), st.integers(1, 6)), max_size=6
    ),
    depth=st.integers(1, 60),
    memory=st.builds(MemoryLimits, st.integers(8, 500), st.integers(2, 40)),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth, memory):
    text = "".join(part * repeats for part, repeats in parts).encode()
    blocks = list(
        iter_suffix_array_blocks(np.frombuffer(text, np.uint8), 256, depth, memory)
    )
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert [start for block in blocks for start in block[0]] == suffix_array
    assert [n for block in blocks for n in block[2]][1:] == [min(n, depth) for n in lcp]


def test_shard_sort_peak_memory_is_below_suffix_array_size():
    text = np.frombuffer((generate_text(1, 20_000) * 2).encode(), np.uint8)
    tracemalloc.start()
    blocks = iter_suffix_array_blocks(
        text, 256, 50, MemoryLimits(resident_items=2048, block_items=2048)
    )
    matches = sum((lcp == 50).sum() for _, _, lcp in blocks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches == len(text) // 2 - 49
    assert peak_bytes < 4 * len(text)


def test_large_shard_sort_avoids_random_access(monkeypatch):
    memory = MemoryLimits(resident_items=4096, block_items=1024)
    seek_counts = []

    class InstrumentedArray(np.ndarray):
        def __getitem__(self, index):
            if isinstance(index, np.ndarray):
                seek_counts.append(
                    (np.abs(np.diff(index)) > 2 * memory.resident_items).sum()
                )
            return self.view(np.ndarray)[index]

    class InstrumentedLevel(induced_sort._Level):
        def __init__(self, *args):
            super().__init__(*args)
            self.keys, self.run_before = self.keys.view(
                InstrumentedArray
            ), self.run_before.view(InstrumentedArray)

    monkeypatch.setattr(induced_sort, "_Level", InstrumentedLevel)
    text = np.frombuffer((generate_text(1, 10_000) * 2).encode(), np.uint8)
    blocks = iter_suffix_array_blocks(text, 256, 50, memory)
    assert sum((lcp == 50).sum() for _, _, lcp in blocks) == len(text) // 2 - 49
    assert seek_counts and sum(seek_counts) < len(text) / 1000


def test_regrouped_returns_all_records_ordered_by_key_range():
    records = np.random.default_rng(0).integers(0, 100, (30, 2, 7))
    actual = np.hstack(
        list(MemoryLimits(resident_items=10, block_items=4).regrouped(records, 99))
    )
    assert sorted(actual.T.tolist()) == sorted(np.hstack(records).T.tolist())
    assert (np.diff(actual[0] // 10) >= 0).all()


def test_spilling_queue_dequeues_by_priority_then_insertion_order():
    queue = SpillingQueue(
        np.array([3, 0, 6]), MemoryLimits(resident_items=2, block_items=2)
    )
    for item in range(3):
        queue.push(
            np.array([0, 2]), np.array([1, 2]), np.array([[item, 10 + item, 20 + item]])
        )
    dequeued = []
    while queue.served < queue.total:
        dequeued += queue.front()[0].tolist()
        queue.advance(len(dequeued) - queue.served)
    assert dequeued == [0, 1, 2, 10, 20, 11, 21, 12, 22]


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    expected = brute_force_dedup(list(corpus_texts.values()), 400)
    expected_report = brute_force_dedup(list(corpus_texts.values()), 250)
    rows = find_repeated_substrings(spark, corpus).collect()
    assert len(rows) == len(corpus_texts) and any(row.n_spans > 1 for row in rows)
    for doc_id, *result, n_repeated, has_repeat in rows:
        size, (spans, kept_bytes) = (
            len(corpus_texts[doc_id].encode()),
            expected[corpus_texts[doc_id]],
        )
        assert result == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        spans, unrepeated_bytes = expected_report[corpus_texts[doc_id]]
        assert (n_repeated, has_repeat) == (size - len(unrepeated_bytes), bool(spans))


def test_handles_edge_case_rows_boundary_lengths_and_intra_document_repeats(spark):
    passage, other_passage = (
        "".join(random.Random(seed).choices("abcdef", k=400)) for seed in (1, 2)
    )
    docs = [
        *make_edge_case_documents(),
        *enumerate(
            [
                passage,
                f"<{passage}>",
                f"({other_passage[:399]})",
                f"[{other_passage[:399]}]",
            ],
            10,
        ),
        *enumerate([other_passage[:200], other_passage[200:], other_passage], 20),
        *enumerate(
            ["x" * 400, "y" * 401, "z" * 100_000, "né" * 300, generate_text(7, 90) * 2],
            30,
        ),
    ]
    assert_columns_preserved(assert_matches_brute_force(spark, docs, 400))


@pytest.mark.parametrize(("window", "reported"), [(1, 1), (9, 9), (20, 7)])
def test_matches_brute_force_with_skew_and_low_memory(spark, window, reported):
    rng = random.Random(window)

    def random_text():
        return "".join(rng.choices("abcé", k=rng.randint(0, 25)))

    docs = [
        (index, f"{random_text()}a much quoted line{random_text()}")
        for index in range(60)
    ] + [(60, "Z")]
    options = {"shard_bytes": 400, "memory": MemoryLimits(100, 64)}
    assert_matches_brute_force(spark, docs, window, report_bytes=reported, **options)


@pytest.mark.parametrize(("window", "reported"), [(64, 64), (100, 64)])
def test_many_near_duplicates_do_not_stage_one_row_per_byte(
    spark, monkeypatch, window, reported
):
    rng = random.Random(window)
    staged_row_counts = []
    original_stage = ScratchSpace.stage

    def stage_and_count(scratch, df):
        staged_df = original_stage(scratch, df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    def random_text(length):
        return "".join(rng.choices("abcdefgh", k=length))

    # Each copy of the synthetic passage gets random padding and one randomly inserted character.
    passage = random_text(1500) + "=" * 200 + random_text(1000)
    positions = [rng.randrange(len(passage)) for _ in range(80)]
    texts = [
        random_text(30)
        + passage[:pos]
        + random_text(1)
        + passage[pos:]
        + random_text(30)
        for pos in positions
    ]
    monkeypatch.setattr(ScratchSpace, "stage", stage_and_count)
    docs = list(enumerate([*texts, texts[0]]))
    assert_matches_brute_force(
        spark, docs, window, report_bytes=reported, shard_bytes=5000
    )
    assert max(staged_row_counts) < sum(map(len, texts)) / 4


def test_sorts_multiple_shards_per_task(spark, configure):
    configure(MAX_TASKS.key, 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    docs = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(100 + n % 25, 20)} {generate_text(200 + n, 5)}",
        )
        for n in range(60)
    ]
    rows = assert_matches_brute_force(spark, docs, 40, shard_bytes=700)
    assert all(row.removed_spans for row in rows)


def test_empty_corpus(spark):
    assert assert_matches_brute_force(spark, [], 400) == []
