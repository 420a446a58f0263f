import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from limbwise.llm.components import connected_components
from limbwise.llm.queries import find_simhash_groups
from limbwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    build_tile_pairs,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(docs, radius):
    """Return a Counter of (doc ID, fingerprint, minimum ID in cluster) and the cluster count."""
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    clusters = []
    for value in set(fingerprints):
        connected = [
            c
            for c in clusters
            if any((value ^ other).bit_count() <= radius for other in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {value}.union(*connected)
        ]
    rows = []
    for cluster in clusters:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(docs, fingerprints)
            if value in cluster
        ]
        component_id = min({doc_id for doc_id, _ in members} - {None}, default=None)
        rows += [(*member, component_id) for member in members]
    return Counter(rows), len(clusters)


def generate_near_duplicates(count):
    words = generate_text(9, 200).split()
    rng = random.Random(0)
    for index in range(count):
        words[rng.randrange(len(words))] = f"edit{index}"
        yield 1000 - index, " ".join(words)


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "ÉA b", "a b c", "a\xa0b\x1cc\ve a b c a b c"]
)
def test_short_text_fingerprints_match_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    rows = find_simhash_groups(spark, corpus).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == brute_force_clusters(list(corpus_texts.items()), 2)[0]


def test_groups_edge_case_rows_and_transitive_matches_across_small_tiles(spark):
    docs = [*make_edge_case_documents(), *generate_near_duplicates(80)]
    rows = group_near_duplicates(
        documents(spark, docs), radius=4, tile_size=3
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == brute_force_clusters(docs, 4)[0]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = [*make_edge_case_documents(), *generate_near_duplicates(8)]
    expected, num_clusters = brute_force_clusters(docs, 2)
    deduplicated = drop_near_duplicates(documents(spark, docs)).collect()
    assert len(deduplicated) == num_clusters
    assert {row.doc_id for row in deduplicated} == {
        component_id for _, _, component_id in expected
    }
    assert_columns_preserved(deduplicated)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    values = [2**popcount - 1 for popcount in range(21)]
    pairs = build_tile_pairs(
        spark.createDataFrame(pa.table({"fingerprint": values})), 2, 1
    ).collect()
    popcount_pairs = {
        (left.bit_count(), right.bit_count()) for (left,), (right,) in pairs
    }
    assert popcount_pairs == {
        (a, b) for a in range(21) for b in range(a, min(a + 3, 21))
    }


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-10, 14), 24)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    table = pa.table(list(zip(*edges)), ["a", "b"])
    roots = dict(connected_components(spark.createDataFrame(table)).collect())
    assert roots == dict.fromkeys(range(-9, 14), -10) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )


def test_empty_corpus(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
