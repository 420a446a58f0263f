"""Check MinHash against an exact prefix-filter join on a corpus too large to compare all pairs."""

from collections import Counter, defaultdict
from itertools import chain, pairwise

import pyarrow.parquet as pq

from limbwise.llm.queries import find_minhash_groups
from tests.support.compare import assert_same_rows


def word_pairs(text: str | None) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    return frozenset(map(b" ".join, pairwise(words))) or frozenset(words)


def exact_connected_components(
    shingle_sets: dict[int, frozenset[bytes]],
) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component at Jaccard similarity >= 0.8.

    Prefix filtering is exact: with shingles ordered rarest first, two sets that meet the
    threshold must share a shingle within the first ``len // 5 + 1`` of each.
    """
    frequency = Counter(chain(*shingle_sets.values()))
    parent = {}
    postings = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while doc_id in parent:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        prefix = sorted(sorted(shingles), key=frequency.get)[: len(shingles) // 5 + 1]
        for other in {other for shingle in prefix for other in postings[shingle]}:
            low, high = sorted((find_root(doc_id), find_root(other)))
            if low != high and 9 * len(shingles & shingle_sets[other]) >= 4 * (
                len(shingles) + len(shingle_sets[other])
            ):
                parent[high] = low
        for shingle in prefix:
            postings[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def test_minhash_groups_match_exact_components_on_realistic_corpus(spark, data_folder):
    source = data_folder / "sf0.1"
    docs = pq.read_table(
        source / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    shingle_sets = {doc["doc_id"]: word_pairs(doc["text"]) for doc in docs}
    components = exact_connected_components(shingle_sets)
    assert any(
        shingle_sets[doc_id] != shingle_sets[root]
        for doc_id, root in components.items()
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]
    assert_same_rows(find_minhash_groups(spark, str(source)), expected)
