"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

MINHASH_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(CASE WHEN len(w) < 2 THEN w
        ELSE [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))] END) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_TEXT}, ''), {_WORD}) AS w FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NUMBERED_TURNS = """(
    SELECT *,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    )
)"""


def build_prefix_trie_sql(turns: str) -> str:
    """Build the conversation prefix trie query from a ``turns`` relation with 1-based ``depth``."""
    return f"""
    WITH prefixes AS (
        SELECT conv_id, depth, len(regexp_extract_all(text, {_WORD})) AS words,
            list(md5(role) || md5(text)) OVER (PARTITION BY conv_id ORDER BY depth) AS path
        FROM {turns}
        UNION ALL SELECT DISTINCT conv_id, 0, 0, []::TEXT[] FROM conversations
    ), nodes AS (
        SELECT path, depth, words, min(conv_id) AS conv_id, count(*) AS n_convs,
            string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = length) AS ends
        FROM (SELECT *, max(depth) OVER (PARTITION BY conv_id) AS length FROM prefixes)
        GROUP BY path, depth, words
    ), family AS (
        SELECT *,
            (SELECT conv_id FROM nodes WHERE n.depth > 0 AND path = n.path[:-2]) AS parent_conv_id,
            (SELECT count(*) FROM nodes WHERE depth > 0 AND path[:-2] = n.path) AS n_children
        FROM nodes AS n
    )
    SELECT top.conv_id, top.depth, top.parent_conv_id, top.n_convs, top.n_children,
        count(*) FILTER (sub.n_children = 0) AS n_leaves,
        sum((sub.n_convs - 1) * sub.words)::BIGINT AS saved_tokens,
        sha256(coalesce(top.ends, '')) AS ends_sha256
    FROM family AS top JOIN family AS sub ON sub.path[:top.depth] = top.path
    GROUP BY ALL
    """


CONVERSATION_TRIE = build_prefix_trie_sql(NUMBERED_TURNS)
