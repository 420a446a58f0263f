"""DuckDB SQL for the archive jobs that do not decode files."""

RELEASE_LISTING = r"""
SELECT path,
    try_cast(regexp_extract(folder, '_v(\d\d)r(\d\d)$', 1) AS INT) AS version,
    try_cast(regexp_extract(folder, '_v(\d\d)r(\d\d)$', 2) AS INT) AS revision,
    try_cast(regexp_extract(token, '^(\d{1,18})(in|out)', 1) AS BIGINT) AS orbit,
    nullif(left(regexp_extract(token, '^(\d{1,18})(in|out)', 2), 1), '') AS leg,
    octet_length(content) AS size_bytes
FROM (
    SELECT *, string_split(path, '/')[-2] AS folder,
        string_split(string_split(path, '/')[-1], '_')[2] AS token
    FROM profile_files
)
"""

RELEASE_INVENTORY = f"""
SELECT version, revision, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    count(*) - count(orbit) AS unnamed_files,
    count(orbit) - count(DISTINCT orbit || leg) AS surplus_files,
    count(DISTINCT orbit || leg) AS profiles,
    count(DISTINCT orbit) AS orbits,
    2 * count(DISTINCT orbit) - count(DISTINCT orbit || leg) AS one_leg_orbits,
    min(orbit) AS first_orbit, max(orbit) AS last_orbit
FROM ({RELEASE_LISTING})
GROUP BY version, revision
"""

RELEASE_MANIFEST = f"""
WITH files AS (
    SELECT listing.*, sha256(content) AS sha256
    FROM ({RELEASE_LISTING}) AS listing JOIN profile_files USING (path)
), originals AS (
    SELECT * FROM files WHERE orbit IS NOT NULL AND size_bytes > 0
    QUALIFY row_number() OVER (PARTITION BY sha256 ORDER BY version NULLS LAST, revision, path) = 1
)
SELECT f.*, o.path AS copy_of,
    CASE WHEN o.path IS NULL THEN NULL
        WHEN f.orbit != o.orbit OR f.leg != o.leg THEN 'misnamed'
        WHEN f.version IS DISTINCT FROM o.version OR f.revision != o.revision THEN 'carried_over'
        ELSE 'second_copy' END AS copy_kind
FROM files AS f
LEFT JOIN originals AS o ON f.sha256 = o.sha256 AND f.orbit IS NOT NULL AND f.path != o.path
"""

RELEASE_GAPS = f"""
WITH held AS (
    SELECT DISTINCT version, revision, leg, orbit, true AS is_held FROM ({RELEASE_LISTING})
    WHERE version IS NOT NULL AND orbit IS NOT NULL AND size_bytes > 0
), slots AS (
    SELECT *, count(is_held) OVER (PARTITION BY version, revision, leg) AS held_in_all,
        count(is_held) OVER (PARTITION BY version, revision, leg ORDER BY orbit) AS held_before
    FROM (SELECT DISTINCT version, revision FROM held)
    CROSS JOIN (SELECT DISTINCT leg, orbit FROM held)
    LEFT JOIN held USING (version, revision, leg, orbit)
)
SELECT version, revision, leg, min(orbit) AS first_orbit, max(orbit) AS last_orbit,
    count(*) AS missing_profiles, held_before > 0 AND held_before < held_in_all AS is_enclosed
FROM slots
WHERE is_held IS NULL
GROUP BY version, revision, leg, held_before, held_in_all
"""


def build_fixity_query(previous_files: str, check: int) -> str:
    """Build the query for the ledger after a fixity check, given the previous check's files."""
    entry_cols = r"""path, modified_at, octet_length(content) AS size_bytes, sha256(content) AS sha256,
        regexp_extract(path, '_(v\d\dr\d\d)/[^/]*$', 1) AS release"""
    return f"""
    WITH o AS (SELECT {entry_cols} FROM {previous_files}), n AS (SELECT {entry_cols} FROM profile_files),
    arrived AS (SELECT * FROM n ANTI JOIN o USING (path)),
    gone AS (
        SELECT *, (
            SELECT min(a.path) FROM arrived AS a
            WHERE a.sha256 = o.sha256 AND a.release = o.release AND a.size_bytes > 0
        ) AS renamed_to
        FROM o ANTI JOIN n USING (path)
    )
    SELECT path, state, modified_at, size_bytes, sha256, found_sha256, renamed_to,
        {check:d} AS checked_in
    FROM (
        SELECT *, 'new' AS state, sha256 AS found_sha256 FROM arrived
        UNION ALL BY NAME
        SELECT *, if(renamed_to IS NULL, 'missing', 'renamed') AS state FROM gone
        UNION ALL BY NAME
        SELECT n.*, if(o.sha256 = n.sha256, 'intact', 'rewritten') AS state,
            n.sha256 AS found_sha256
        FROM n JOIN o USING (path) WHERE o.sha256 = n.sha256 OR o.modified_at != n.modified_at
        UNION ALL BY NAME
        SELECT o.*, 'corrupted' AS state, n.sha256 AS found_sha256
        FROM o JOIN n USING (path) WHERE o.sha256 != n.sha256 AND o.modified_at = n.modified_at
    )
    """


ARCHIVE_FIXITY = build_fixity_query(
    "(SELECT * FROM profile_files WHERE false)", check=1
)
