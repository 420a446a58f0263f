"""DuckDB SQL for the final state of the persistent tables."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    MEASURES,
    TEMP_STATISTICS,
    UTC_DATE,
    UTC_DATETIME,
    LATEST_DELIVERIES,
    explode_deliveries,
)

UPSERT_PROFILE_REVISIONS = f"""
SELECT orbit, leg, level, revision, {MEASURES} FROM {explode_deliveries(LATEST_DELIVERIES)}
UNION ALL
SELECT orbit, leg, level, NULL, {MEASURES}
FROM {DISTINCT_SAMPLES} AS stored ANTI JOIN profile_feed USING (orbit, leg)
"""

MONTHLY_LEG_ARCHIVE = f"""
SELECT coalesce(year(utc_day), 0)::INT AS "year", coalesce(month(utc_day), 0)::INT AS "month", leg,
    count(*) AS row_count, count(DISTINCT orbit) AS orbit_count,
    min(orbit) AS first_orbit, max(orbit) AS last_orbit,
    min(datetime) AS first_time, max(datetime) AS last_time
FROM (SELECT *, {UTC_DATE} AS utc_day, {UTC_DATETIME} AS datetime FROM {CLEAN_SAMPLES})
GROUP BY ALL
"""

INCREMENTAL_BIN_SUMMARIES = f"""
SELECT leg, orbit - (orbit % 20 + 20) % 20 AS block, bin, 96e0 + 2 * bin AS bin_mid,
    {TEMP_STATISTICS}
FROM (SELECT *, {ALT_2KM_BIN} AS bin FROM {CLEAN_SAMPLES})
WHERE bin IS NOT NULL AND temp IS NOT NULL
GROUP BY ALL
"""

STORE_SORTED_SAMPLES = f"SELECT * FROM {DISTINCT_SAMPLES}"
