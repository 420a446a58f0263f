"""DuckDB reference queries for each streaming job's expected result after a full replay."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    IN_CALENDAR_RANGE,
    TEMP_STATISTICS,
    TEN_BIN_INDEX,
    UTC_DATE,
    LATEST_DELIVERIES,
    explode_deliveries,
    with_stability,
)

STREAM_CROSS_SECTION = f"""
SELECT x_bin, y_bin, {TEMP_STATISTICS}
FROM (SELECT {TEN_BIN_INDEX["lon"]} AS x_bin, {ALT_2KM_BIN} AS y_bin, temp FROM {CLEAN_SAMPLES})
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL AND temp IS NOT NULL
GROUP BY x_bin, y_bin
"""

STREAM_SLIDING_WINDOWS = f"""
SELECT leg, anchor, bin, {TEMP_STATISTICS}
FROM (SELECT *, {ALT_2KM_BIN} AS bin FROM {CLEAN_SAMPLES})
JOIN (SELECT DISTINCT leg, orbit AS anchor FROM samples) USING (leg)
WHERE bin IS NOT NULL AND anchor <= orbit AND orbit < anchor + 20
GROUP BY leg, anchor, bin
HAVING count(temp) >= 10
"""

STREAM_DAILY_COVERAGE = f"""
SELECT {UTC_DATE} AS "day", leg, count(*) AS sample_count, count(temp) AS temp_count,
    count(DISTINCT orbit) AS profile_count, min(lat) AS lat_min, max(lat) AS lat_max
FROM {DISTINCT_SAMPLES} WHERE {IN_CALENDAR_RANGE}
GROUP BY ALL
"""

STREAM_REVISED_MEAN_PROFILE = f"""
SELECT leg, bin, 96e0 + 2 * bin AS bin_mid, {TEMP_STATISTICS}
FROM (SELECT *, {ALT_2KM_BIN} AS bin FROM {explode_deliveries(LATEST_DELIVERIES)})
WHERE bin IS NOT NULL AND temp IS NOT NULL
GROUP BY leg, bin
"""

_DELIVERED_ONCE = f"""(
    SELECT DISTINCT * FROM {explode_deliveries("profile_feed")} WHERE alt_temp IS NOT NULL
)"""
_ALONG_DELIVERY = "PARTITION BY delivery_id ORDER BY level"

STREAM_INSTABILITY_ALERTS = f"""
SELECT delivery_id, orbit, leg, count(*) AS unstable_count, min(n2) AS n2_min,
    min(alt_temp) AS alt_min, max(alt_temp) AS alt_max
FROM {with_stability(_DELIVERED_ONCE, _ALONG_DELIVERY, "alt_temp", "temp")}
WHERE n2 < 0
GROUP BY delivery_id, orbit, leg
"""
