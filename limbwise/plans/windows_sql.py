"""DuckDB SQL for the orbit window jobs. Each sample is joined to every window that contains it."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    ALT_3KM_BIN,
    CLEAN_SAMPLES,
    TEMP_STATISTICS,
    stability_per_sample,
)

_IN_2KM_BINS = (
    f"(SELECT *, {ALT_2KM_BIN} AS bin FROM {CLEAN_SAMPLES} WHERE bin IS NOT NULL)"
)
_IN_3KM_BINS = (
    f"(SELECT *, {ALT_3KM_BIN} AS bin FROM {CLEAN_SAMPLES} WHERE bin IS NOT NULL)"
)
_ANCHORS = "(SELECT DISTINCT leg, orbit AS anchor FROM samples)"
_IN_WINDOW = "anchor <= orbit AND orbit < anchor + 20"
_CENTRED_PROFILE = f"""bin, 101.5e0 + 3 * bin AS bin_mid, {TEMP_STATISTICS},
    avg(alt_temp) AS alt_mean, stddev_samp(temp) / nullif(avg(temp), 0) AS relative_spread"""

CENTRED_WINDOW_PROFILES = f"""
SELECT centre, {_CENTRED_PROFILE}
FROM (SELECT *, orbit + 25 - ((orbit + 25) % 50 + 50) % 50 AS centre FROM {_IN_3KM_BINS})
WHERE leg = 'i' AND abs(orbit - centre) < 25
GROUP BY centre, bin
HAVING count(temp) > 5
"""

LEADING_WINDOW_PROFILE = f"""
SELECT bin, 96e0 + 2 * bin AS bin_mid, anchor AS first_orbit, {TEMP_STATISTICS}
FROM {_IN_2KM_BINS} JOIN (SELECT leg, min(orbit) AS anchor FROM samples GROUP BY leg) USING (leg)
WHERE leg = 'i' AND {_IN_WINDOW}
GROUP BY anchor, bin
HAVING count(temp) >= 10
"""

SLIDING_WINDOW_PROFILES = f"""
SELECT anchor, bin, 96e0 + 2 * bin AS bin_mid, {TEMP_STATISTICS}
FROM {_IN_2KM_BINS} JOIN {_ANCHORS} USING (leg)
WHERE leg = 'i' AND {_IN_WINDOW}
GROUP BY anchor, bin
HAVING count(temp) >= 10
"""

SLIDING_WINDOW_MEMBERS = f"""
SELECT anchor, orbit, count(*) AS row_count, min(temp) AS temp_min, max(temp) AS temp_max,
    count(*) OVER (PARTITION BY anchor) AS window_orbits
FROM {CLEAN_SAMPLES} JOIN {_ANCHORS} USING (leg)
WHERE leg = 'i' AND {_IN_WINDOW}
GROUP BY anchor, orbit
"""

SLIDING_STABILITY = f"""
SELECT leg, anchor, bin, count(temp) AS temp_count, avg(n2) AS n2_mean,
    count(*) FILTER (n2 < 0) / count(temp) AS unstable_fraction
FROM (SELECT *, {ALT_2KM_BIN} AS bin FROM {stability_per_sample()}) JOIN {_ANCHORS} USING (leg)
WHERE bin IS NOT NULL AND {_IN_WINDOW}
GROUP BY leg, anchor, bin
HAVING count(temp) >= 10
"""

REQUESTED_WINDOW_PROFILES = f"""
SELECT window_id, {_CENTRED_PROFILE}
FROM {_IN_3KM_BINS} JOIN orbit_windows USING (leg)
WHERE abs(orbit::HUGEINT - centre) < floor(width / 2)
GROUP BY window_id, bin
HAVING count(temp) > 5
"""

OBSERVING_RUNS = f"""
SELECT samples.leg, first_orbit, max(orbit) AS last_orbit, count(DISTINCT orbit) AS orbit_count,
    count(*) AS row_count, min(lat) AS lat_min, max(lat) AS lat_max
FROM {CLEAN_SAMPLES} AS samples
ASOF JOIN (
    SELECT leg, anchor AS first_orbit FROM {_ANCHORS}
    QUALIFY coalesce(anchor - lag(anchor) OVER (PARTITION BY leg ORDER BY anchor) >= 20, true)
) AS starts ON samples.leg = starts.leg AND orbit >= first_orbit
GROUP BY ALL
"""
