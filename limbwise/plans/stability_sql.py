"""DuckDB SQL for the stability jobs that read stored samples."""

from limbwise.plans.shared_sql import ALT_1KM_BIN, YEAR_AND_MONTH, stability_per_sample

SAMPLE_STABILITY = f"""
SELECT orbit, leg, level, gradient, cp, g, stability, n2, 10000 * n2 AS n2_scaled,
    (gradient + 3.81 / cp) * 3.81 / nullif(temp, 0) AS n2_constant_g
FROM {stability_per_sample()}
"""

UNSTABLE_LAYERS = f"""
SELECT orbit, leg, min(level) AS first_level, max(level) AS last_level, count(*) AS sample_count,
    min(alt_temp) AS alt_min, max(alt_temp) AS alt_max, min(n2) AS n2_min
FROM (
    SELECT *,
        count(*) FILTER (n2 IS NULL OR n2 >= 0) OVER (PARTITION BY orbit, leg ORDER BY level) AS run
    FROM {stability_per_sample()}
)
WHERE n2 < 0
GROUP BY orbit, leg, run
"""

_BIN_STATISTICS = """bin, 80.5e0 + bin AS bin_mid, count(temp) AS temp_count,
    avg(temp) AS temp_mean, median(temp) AS temp_median, stddev_samp(temp) AS temp_std,
    avg(alt_temp) AS alt_mean, median(alt_temp) AS alt_median, stddev_samp(alt_temp) AS alt_std,
    avg(n2) AS n2_mean, median(n2) AS n2_median, stddev_samp(n2) AS n2_std,
    count(*) FILTER (n2 < 0) / count(temp) AS unstable_fraction"""

BIN_SUMMARY = f"""
SELECT {_BIN_STATISTICS}
FROM (SELECT *, {ALT_1KM_BIN} AS bin FROM {stability_per_sample(gravity="3.81")})
WHERE bin IS NOT NULL
GROUP BY bin
HAVING count(temp) > 0
"""

MONTHLY_BIN_SUMMARY = f"""
SELECT *, temp_std / nullif(temp_mean, 0) AS relative_spread,
    temp_std / sqrt(temp_count) AS standard_error,
    temp_std / sqrt(temp_count) / nullif(temp_mean, 0) AS relative_error
FROM (
    SELECT "year", "month", leg, {_BIN_STATISTICS}
    FROM (
        SELECT *, {YEAR_AND_MONTH}, {ALT_1KM_BIN} AS bin FROM {stability_per_sample(gravity="3.81")}
    )
    WHERE bin IS NOT NULL AND "year" IS NOT NULL
    GROUP BY "year", "month", leg, bin
    HAVING count(temp) > 0
)
"""

STABILITY_SURVEY = f"""
SELECT orbit, leg, count(*) AS sample_count, count(n2) AS n2_count, avg(n2) AS n2_mean,
    min(n2) AS n2_min,
    first(alt_temp ORDER BY n2, alt_temp) FILTER (n2 IS NOT NULL) AS n2_min_alt,
    count(*) FILTER (n2 < 0) / nullif(count(temp), 0) AS unstable_fraction
FROM {stability_per_sample()}
GROUP BY orbit, leg
"""
