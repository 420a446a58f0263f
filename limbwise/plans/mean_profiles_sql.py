"""DuckDB SQL for the exact mean profiles."""

from limbwise.plans.shared_sql import (
    ALT_1KM_BIN,
    ALT_2KM_BIN,
    CLEAN_SAMPLES,
    TEMP_STATISTICS,
    TEN_BIN_INDEX,
    YEAR_AND_MONTH,
)

COMPLETE_BINNED_PROFILE = f"""
SELECT *, temp_std / nullif(temp_mean, 0) AS relative_spread,
    temp_std / sqrt(temp_count) AS standard_error,
    temp_std / sqrt(temp_count) / nullif(temp_mean, 0) AS relative_error
FROM (
    SELECT leg, bin, 80.5e0 + bin AS bin_mid, {TEMP_STATISTICS}, avg(alt_temp) AS alt_mean
    FROM (SELECT unnest(['i', 'o']) AS leg, range::INT AS bin FROM range(219))
    LEFT JOIN (SELECT *, {ALT_1KM_BIN} AS bin FROM {CLEAN_SAMPLES}) USING (leg, bin)
    GROUP BY leg, bin
)
"""

LEG_COMPARISON = f"""
SELECT lat_bin, bin, 96e0 + 2 * bin AS bin_mid,
    count(t_in) AS temp_count_in, avg(t_in) AS temp_mean_in, stddev_samp(t_in) AS temp_std_in,
    count(t_out) AS temp_count_out, avg(t_out) AS temp_mean_out, stddev_samp(t_out) AS temp_std_out,
    avg(t_in) - avg(t_out) AS mean_difference
FROM (
    SELECT {TEN_BIN_INDEX["lat"]} AS lat_bin, {ALT_2KM_BIN} AS bin,
        CASE leg WHEN 'i' THEN temp END AS t_in, CASE leg WHEN 'o' THEN temp END AS t_out
    FROM {CLEAN_SAMPLES}
)
WHERE lat_bin IS NOT NULL AND bin IS NOT NULL
GROUP BY lat_bin, bin
HAVING count(t_in) > 0 AND count(t_out) > 0
"""

MONTHLY_CHANGES = f"""
WITH used AS (
    SELECT 100 * "year" + "month" AS period, bin, temp
    FROM (SELECT {YEAR_AND_MONTH}, {ALT_1KM_BIN} AS bin, temp FROM {CLEAN_SAMPLES})
    WHERE "year" IS NOT NULL AND bin IS NOT NULL AND temp IS NOT NULL
), pairs AS (
    SELECT period AS later, lag(period) OVER (ORDER BY period) AS earlier
    FROM (SELECT DISTINCT period FROM used)
    QUALIFY earlier IS NOT NULL
)
SELECT later // 100 AS "year", later % 100 AS "month", bin,
    earlier // 100 AS previous_year, earlier % 100 AS previous_month,
    count(*) FILTER (period = later) AS temp_count,
    avg(temp) FILTER (period = later) AS temp_mean,
    count(*) FILTER (period = earlier) AS previous_count,
    avg(temp) FILTER (period = earlier) AS previous_mean,
    temp_mean - previous_mean AS mean_change
FROM pairs JOIN used ON period BETWEEN earlier AND later
GROUP BY later, earlier, bin
"""

MONTHLY_MEAN_PROFILES = f"""
SELECT "year", "month", leg, bin, 96e0 + 2 * bin AS bin_mid, {TEMP_STATISTICS},
    quantile_cont(temp, 0.25) AS temp_q1, quantile_cont(temp, 0.5) AS temp_median,
    quantile_cont(temp, 0.75) AS temp_q3
FROM (SELECT {YEAR_AND_MONTH}, leg, {ALT_2KM_BIN} AS bin, temp FROM {CLEAN_SAMPLES})
WHERE "year" IS NOT NULL AND bin IS NOT NULL
GROUP BY ALL
HAVING count(temp) >= 10
"""
