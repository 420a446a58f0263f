"""DuckDB SQL for the per-period analysis and orbit autocorrelation jobs."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    ALT_3KM_BIN,
    DATA_LINES,
    DISTINCT_SAMPLES,
)

PERIOD_STUDY = f"""
WITH lines AS (SELECT *, min(orbit) OVER (PARTITION BY leg) AS first_orbit FROM {DATA_LINES}),
periods AS (
    SELECT 'window' AS kind, first_orbit + 20 * ((orbit - first_orbit) // 20) AS period, *
    FROM lines
    UNION ALL
    SELECT 'month', 100 * year(datetime) + month(datetime), * FROM lines WHERE datetime IS NOT NULL
)
SELECT *, (temp - temp_mean) / nullif(temp_mean, 0) AS perturbation
FROM (
    SELECT kind, period, leg, orbit, row_number() OVER curve - 1 AS point,
        alt_temp, temp, pressure, lat, lon, bin,
        CASE WHEN bin IS NOT NULL THEN count(temp) OVER layer END AS temp_count,
        CASE WHEN bin IS NOT NULL THEN avg(temp) OVER layer END AS temp_mean,
        CASE WHEN bin IS NOT NULL THEN stddev_samp(temp) OVER layer END AS temp_std
    FROM (SELECT *, {ALT_2KM_BIN} AS bin FROM periods WHERE alt_temp IS NOT NULL)
    WINDOW layer AS (PARTITION BY kind, period, leg, bin),
        curve AS (PARTITION BY kind, period, leg, orbit ORDER BY alt_temp, temp, pressure, lat, lon)
)
"""

ORBIT_DECORRELATION = f"""
WITH means AS (
    SELECT orbit, leg, {ALT_3KM_BIN} AS bin, avg(temp) AS temp
    FROM {DISTINCT_SAMPLES} WHERE temp IS NOT NULL GROUP BY ALL
)
SELECT a.leg, a.bin, (b.orbit - a.orbit)::INT AS lag, count(*) AS pair_count,
    sqrt(avg(power(b.temp - a.temp, 2))) AS rms_difference,
    CASE WHEN least(stddev_samp(a.temp), stddev_samp(b.temp)) >= 1e-6
        THEN corr(a.temp, b.temp) END AS correlation
FROM means AS a JOIN means AS b
    ON a.leg = b.leg AND a.bin = b.bin AND b.orbit - a.orbit BETWEEN 1 AND 50
GROUP BY ALL
"""

WINDOW_INDEPENDENCE = f"""
SELECT leg, bin, 101.5e0 + 3 * bin AS bin_mid, count(*) AS lag_count,
    min(lag) FILTER (correlation < exp(-1)) AS efolding_lag,
    20 / (1 + 2 * coalesce(sum((1 - lag / 20) * correlation) FILTER (lag < 20 AND unbroken), 0))
        AS independent_orbits
FROM (
    SELECT *, bool_and(correlation >= 1e-9) OVER (PARTITION BY leg, bin ORDER BY lag) AS unbroken
    FROM ({ORBIT_DECORRELATION}) WHERE pair_count >= 3 AND correlation IS NOT NULL
)
GROUP BY leg, bin
"""
