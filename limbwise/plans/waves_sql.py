"""DuckDB SQL for perturbations and wave energy."""

from limbwise.plans.shared_sql import (
    ALT_3KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    TEMP_STATISTICS,
    TEN_BIN_INDEX,
    stability_of_means,
    step_bin,
)

RELATIVE_PERTURBATION = f"""
SELECT *, (temp - bin_mean) / nullif(bin_mean, 0) AS perturbation
FROM (
    SELECT orbit, leg, level, bin, alt_temp, temp, avg(temp) OVER (PARTITION BY bin) AS bin_mean
    FROM (SELECT *, {step_bin("alt_temp", 115, 1, 64)} AS bin FROM {DISTINCT_SAMPLES})
    WHERE bin IS NOT NULL AND temp IS NOT NULL
)
"""

EXTREME_PERTURBATIONS = f"""
SELECT bin, (row_number() OVER by_size)::INT AS place, orbit, leg, level, temp, perturbation
FROM ({RELATIVE_PERTURBATION})
WHERE perturbation IS NOT NULL
WINDOW by_size AS (PARTITION BY bin ORDER BY abs(perturbation) DESC, orbit, leg, level)
QUALIFY place <= 10
"""

LOCAL_PERTURBATIONS = f"""
SELECT orbit, leg, level, bin, count(*) OVER nearby AS background_count,
    avg(temp) OVER nearby AS background_mean,
    (temp - avg(temp) OVER nearby) / nullif(avg(temp) OVER nearby, 0) AS perturbation
FROM (SELECT *, {ALT_3KM_BIN} AS bin FROM {DISTINCT_SAMPLES})
WHERE bin IS NOT NULL AND temp IS NOT NULL
WINDOW nearby AS (PARTITION BY leg, bin ORDER BY orbit RANGE BETWEEN 24 PRECEDING AND 24 FOLLOWING)
QUALIFY background_count > 5
"""

_LATITUDE_CELLS = f"""(
    SELECT lat_bin, bin, {TEMP_STATISTICS}, avg(alt_temp) AS alt_mean
    FROM (SELECT *, {TEN_BIN_INDEX["lat"]} AS lat_bin, {ALT_3KM_BIN} AS bin FROM {CLEAN_SAMPLES})
    WHERE lat_bin IS NOT NULL AND bin IS NOT NULL AND temp IS NOT NULL
    GROUP BY lat_bin, bin
    HAVING count(*) > 5
)"""

WAVE_ENERGY = f"""
SELECT lat_bin, bin, temp_count, temp_mean, temp_std, alt_mean, n2,
    CASE WHEN n2 > 0 THEN 0.5 * g * g * power(temp_std / temp_mean, 2) / n2 END AS energy
FROM {stability_of_means(_LATITUDE_CELLS, "lat_bin", "bin")}
"""
