"""DuckDB SQL for the jobs that prepare data for figures."""

from limbwise.plans import cross_sections_sql
from limbwise.plans.shared_sql import (
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    TEN_BIN_INDEX,
    YEAR_AND_MONTH,
    with_data_bins,
)

_CELLS = f"({cross_sections_sql.CROSS_SECTION})"


def _band_index(value: str, low: float, high: float, num_bands: int) -> str:
    return f"""CASE WHEN {value} BETWEEN {low} AND {high}
        THEN greatest(ceil(({value} - {low}) * {num_bands} / {high - low})::INT - 1, 0) END"""


PIVOT_GRID = f"""
SELECT x_bin, 18e0 + 36 * x_bin AS x_mid,
    {", ".join(f"avg(temp) FILTER (pressure_bin = {k}) AS y{k}" for k in range(5))}
FROM (SELECT *, {TEN_BIN_INDEX["lon"]} AS x_bin FROM {with_data_bins(CLEAN_SAMPLES)})
WHERE temp IS NOT NULL AND x_bin IS NOT NULL AND pressure_bin IS NOT NULL
GROUP BY x_bin
"""

MESH_GRID = f"""
WITH cells AS {_CELLS}
SELECT x_bin, y_bin, x_mid, y_mid, temp_count, temp_mean, temp_std
FROM (
    SELECT *,
        unnest((SELECT list(DISTINCT struct_pack(y_bin, y_mid)) FROM cells), recursive := true)
    FROM (SELECT DISTINCT x_bin, x_mid FROM cells)
) LEFT JOIN cells USING (x_bin, y_bin, x_mid, y_mid)
"""

CONTOUR_BANDS = f"""
SELECT x_bin, y_bin,
    {_band_index("temp_mean", 90, 300, 20)} AS mean_band,
    {_band_index("temp_std", 0, 80, 15)} AS std_band,
    {_band_index("10000 * n2", 0, 2.5, 15)} AS n2_band,
    ceil(15 * temp_count / max(temp_count) OVER ())::INT - 1 AS count_band
FROM {_CELLS}
"""

STRIDED_COLUMNS = f"""
SELECT x_bin, y_bin, (nth // 3)::INT AS curve, x_mid, y_mid, temp_mean, temp_std, alt_mean,
    10000 * n2 AS n2_scaled
FROM (SELECT *, dense_rank() OVER (ORDER BY x_bin) AS nth FROM {_CELLS})
WHERE nth IN (1, 4, 7, 10)
"""

PROFILE_SERIES = f"""
SELECT orbit, leg, (point // 10000)::INT AS segment, count(*)::INT AS point_count,
    list(alt_temp ORDER BY point) AS alts, list(temp ORDER BY point) AS temps,
    list(pressure ORDER BY point) AS pressures
FROM (
    SELECT *, row_number() OVER (PARTITION BY orbit, leg ORDER BY alt_temp, level) - 1 AS point
    FROM {DISTINCT_SAMPLES} WHERE alt_temp IS NOT NULL
)
GROUP BY ALL
"""

GROUND_TRACKS = f"""
SELECT orbit, row_number() OVER (PARTITION BY orbit ORDER BY alt_temp, level) - 1 AS point,
    level, alt_temp, lat, lon
FROM {DISTINCT_SAMPLES}
WHERE leg = 'i' AND alt_temp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

COVERAGE_POINTS = f"""
SELECT * FROM (SELECT {YEAR_AND_MONTH}, orbit, leg, level, lst, lat FROM {CLEAN_SAMPLES})
WHERE lst IS NOT NULL AND lat IS NOT NULL AND 100 * "year" + "month" IN (201502, 201601)
"""
