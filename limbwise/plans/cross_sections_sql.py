"""DuckDB SQL for the cross-sections."""

from limbwise.plans.shared_sql import (
    CLEAN_SAMPLES,
    DATA_LINES,
    GEOMETRY,
    TEMP_STATISTICS,
    TEN_BIN_INDEX,
    TEN_BIN_AXES,
    stability_of_means,
    with_data_bins,
)


def _build_grid_query(samples: str, x: str, y: str) -> str:
    start, step = TEN_BIN_AXES[x]
    cells = f"""(
        SELECT x_bin, {y}_bin AS y_bin, {y}_mid AS y_mid,
            {TEMP_STATISTICS}, avg(alt_temp) AS alt_mean
        FROM (SELECT *, {TEN_BIN_INDEX[x]} AS x_bin FROM {with_data_bins(samples)})
        WHERE temp IS NOT NULL AND x_bin IS NOT NULL AND {y}_bin IS NOT NULL
        GROUP BY ALL
    )"""
    return f"""
    SELECT x_bin, y_bin, {start} + (x_bin + 0.5e0) * {step} AS x_mid, y_mid,
        temp_count, temp_mean, temp_std, alt_mean, n2
    FROM {stability_of_means(cells, "x_bin", "y_bin")}
    """


CROSS_SECTION = _build_grid_query(CLEAN_SAMPLES, "lon", "alt_temp")
CROSS_SECTION_PRESSURE = _build_grid_query(CLEAN_SAMPLES, "lst", "pressure")
CROSS_SECTION_FROM_CSV = _build_grid_query(DATA_LINES, "lat", "alt_temp")

CROSS_SECTION_ALL_AXES = "UNION ALL".join(f"""
    SELECT '{x}' AS x_axis, '{y}' AS y_axis, * EXCLUDE (x_mid, y_mid)
    FROM ({_build_grid_query(CLEAN_SAMPLES, x, y)})
    """ for x in ("lon", "lat", "lst") for y in ("alt_temp", "pressure"))

_WITH_GEOMETRY = (
    f"(SELECT * FROM {CLEAN_SAMPLES} LEFT JOIN {GEOMETRY} USING (orbit, leg))"
)

CROSS_SECTION_SOLAR_AXES = "UNION ALL".join(f"""
    SELECT '{x}' AS x_axis, * EXCLUDE (x_mid, y_mid) FROM ({_build_grid_query(_WITH_GEOMETRY, x, "alt_temp")})
    """ for x in ("ls", "sza"))

_WITH_LONGITUDE = f"""(
    SELECT *, {TEN_BIN_INDEX["lon"]} AS x_bin, alt_temp_bin AS y_bin, alt_temp_mid AS y_mid
    FROM {with_data_bins(CLEAN_SAMPLES)}
    WHERE temp IS NOT NULL AND lon IS NOT NULL AND alt_temp_bin IS NOT NULL
)"""

_OVER_ALL_LONGITUDES = f"""(
    SELECT y_bin, y_mid, {TEMP_STATISTICS}, avg(alt_temp) AS alt_mean
    FROM {_WITH_LONGITUDE} GROUP BY ALL
)"""

MARGINAL_PROFILE = f"""
SELECT y_bin, y_mid, temp_count, temp_mean, temp_std, alt_mean, n2
FROM {stability_of_means(_OVER_ALL_LONGITUDES, "true", "y_bin")}
"""

EXCESS_SPREAD = f"""
SELECT y_bin, y_mid, overall_std, count(cell_std) AS cell_count, avg(cell_std) AS mean_cell_std,
    overall_std - avg(cell_std) AS excess_std
FROM (SELECT y_bin, y_mid, stddev_samp(temp) AS overall_std FROM {_WITH_LONGITUDE} GROUP BY ALL)
LEFT JOIN (
    SELECT x_bin, y_bin, stddev_samp(temp) AS cell_std
    FROM {_WITH_LONGITUDE} WHERE x_bin IS NOT NULL GROUP BY ALL
) USING (y_bin)
GROUP BY y_bin, y_mid, overall_std
"""
