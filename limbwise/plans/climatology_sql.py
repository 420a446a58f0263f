"""DuckDB SQL for the climatology, the anomalies and the coverage map."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    GEOMETRY,
    TEMP_STATISTICS,
    TEN_BIN_INDEX,
    UTC_DATE,
    YEAR_AND_MONTH,
)


def _with_cell_bins(samples: str) -> str:
    return f"""(
        SELECT *, {TEN_BIN_INDEX["ls"]} AS ls_bin, {TEN_BIN_INDEX["lat"]} AS lat_bin, {ALT_2KM_BIN} AS bin
        FROM {samples} JOIN {GEOMETRY} USING (orbit, leg)
        WHERE temp IS NOT NULL AND ls IS NOT NULL AND lat IS NOT NULL AND bin IS NOT NULL
    )"""


SEASONAL_CLIMATOLOGY = "UNION ALL".join(f"""
    SELECT {ls_bin} AS ls_bin, {lat_bin} AS lat_bin, bin, {TEMP_STATISTICS},
        count(DISTINCT (orbit, leg)) AS profile_count
    FROM {_with_cell_bins(CLEAN_SAMPLES)}
    WHERE {ls_bin} IS NOT NULL AND {lat_bin} IS NOT NULL
    GROUP BY ALL
    """ for ls_bin in ("ls_bin", "-1") for lat_bin in ("lat_bin", "-1"))

PROFILE_ANOMALIES = f"""
SELECT orbit, leg, count(*) AS sample_count, avg(temp) AS temp_mean, avg(expected) AS expected_mean,
    sqrt(avg(power(temp - expected, 2))) AS rms_departure
FROM (
    SELECT *, avg(temp) OVER cell AS expected
    FROM {_with_cell_bins(DISTINCT_SAMPLES)}
    WHERE ls_bin IS NOT NULL AND lat_bin IS NOT NULL
    WINDOW cell AS (PARTITION BY ls_bin, lat_bin, bin)
    QUALIFY count(*) OVER cell >= 10
)
GROUP BY orbit, leg
"""

COVERAGE_MAP = f"""
SELECT "year", "month", leg, lat_bin, lst_bin, count(*) AS sample_count,
    count(DISTINCT orbit) AS profile_count, count(DISTINCT utc_day) AS day_count
FROM (
    SELECT *, {YEAR_AND_MONTH}, {UTC_DATE} AS utc_day,
        {TEN_BIN_INDEX["lat"]} AS lat_bin, {TEN_BIN_INDEX["lst"]} AS lst_bin
    FROM {CLEAN_SAMPLES}
)
WHERE utc_day IS NOT NULL AND lat_bin IS NOT NULL AND lst_bin IS NOT NULL
GROUP BY ALL
"""
