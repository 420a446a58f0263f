"""DuckDB SQL for the jobs that filter, sort, summarize and bin samples."""

from limbwise.plans.shared_sql import (
    ALT_2KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    MEASURE_NAMES,
    MEASURES,
    TEN_BIN_INDEX,
    with_data_bins,
)

SELECT_ORBIT_RANGE = f"""
SELECT orbit, leg, level, alt_temp AS alt, temp, pressure, lat, lon, lst
FROM {CLEAN_SAMPLES} WHERE leg = 'o' AND orbit > 700 AND orbit < 1000
"""

DROP_INCOMPLETE = f"""
SELECT *, list_count([{MEASURES}]) = 9 AS complete
FROM {CLEAN_SAMPLES} WHERE temp IS NOT NULL AND lon IS NOT NULL AND alt_temp IS NOT NULL
"""

SORT_SAMPLES = f"""
SELECT orbit_position, row_number() OVER (ORDER BY alt_temp, orbit_position) AS alt_position,
    orbit, leg, level, alt_temp, temp
FROM (
    SELECT *, row_number() OVER (ORDER BY orbit, leg, level) AS orbit_position FROM {CLEAN_SAMPLES}
)
"""

FIRST_PROFILES = f"""
SELECT (dense_rank() OVER (ORDER BY orbit))::INT AS profile_rank,
    orbit, leg, level, alt_temp, temp, pressure
FROM {CLEAN_SAMPLES} WHERE leg = 'o'
QUALIFY profile_rank <= 30
"""

FIRST_ORBITS = """
SELECT orbit, (row_number() OVER (ORDER BY orbit))::INT AS orbit_rank, count(*) AS row_count
FROM samples WHERE leg = 'i' GROUP BY orbit
QUALIFY orbit_rank <= 50
"""

SAMPLE_EXTENTS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
        min(x) AS min_value, max(x) AS max_value, min(x) FILTER (x > 0) AS min_positive
    FROM (SELECT {name}::DOUBLE AS x FROM {CLEAN_SAMPLES})
    """ for name in ["orbit", *MEASURE_NAMES])

FIXED_BIN_LABELS = f"""
SELECT orbit, leg, level, {ALT_2KM_BIN} AS alt_bin,
    95e0 + 2 * alt_bin AS alt_lo, 97e0 + 2 * alt_bin AS alt_hi, 96e0 + 2 * alt_bin AS alt_mid,
    {TEN_BIN_INDEX["lon"]} AS lon_bin, {TEN_BIN_INDEX["lat"]} AS lat_bin, {TEN_BIN_INDEX["lst"]} AS lst_bin
FROM {DISTINCT_SAMPLES}
"""

DATA_BIN_LABELS = f"""
SELECT orbit, leg, level, alt_temp_bin AS alt_bin, alt_temp_mid AS alt_mid,
    CASE WHEN alt_temp = alt_low THEN 0 WHEN alt_temp - alt_low <= 1e15
        THEN ceil((alt_temp - alt_low) / 5)::BIGINT - 1 END AS covering_bin,
    pressure_bin, pressure_mid
FROM {with_data_bins(DISTINCT_SAMPLES, "BIGINT")}
"""
