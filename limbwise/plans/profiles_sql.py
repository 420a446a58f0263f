"""DuckDB SQL for the per-profile jobs."""

from limbwise.plans.shared_sql import (
    ALT_3KM_BIN,
    CLEAN_SAMPLES,
    DISTINCT_SAMPLES,
    TRUE_GRAVITY,
)

_DENSITIES = (
    f"(SELECT * FROM {DISTINCT_SAMPLES} WHERE alt_den IS NOT NULL AND density > 0)"
)


def _interpolate_to_grid(
    samples_sql: str, altitude_col: str, value_expr: str, alias: str
) -> str:
    return f"""(
        SELECT orbit, leg, alt,
            CASE WHEN z0 = z1 THEN y0 ELSE y0 + (y1 - y0) * (alt - z0) / (z1 - z0) END AS {alias}
        FROM (
            SELECT orbit, leg, alt,
                max(z) FILTER (z <= alt) AS z0, arg_max(y, z) FILTER (z <= alt) AS y0,
                min(z) FILTER (z >= alt) AS z1, arg_min(y, z) FILTER (z >= alt) AS y1
            FROM (
                SELECT orbit, leg, {altitude_col} AS z, avg({value_expr}) AS y,
                    unnest(range(96, 230, 2))::INT AS alt
                FROM {samples_sql} WHERE {altitude_col} IS NOT NULL
                GROUP BY orbit, leg, z
                HAVING y IS NOT NULL
            )
            GROUP BY orbit, leg, alt
        )
        WHERE z0 IS NOT NULL AND z1 IS NOT NULL
    )"""


PROFILE_LOCATION = f"""
SELECT orbit, leg, count(*) AS level_count, avg(lat) AS lat_mean, avg(lst) AS lst_mean
FROM {DISTINCT_SAMPLES} GROUP BY orbit, leg
"""

PROFILE_QUALITY = f"""
SELECT orbit, leg, count(*) AS level_count, sum(copies - 1)::BIGINT AS repeated_rows,
    max(level) - min(level) + 1 - count(*) AS lost_levels,
    count(*) FILTER (alt_temp IS NOT NULL AND temp IS NULL) AS missing_temps,
    count(*) FILTER (temp <= 0 OR pressure <= 0) AS nonpositive_levels,
    count(*) FILTER (abs(lat) > 90 OR lon < 0 OR lon > 360 OR lst < 0 OR lst > 24)
        AS misplaced_levels,
    CASE WHEN count(alt_temp) < 2 THEN 'short' WHEN min(step) > 0 THEN 'up'
        WHEN max(step) < 0 THEN 'down' ELSE 'mixed' END AS direction
FROM (
    SELECT *,
        alt_temp - lag(alt_temp IGNORE NULLS) OVER (PARTITION BY orbit, leg ORDER BY level) AS step
    FROM (SELECT *, count(*) AS copies FROM {CLEAN_SAMPLES} GROUP BY ALL)
)
GROUP BY orbit, leg
"""

PROFILE_SCANS = f"""
WITH stepped AS (
    SELECT *, nullif(alt_temp - lag(alt_temp) OVER along, 0) AS step_in,
        nullif(lead(alt_temp) OVER along - alt_temp, 0) AS step_out
    FROM {DISTINCT_SAMPLES} WHERE alt_temp IS NOT NULL
    WINDOW along AS (PARTITION BY orbit, leg ORDER BY level)
), moving AS (
    SELECT *,
        sign(if(step_in IS NULL OR abs(step_out) < abs(step_in), step_out, step_in)) AS heading
    FROM stepped
), turning AS (
    SELECT *, heading <> lag(heading IGNORE NULLS) OVER (PARTITION BY orbit, leg ORDER BY level)
        OR sign(step_in) = -heading AS turns
    FROM moving
)
SELECT orbit, leg, scan,
    CASE max(heading) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction,
    min(level) AS first_level, max(level) AS last_level, count(*) AS sample_count,
    min(alt_temp) AS alt_min, max(alt_temp) AS alt_max
FROM (
    SELECT *, count(*) FILTER (turns) OVER (PARTITION BY orbit, leg ORDER BY level) AS scan
    FROM turning
)
GROUP BY orbit, leg, scan
"""

COLDEST_LEVELS = f"""
SELECT orbit, leg, level, alt_temp, temp, pressure, lat,
    alt_temp > min(alt_temp) OVER own AND alt_temp < max(alt_temp) OVER own AS interior
FROM {DISTINCT_SAMPLES} WHERE alt_temp IS NOT NULL AND temp > 0
WINDOW own AS (PARTITION BY orbit, leg)
QUALIFY row_number() OVER (PARTITION BY orbit, leg ORDER BY temp, alt_temp, level) = 1
"""

REGRID_PROFILES = f"""
SELECT orbit, leg, alt, temp, exp(log_density) AS density
FROM {_interpolate_to_grid(DISTINCT_SAMPLES, "alt_temp", "temp", "temp")}
FULL JOIN {_interpolate_to_grid(_DENSITIES, "alt_den", "ln(density)", "log_density")} USING (orbit, leg, alt)
"""

DENSITY_SCALE_HEIGHTS = f"""
SELECT orbit, leg, count(*) AS sample_count, regr_slope(ln(density), alt_den) AS slope,
    CASE WHEN slope < -1e-9 THEN -1 / slope END AS scale_height
FROM {_DENSITIES}
GROUP BY orbit, leg
HAVING count(DISTINCT alt_den) >= 10
"""

TEMPERATURE_FROM_DENSITY = f"""
WITH layers AS (
    SELECT *, density * {TRUE_GRAVITY} AS weight
    FROM (
        SELECT orbit, leg, alt_den, 1000 * alt_den AS z, avg(density) AS density
        FROM {_DENSITIES} GROUP BY orbit, leg, alt_den
    )
), trapezoids AS (
    SELECT *,
        coalesce((weight + lag(weight) OVER downwards) * (lag(z) OVER downwards - z) / 2, 0) AS area
    FROM layers WINDOW downwards AS (PARTITION BY orbit, leg ORDER BY z DESC)
)
SELECT orbit, leg, alt_den, density,
    (200 * first_value(density) OVER from_top
        + sum(area) OVER from_top * 44 * 1.660539040e-27 / 1.38064852e-23) / density
        AS temp_retrieved
FROM trapezoids WINDOW from_top AS (PARTITION BY orbit, leg ORDER BY z DESC)
"""

RETRIEVAL_BIAS = f"""
SELECT leg, bin, 101.5e0 + 3 * bin AS bin_mid, count(*) AS profile_count,
    avg(delivered) AS temp_mean, avg(retrieved) - avg(delivered) AS bias,
    sqrt(avg(power(retrieved - delivered, 2))) AS rms_difference
FROM (
    SELECT orbit, leg, {ALT_3KM_BIN} AS bin, avg(temp) AS delivered
    FROM {DISTINCT_SAMPLES} WHERE temp IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT orbit, leg, {ALT_3KM_BIN} AS bin, avg(temp_retrieved) AS retrieved
    FROM (SELECT *, alt_den AS alt_temp FROM ({TEMPERATURE_FROM_DENSITY})) GROUP BY ALL
) USING (orbit, leg, bin)
GROUP BY leg, bin
"""

COINCIDENT_PROFILES = f"""
WITH places AS (
    SELECT orbit, leg, radians(lat) AS phi, radians(lon) AS theta, unixtime
    FROM {DISTINCT_SAMPLES} WHERE abs(lat) <= 90 AND lon IS NOT NULL AND unixtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orbit, leg ORDER BY level) = 1
), close_in_time AS (
    SELECT a.orbit, a.leg, b.orbit AS match_orbit, b.leg AS match_leg,
        2 * 3396.2 * asin(sqrt(least(1, power(sin((b.phi - a.phi) / 2), 2)
            + cos(a.phi) * cos(b.phi) * power(sin((b.theta - a.theta) / 2), 2)))) AS km,
        b.unixtime - a.unixtime AS seconds_apart
    FROM places AS a JOIN places AS b
        ON b.unixtime BETWEEN a.unixtime - 90000 AND a.unixtime + 90000 AND a.orbit <> b.orbit
)
SELECT orbit, leg, match_orbit, match_leg,
    CASE WHEN km < 0.001 THEN 0 ELSE km END AS distance_km, seconds_apart
FROM close_in_time WHERE km <= 1000
QUALIFY row_number() OVER (
    PARTITION BY orbit, leg ORDER BY round(1000 * km), match_orbit, match_leg
) = 1
"""
