"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favour clarity over performance, and deliberately share no code or constants with the Spark
operators, so that a bug in one implementation is not repeated in the other.
"""

MEASURE_NAMES = "alt_temp temp pressure lat lon lst unixtime alt_den density".split()
MEASURES = ", ".join(MEASURE_NAMES)
CSV_HEADER = ",".join([*MEASURE_NAMES, "orbit", "inout", "datetime"])

TEMP_STATISTICS = (
    "count(temp) AS temp_count, avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std"
)
TRUE_GRAVITY = "6.67408e-11 * 6.4171e23 / nullif(power(3396200 + z, 2), 0)"

IN_CALENDAR_RANGE = "unixtime >= -62135596800 AND unixtime < 253402300800"
UTC_DATETIME = f"""CASE WHEN {IN_CALENDAR_RANGE} THEN make_timestamp(
    floor(unixtime)::BIGINT * 1000000 + round_even((unixtime - floor(unixtime)) * 1e6, 0)::BIGINT
) END"""
UTC_DATE = f"""CASE WHEN {IN_CALENDAR_RANGE}
    THEN make_timestamp(floor(unixtime)::BIGINT * 1000000)::DATE END"""
YEAR_AND_MONTH = f'year({UTC_DATE})::INT AS "year", month({UTC_DATE})::INT AS "month"'


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def step_bin(expr: str, start: float, step: float, num_bins: int) -> str:
    """Build a right-closed bin index expression that counts the inner edges below ``expr``."""
    return f"""CASE WHEN {expr} > {start} AND {expr} <= {start} + {num_bins} * {step}::DOUBLE
        THEN len([k FOR k IN range(1, {num_bins}) IF {start} + k * {step}::DOUBLE < {expr}])::INT
    END"""


ALT_1KM_BIN = step_bin("alt_temp", 80, 1, 219)
ALT_2KM_BIN = step_bin("alt_temp", 95, 2, 67)
ALT_3KM_BIN = step_bin("alt_temp", 100, 3, 33)

# (start, bin width) for each ten-bin horizontal axis.
TEN_BIN_AXES = {
    "lon": (0, 36),
    "lat": (-90, 18),
    "lst": (0, 2.4),
    "ls": (0, 36),
    "sza": (0, 18),
}
TEN_BIN_INDEX = {
    name: step_bin(name, start, step, 10)
    for name, (start, step) in TEN_BIN_AXES.items()
}

CLEAN_SAMPLES = f"""(
    SELECT orbit, leg, level, {", ".join(f"{finite_or_null(name)} AS {name}" for name in MEASURE_NAMES)}
    FROM samples
)"""
DISTINCT_SAMPLES = f"(SELECT DISTINCT * FROM {CLEAN_SAMPLES})"
GEOMETRY = f"""(
    SELECT DISTINCT orbit, leg, {finite_or_null("ls")} AS ls, {finite_or_null("sza")} AS sza FROM profile_geometry
)"""

LATEST_DELIVERIES = """(
    SELECT * FROM profile_feed WHERE orbit IS NOT NULL AND leg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orbit, leg ORDER BY revision DESC, delivery_id DESC) = 1
)"""

CLASSIFIED_LINES = rf"""(
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN len(f) <> 12 THEN 'field_count'
        WHEN len([x FOR x IN f[1:9] IF x NOT IN ('', 'nan', 'inf', '-inf')
            AND NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) > 0
            THEN 'bad_number'
        WHEN NOT regexp_full_match(f[10], '\d{{1,18}}') OR f[11] NOT IN ('i', 'o') THEN 'bad_key'
        WHEN f[12] <> '' AND NOT (
            regexp_full_match(f[12],
                '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?')
            AND coalesce(year(try_cast(f[12] AS TIMESTAMP)) >= 1, false)) THEN 'bad_datetime'
        END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM sample_lines WHERE line <> '{CSV_HEADER}')
)"""
_PARSED_MEASURES = ", ".join(
    f"{finite_or_null(f'try_cast(f[{position}] AS DOUBLE)')} AS {name}"
    for position, name in enumerate(MEASURE_NAMES, start=1)
)
DATA_LINES = f"""(
    SELECT try_cast(f[10] AS BIGINT) AS orbit, f[11] AS leg, {_PARSED_MEASURES},
        try_cast(f[12] AS TIMESTAMP) AS datetime
    FROM {CLASSIFIED_LINES} WHERE reason IS NULL
)"""


def explode_deliveries(deliveries_sql: str) -> str:
    """Explode each delivery into one row per element of its longest array."""
    array_lengths = ", ".join(f"coalesce(len({name}), 0)" for name in MEASURE_NAMES)
    measure_exprs = ", ".join(
        f"{finite_or_null(f'd.{name}[level + 1]')} AS {name}" for name in MEASURE_NAMES
    )
    return f"""(
        SELECT delivery_id, orbit, leg, level, revision, {measure_exprs}
        FROM (SELECT *, unnest(range(greatest({array_lengths}))) AS level FROM {deliveries_sql}) AS d
    )"""


def with_data_bins(samples_sql: str, bin_type: str = "INT") -> str:
    """Add altitude and pressure bins and midpoints, with edges derived from the data range."""
    return f"""(
        SELECT *, alt_low + 5 * alt_temp_bin + 2.5 AS alt_temp_mid,
            (edges[pressure_bin + 1] + edges[pressure_bin + 2]) / 2 AS pressure_mid
        FROM (
            SELECT *,
                CASE WHEN alt_temp > alt_low AND alt_temp - alt_low <= 1e15
                    AND alt_low + 5 * ceil((alt_temp - alt_low) / 5) < alt_high
                    THEN ceil((alt_temp - alt_low) / 5)::{bin_type} - 1 END AS alt_temp_bin,
                CASE WHEN pressure > p_low
                    THEN len([edge FOR edge IN edges[2:5] IF edge < pressure])::INT
                END AS pressure_bin
            FROM (
                SELECT *, [p_low * power(p_high / p_low, k / 5) FOR k IN range(6)] AS edges
                FROM (
                    SELECT *, min(alt_temp) OVER () AS alt_low, max(alt_temp) OVER () AS alt_high,
                        min(pressure) FILTER (pressure > 0) OVER () AS p_low,
                        max(pressure) OVER () AS p_high
                    FROM {samples_sql}
                )
            )
        )
    )"""


def with_stability(
    source_sql: str,
    window: str,
    alt_col: str,
    temp_col: str,
    gravity: str = TRUE_GRAVITY,
) -> str:
    """Add ``gradient``, ``cp``, ``g``, ``stability`` and ``n2`` using adjacent rows in a window."""
    return f"""(
        SELECT *, gradient + g / cp AS stability, (gradient + g / cp) * g / nullif(t, 0) AS n2
        FROM (
            SELECT *, 0.0033 * t * t - 0.2716 * t + 656.3 AS cp, ({gravity})::DOUBLE AS g, CASE
                WHEN z0 IS NULL THEN (t2 - t) / nullif(z2 - z, 0)
                WHEN z2 IS NULL THEN (t - t0) / nullif(z - z0, 0)
                ELSE (t0 - t) * (z - z2) / nullif((z0 - z) * (z0 - z2), 0)
                    + (t2 - t) * (z - z0) / nullif((z2 - z0) * (z2 - z), 0)
                END AS gradient
            FROM (
                SELECT *, lag(z) OVER ({window}) AS z0, lag(t) OVER ({window}) AS t0,
                    lead(z) OVER ({window}) AS z2, lead(t) OVER ({window}) AS t2
                FROM (SELECT *, 1000 * {alt_col} AS z, {temp_col} AS t FROM {source_sql})
            )
        )
    )"""


def stability_per_sample(gravity: str = TRUE_GRAVITY) -> str:
    """Compute stability for each deduplicated sample with a non-null altitude."""
    samples_sql = f"(SELECT * FROM {DISTINCT_SAMPLES} WHERE alt_temp IS NOT NULL)"
    profile_window = "PARTITION BY orbit, leg ORDER BY level"
    return with_stability(samples_sql, profile_window, "alt_temp", "temp", gravity)


def stability_of_means(cells_sql: str, partition_key: str, vertical_bin: str) -> str:
    """Compute each grid cell's stability from the mean temperatures and altitudes."""
    window = f"PARTITION BY {partition_key}, alt_mean IS NULL ORDER BY {vertical_bin}"
    return with_stability(cells_sql, window, "alt_mean", "temp_mean")
