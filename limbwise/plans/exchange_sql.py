"""DuckDB SQL for the sample import and export jobs."""

from limbwise.plans.shared_sql import (
    CLEAN_SAMPLES,
    DATA_LINES,
    CLASSIFIED_LINES,
    MEASURES,
    UTC_DATETIME,
    explode_deliveries,
)

EXPORT_SAMPLES_CSV = f"""
SELECT {MEASURES}, orbit, leg AS "inout", {UTC_DATETIME} AS datetime FROM {CLEAN_SAMPLES}
"""

LOAD_SAMPLES_CSV = f"""
SELECT orbit, leg,
    row_number() OVER (PARTITION BY orbit, leg ORDER BY {MEASURES}, datetime) - 1 AS level,
    {MEASURES}, datetime
FROM {DATA_LINES}
"""

CSV_REJECTS = f"""
SELECT file_name, line_no, reason, len(f)::INT AS field_count, line
FROM {CLASSIFIED_LINES} WHERE reason IS NOT NULL
"""

FLATTEN_PROFILES = f"""
SELECT *, {UTC_DATETIME} AS datetime, year(datetime)::INT AS "year", month(datetime)::INT AS "month"
FROM {explode_deliveries("(SELECT DISTINCT ON (delivery_id) * FROM profile_feed)")}
"""

UNION_SAMPLES = f"""
SELECT 'samples' AS source, orbit, leg, level, {MEASURES} FROM {CLEAN_SAMPLES}
UNION ALL
SELECT 'sample_lines', orbit, leg, NULL, {MEASURES} FROM {DATA_LINES}
UNION ALL
SELECT 'profile_feed', orbit, leg, level, {MEASURES} FROM {explode_deliveries("profile_feed")}
"""
