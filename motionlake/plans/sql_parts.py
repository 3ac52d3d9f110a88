"""Shared SQL fragments for the DuckDB reference queries. Each table is a view of the same name."""

from motionlake.schema import COLUMN_TO_JSON_KEY, READING_SCHEMA

SWITCH_OVER = "TIMESTAMPTZ '2024-03-15 00:00:00+00'"
COLUMNS = ", ".join(READING_SCHEMA.names)
FINITE = "isfinite(x) AND isfinite(y) AND isfinite(z)"
IDENTIFIED = "device IS NOT NULL AND creation_time IS NOT NULL"
MAGNITUDE = "sqrt(x * x + y * y + z * z)"
GROUPING_ID = "CAST(grouping(gt, model) AS BIGINT) AS grouping_id"
AXIS_MEANS = "avg(x) AS avg_x, avg(y) AS avg_y, avg(z) AS avg_z"
HISTORY_MEANS = """
    avg(arrival_time) AS hist_avg_arrival_time, avg(creation_time) AS hist_avg_creation_time,
    avg(reading_index) AS hist_avg_index,
    avg(x) AS hist_avg_x, avg(y) AS hist_avg_y, avg(z) AS hist_avg_z"""
STAIRS = (
    "SELECT gt, model, arrival_time, creation_time FROM {} WHERE gt LIKE '%stairs%'"
)
VISIBLE_FILE_FILTER = "file_name[1] NOT IN ('_', '.')"
DATA_FILE_FILTER = "file_name GLOB 'part-*.json'"


def floor_div(expr: str, divisor: int) -> str:
    return f"(({expr}) // {divisor} - CAST(({expr}) % {divisor} < 0 AS BIGINT))"


def utc_day(epoch_ns: str) -> str:
    return f"DATE '1970-01-01' + CAST({floor_div(epoch_ns, 86_400_000_000_000)} AS INTEGER)"


def shortened(text: str) -> str:
    return f"CASE WHEN length({text}) > 20 THEN {text}[:17] || '...' ELSE {text} END AS {text}"


def json_type(key: str) -> str:
    return f"json_type(doc, '$.{key}')"


def _extract_field(column: str, data_type: str) -> str:
    key = COLUMN_TO_JSON_KEY[column]
    value_expr = f"json_extract_string(doc, '$.{key}')"
    if data_type == "string":
        return f"{value_expr} AS {column}"
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if data_type == "double" else ""
    )
    cast_expr = f"TRY_CAST({value_expr} AS {data_type})"
    return f"CASE WHEN {json_type(key)} IN ({allowed_types}) THEN {cast_expr} END AS {column}"


def _decode_readings(source: str) -> str:
    """Build SQL that parses ``text`` into is_json, doc (JSON objects only) and reading columns."""
    fields = ", ".join(
        _extract_field(field.name, field.dataType.simpleString())
        for field in READING_SCHEMA
    )
    return f"""
    SELECT *, {fields} FROM (
        SELECT *, coalesce(json_valid(text), false) AS is_json,
               CASE WHEN json_valid(text)
                    THEN CASE json_type(text) WHEN 'OBJECT' THEN text END END AS doc
        FROM ({source}))"""


_RAW_LINES_QUERY = r"""
    SELECT file_name, line_text AS text, NOT regexp_matches(line_text, '\S') AS is_blank,
           coalesce(modified_at < {}, false) AS is_early
    FROM landing_lines LEFT JOIN landing_files USING (file_name)""".format(SWITCH_OVER)

# CTEs for all lines, non-blank lines of visible files, and valid JSON lines of data files.
LINES_CTE = f"""
lines AS ({_decode_readings(_RAW_LINES_QUERY)}),
landed AS (SELECT * FROM lines WHERE {VISIBLE_FILE_FILTER} AND NOT is_blank),
published AS (SELECT * FROM lines WHERE {DATA_FILE_FILTER} AND is_json)"""

# Visible files in the file listing, numbered from 0 in arrival order.
LISTED_FILES_CTE = f"""
listed AS (
    SELECT file_name, row_number() OVER (ORDER BY modified_at, file_name) - 1 AS place
    FROM landing_files WHERE {VISIBLE_FILE_FILTER})"""

# All visible files, numbered the same way. Files missing from the listing sort last.
FILES_CTE = f"""
files AS (
    SELECT file_name, row_number() OVER (ORDER BY modified_at NULLS LAST, file_name) - 1 AS place
    FROM landing_files FULL JOIN (SELECT DISTINCT file_name FROM landing_lines) USING (file_name)
    WHERE {VISIBLE_FILE_FILTER})"""

# CTEs for decoded messages from all topics and from the readings topic only.
MESSAGES_CTE = f"""
all_messages AS ({_decode_readings("SELECT *, TRY(decode(msg_value)) AS text FROM topic_messages")}),
messages AS (SELECT * FROM all_messages WHERE topic = 'activity-data')"""


def select_field_types(source: str, *columns: str) -> str:
    """Build SQL returning one row per top-level key of each JSON object, with its value type."""
    return f"""
    SELECT {"".join(f"{column}, " for column in columns)}entry.key AS field_name,
           CASE entry.type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN
                   if(TRY_CAST(entry.value::VARCHAR AS BIGINT) IS NULL, 'big_integer', 'integer')
               WHEN 'DOUBLE' THEN
                   if(regexp_full_match(entry.value::VARCHAR, '-?[0-9]+'), 'big_integer', 'float')
               ELSE lower(entry.type) END AS kind
    FROM (SELECT * FROM {source} WHERE doc IS NOT NULL) AS objects,
         json_each(objects.doc) AS entry"""


def select_labelled_samples(table: str, condition: str = "gt IS NOT NULL") -> str:
    """Build SQL returning the latest-arriving label for each device and creation time."""
    return f"""
    SELECT device, creation_time, gt FROM {table} WHERE {IDENTIFIED} AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time ORDER BY arrival_time DESC NULLS LAST, gt DESC) = 1"""


def select_feature_windows(table: str) -> str:
    """Build SQL returning features for 2-second windows with at least eight readings.

    A window is labelled only if all its non-null labels are the same known activity.
    """
    return f"""
    SELECT device, {floor_div("creation_time", 2_000_000_000)} * 2000000000 AS window_start,
           count(*) AS reading_count, {AXIS_MEANS},
           stddev_pop(x) AS sd_x, stddev_pop(y) AS sd_y, stddev_pop(z) AS sd_z,
           avg({MAGNITUDE}) AS avg_magnitude, max({MAGNITUDE}) AS max_magnitude,
           CASE WHEN min(gt) = max(gt)
                 AND min(gt) IN ('walk', 'sit', 'stand', 'bike', 'stairsup', 'stairsdown')
                THEN min(gt) END AS label,
           min(user_name) AS user_name, min(model) AS model
    FROM {table} WHERE {IDENTIFIED} AND {FINITE} GROUP BY 1, 2 HAVING count(*) >= 8"""
