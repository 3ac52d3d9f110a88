"""DuckDB reference queries defining the expected results of the basic plans."""

from motionlake.plans.history_sql import HISTORICAL_MEANS
from motionlake.plans.landing_sql import LANDING_SCHEMA_INFER
from motionlake.plans.sql_parts import (
    AXIS_MEANS,
    COLUMNS,
    DATA_FILE_FILTER,
    FILES_CTE,
    GROUPING_ID,
    LINES_CTE,
    MESSAGES_CTE,
    STAIRS,
    SWITCH_OVER,
    VISIBLE_FILE_FILTER,
    shortened,
)
from motionlake.schema import ACTIVITIES

LANDED_READINGS = f"WITH {LINES_CTE} SELECT {COLUMNS} FROM landed"

INFERRED_COLUMNS = f"""
SELECT field_name, if(data_type IN ('struct', 'array'), 'variant', data_type) AS data_type
FROM ({LANDING_SCHEMA_INFER})"""

DATA_FILE_READINGS = (
    f"WITH {LINES_CTE} SELECT file_name, {COLUMNS} FROM landed WHERE {DATA_FILE_FILTER}"
)

WELL_FORMED_READINGS = f"WITH {LINES_CTE} SELECT {COLUMNS} FROM landed WHERE is_json"

PARTITION_RANGES = """
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count
FROM topic_messages WHERE topic = 'activity-data' GROUP BY partition_id"""

LIVE_COUNTS = "SELECT gt, count(*) AS count FROM live_readings GROUP BY gt"

PRINTED_LIVE_COUNTS = f"SELECT *, CAST(0 AS BIGINT) AS batch_id FROM ({LIVE_COUNTS})"

LIVE_CLASS_COUNTS = f"""
SELECT CASE WHEN label IN {ACTIVITIES} THEN label
            WHEN label IN ('', 'null') THEN 'unlabelled' ELSE 'other' END AS activity,
       count(*) AS count
FROM (SELECT lower(trim(coalesce(gt, ''), ' ')) AS label FROM live_readings) GROUP BY ALL"""

LIVE_STAIRS = STAIRS.format("live_readings")

LIVE_READINGS = "SELECT * FROM live_readings"

FLAGGED_READINGS = "SELECT *, gt LIKE '%stairs%' AS stairs FROM live_readings"

READINGS_ON_STAIRS = "SELECT * FROM live_readings WHERE gt LIKE '%stairs%'"

READINGS_WITH_LABEL = "SELECT * FROM live_readings WHERE gt IS NOT NULL"

SELECTED_COLUMNS = """
SELECT gt, model AS "Model", arrival_time AS "Arrival_Time", creation_time AS "Creation_Time"
FROM live_readings"""

MEASURES_ONLY = (
    "SELECT * EXCLUDE (arrival_time, creation_time, reading_index) FROM live_readings"
)

HISTORY_CUBE = f"""
SELECT gt, model, {GROUPING_ID}, {AXIS_MEANS} FROM readings GROUP BY CUBE (gt, model)
HAVING count(*) > 0"""

MESSAGE_SUMMARY = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_id, msg_offset, user_name, gt AS activity, device FROM all_messages"""

LIVE_BESIDE_HISTORY = f"""
SELECT * FROM (SELECT gt, model, {AXIS_MEANS} FROM live_readings GROUP BY ALL)
JOIN ({HISTORICAL_MEANS}) USING (gt, model)"""

LIVE_CUBE = f"""
SELECT gt, model, {GROUPING_ID}, avg(arrival_time) AS avg_arrival_time,
       avg(creation_time) AS avg_creation_time, avg(reading_index) AS avg_index, {AXIS_MEANS}
FROM live_readings GROUP BY CUBE (gt, model) HAVING count(*) > 0"""

OLDEST_READINGS = f"""
SELECT CAST(place AS INTEGER) AS position, {shortened("device")}, creation_time, {shortened("gt")}
FROM (SELECT *, row_number() OVER (ORDER BY creation_time, device, gt) AS place FROM readings)
WHERE place <= 20"""

LABEL_MATCHES = """
SELECT gt, count(*) AS count, gt LIKE '%stairs%' AS matches FROM readings GROUP BY gt"""

DECODED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, doc IS NOT NULL AS is_object, {COLUMNS} FROM messages"""

EXTRACTED_FIELDS = f"""
WITH {MESSAGES_CTE} SELECT partition_id, msg_offset, device, model, reading_index FROM messages"""

TWICE_SCHEDULED_COUNTS = f"""
WITH {LINES_CTE},
waves AS (
    SELECT DISTINCT coalesce(modified_at < {SWITCH_OVER}, false)
    FROM landing_files FULL JOIN landing_lines USING (file_name) WHERE {VISIBLE_FILE_FILTER})
SELECT gt, count(*) AS count, (SELECT count(*) - 1 FROM waves) AS batch_id
FROM landed GROUP BY gt"""

BATCH_SIZES = f"""
WITH {LINES_CTE}, {FILES_CTE}
SELECT place // 20 AS batch_id, count(DISTINCT file_name) AS file_count, count(text) AS input_rows
FROM files LEFT JOIN landed USING (file_name) GROUP BY 1"""

CONCURRENT_RESULT_SIZES = f"""
SELECT 'counts' AS query_name, count(*) AS result_rows FROM ({LIVE_COUNTS})
UNION ALL SELECT 'stairs', count(*) FROM ({LIVE_STAIRS})
UNION ALL SELECT 'cube', count(*) FROM ({LIVE_CUBE})"""

COUNTS_AFTER_EACH_BATCH = f"""
WITH {LINES_CTE}, {FILES_CTE}
SELECT gt, count(*) AS count, batch_id
FROM landed JOIN files USING (file_name)
JOIN (SELECT DISTINCT place // 20 AS batch_id FROM files) ON place // 20 <= batch_id
GROUP BY gt, batch_id"""
