"""DuckDB reference queries for the topic plans."""

from motionlake.plans.sql_parts import (
    AXIS_MEANS,
    COLUMNS,
    GROUPING_ID,
    LINES_CTE,
    MESSAGES_CTE,
    select_field_types,
    floor_div,
    json_type,
    utc_day,
)

_HAS_READING_KEY = f"{json_type('Device')} = 'VARCHAR' AND creation_time IS NOT NULL"
_COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT group_name, topic, partition_id, next_offset FROM group_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""

FILES_TO_TOPIC = f"""
WITH {LINES_CTE}
SELECT 'activity-data' AS topic, CAST(NULL AS BLOB) AS msg_key,
       trim(text, ' ' || chr(9) || chr(13)) AS payload,
       CAST(len(list_distinct(json_keys(doc))) AS INTEGER) AS key_count, creation_time, gt
FROM published"""

FILES_TO_SUMMARY = f"""
WITH {LINES_CTE}
SELECT user_name, gt AS activity, device, count(*) AS message_count FROM published GROUP BY ALL"""

TOPIC_TO_SUMMARY = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_id, msg_offset, user_name, gt AS activity, device FROM messages"""

TOPIC_GROUP_RESUME = f"""
WITH {MESSAGES_CTE}, {_COMMITTED_OFFSETS_CTE}
SELECT partition_id, msg_offset, user_name, gt AS activity, device
FROM messages
LEFT JOIN (SELECT * FROM positions WHERE group_name = 'activity_consumer_group')
    USING (topic, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset"""

TOPIC_TO_READINGS = f"""
WITH {MESSAGES_CTE} SELECT partition_id, msg_offset, {COLUMNS} FROM messages WHERE doc IS NOT NULL"""

TOPIC_ACTIVITY_CUBE = f"""
WITH {MESSAGES_CTE}
SELECT gt, model, {GROUPING_ID}, count(*) AS message_count, {AXIS_MEANS}
FROM messages WHERE doc IS NOT NULL GROUP BY CUBE (gt, model) HAVING count(*) > 0"""

STAIRS_TOPIC_RELAY = f"""
WITH {MESSAGES_CTE}
SELECT partition_id AS source_partition, msg_offset AS source_offset, 'stairs-data' AS topic,
       CASE WHEN {json_type("Device")} = 'VARCHAR' THEN encode(device) END AS msg_key, msg_value
FROM messages WHERE {json_type("gt")} = 'VARCHAR' AND gt LIKE '%stairs%'"""

MERGED_FEED_COUNTS = f"""
WITH {LINES_CTE}, {MESSAGES_CTE},
seen AS (
    SELECT device, creation_time, gt, bool_or(by_file) AS by_file, bool_or(NOT by_file) AS by_topic
    FROM (SELECT device, creation_time, gt, true AS by_file FROM landed WHERE {_HAS_READING_KEY}
          UNION ALL
          SELECT device, creation_time, gt, false FROM messages WHERE {_HAS_READING_KEY})
    GROUP BY ALL)
SELECT gt, count(*) AS reading_count,
       count(*) FILTER (NOT by_topic) AS files_only,
       count(*) FILTER (NOT by_file) AS topic_only,
       count(*) FILTER (by_file AND by_topic) AS in_both
FROM seen GROUP BY gt"""

DELIVERY_REPORT = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, if({json_type("User")} IS NULL, 'unknown', user_name) AS user_name
FROM messages WHERE doc IS NOT NULL"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE}, entries AS ({select_field_types("messages", "msg_time")})
SELECT field_name, replace(kind, 'big_', '') AS value_type, count(*) AS message_count,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       CASE WHEN field_name IN ('Arrival_Time', 'Creation_Time', 'Index')
                THEN value_type IN ('null', 'integer')
            WHEN field_name IN ('x', 'y', 'z') THEN value_type IN ('null', 'integer', 'float')
            WHEN field_name IN ('Device', 'Model', 'User', 'gt')
                THEN value_type IN ('null', 'string')
            ELSE false END AS expected
FROM entries GROUP BY field_name, value_type"""

PUBLISH_RECONCILIATION = f"""
WITH {LINES_CTE}, {MESSAGES_CTE}
SELECT device, creation_time,
       count(*) FILTER (by_file) AS file_count, count(*) FILTER (NOT by_file) AS topic_count,
       CASE WHEN topic_count = 0 THEN 'unsent' WHEN file_count = 0 THEN 'foreign'
            WHEN topic_count < file_count THEN 'short' ELSE 'duplicated' END AS status
FROM (SELECT device, creation_time, true AS by_file FROM published WHERE {_HAS_READING_KEY}
      UNION ALL
      SELECT device, creation_time, false FROM messages WHERE {_HAS_READING_KEY})
GROUP BY device, creation_time HAVING file_count <> topic_count"""

TOPIC_PARTITION_AUDIT = """
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, count(*) FILTER (step > 1) AS hole_count,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
       count(msg_value) - count(DISTINCT msg_value) AS repeated_payloads,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (
                    PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
      FROM topic_messages)
GROUP BY topic, partition_id"""

CONSUMER_GROUP_LAG = f"""
WITH {_COMMITTED_OFFSETS_CTE},
seats AS (
    SELECT group_name, topic, partition_id FROM positions
    UNION
    SELECT group_name, topic, m.partition_id
    FROM positions
    JOIN (SELECT DISTINCT topic, partition_id FROM topic_messages) AS m USING (topic))
SELECT group_name, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS lag_messages,
       min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM seats LEFT JOIN positions USING (group_name, topic, partition_id)
LEFT JOIN topic_messages USING (topic, partition_id)
GROUP BY group_name, topic, partition_id, next_offset"""

TOPIC_GROUP_COMMIT = """
WITH saved AS (
    SELECT partition_id, last(next_offset ORDER BY committed_at, next_offset) AS old_offset
    FROM group_commits WHERE group_name = 'activity_consumer_group' AND topic = 'activity-data'
    GROUP BY partition_id),
placed AS (
    SELECT *, msg_offset >= coalesce(old_offset, msg_offset) AS is_read
    FROM (FROM topic_messages WHERE topic = 'activity-data') FULL JOIN saved USING (partition_id))
SELECT partition_id, old_offset, count(*) FILTER (is_read) AS read_count,
       coalesce(max(msg_offset) FILTER (is_read) + 1, old_offset) AS new_offset,
       CAST(0 AS BIGINT) AS lag_after
FROM placed GROUP BY partition_id, old_offset"""

FEEDS_TO_DAILY_REPORT = f"""
WITH {LINES_CTE}, {MESSAGES_CTE},
winners AS (
    SELECT * FROM (FROM landed UNION ALL BY NAME FROM messages)
    WHERE {json_type("Device")} = 'VARCHAR' AND creation_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time
        ORDER BY arrival_time DESC NULLS LAST, gt DESC NULLS LAST, user_name DESC NULLS LAST) = 1)
SELECT user_name, {utc_day("creation_time")} AS day, gt, count(*) AS reading_count,
       count(DISTINCT {floor_div("creation_time", 1_000_000_000)}) AS active_seconds
FROM winners GROUP BY 1, 2, 3"""

PUBLISH_DEADLINE_ALERTS = f"""
WITH {LINES_CTE}, {MESSAGES_CTE},
awaited AS (
    SELECT DISTINCT file_name, device, creation_time, modified_at AS landed_at
    FROM published JOIN landing_files USING (file_name) WHERE {_HAS_READING_KEY}),
sent AS (SELECT device, creation_time, msg_time FROM messages WHERE {_HAS_READING_KEY})
SELECT *, landed_at + INTERVAL 2 HOURS AS deadline FROM awaited
WHERE NOT EXISTS (
    FROM sent
    WHERE sent.device = awaited.device AND sent.creation_time = awaited.creation_time
      AND msg_time BETWEEN landed_at - INTERVAL 2 HOURS AND landed_at + INTERVAL 2 HOURS)"""
