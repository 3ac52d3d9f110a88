"""DuckDB reference queries that define the expected output of the landing plans."""

from motionlake.plans.sql_parts import (
    AXIS_MEANS,
    COLUMNS,
    GROUPING_ID,
    HISTORY_MEANS,
    LINES_CTE,
    LISTED_FILES_CTE,
    STAIRS,
    VISIBLE_FILE_FILTER,
    select_field_types,
    json_type,
)

ACTIVITY_COUNTS = (
    f"WITH {LINES_CTE} SELECT gt, count(*) AS count FROM landed GROUP BY gt"
)

STAIRS_READINGS = f"WITH {LINES_CTE} {STAIRS.format('landed')}"

MODEL_ACTIVITY_CUBE = f"""
WITH {LINES_CTE}
SELECT gt, model, {GROUPING_ID}, {AXIS_MEANS} FROM landed GROUP BY CUBE (gt, model)
HAVING count(*) > 0"""

LIVE_VS_HISTORY = f"""
WITH {LINES_CTE}
SELECT *
FROM (SELECT gt, model, {AXIS_MEANS} FROM landed GROUP BY ALL)
JOIN (SELECT gt, model, {HISTORY_MEANS} FROM landed WHERE is_early GROUP BY ALL)
USING (gt, model)"""

ACTIVITY_COUNTS_ONGOING = f"""
WITH {LINES_CTE}
SELECT 1 AS run, gt, count(*) AS count, (SELECT count(*) FROM landed WHERE is_early) AS run_rows
FROM landed WHERE is_early GROUP BY gt
UNION ALL
SELECT 2, gt, count(*), (SELECT count(*) FROM landed WHERE NOT is_early) FROM landed GROUP BY gt"""

ACTIVITY_COUNTS_ONCE = (
    f"SELECT *, CAST(0 AS BIGINT) AS batch_id FROM ({ACTIVITY_COUNTS})"
)

ACTIVITY_COUNT_SNAPSHOTS = f"""
WITH {LINES_CTE}, {LISTED_FILES_CTE}
SELECT CAST(k AS INTEGER) AS snapshot, gt, count(*) AS count
FROM landed JOIN listed USING (file_name)
JOIN range(1, 6) AS fifths(k) ON place < (k * (SELECT count(*) FROM listed) + 4) // 5
GROUP BY ALL"""

FILE_INTAKE_LOG = f"""
WITH {LINES_CTE}, {LISTED_FILES_CTE}
SELECT place AS batch_id, file_name, count(text) AS input_rows,
       CAST(sum(count(text)) OVER (ORDER BY place) AS BIGINT) AS total_rows
FROM listed LEFT JOIN landed USING (file_name) GROUP BY place, file_name"""

ACTIVITY_MONITOR_APP = f"""
WITH counts AS ({ACTIVITY_COUNTS})
SELECT unnest(['activity_counts', 'activity_counts_ongoing', 'activity_counts_once']) AS query_name,
       count(*) AS result_rows FROM counts
UNION ALL SELECT 'stairs_readings', count(*) FROM ({STAIRS_READINGS})
UNION ALL SELECT 'model_activity_cube', count(*) FROM ({MODEL_ACTIVITY_CUBE})
UNION ALL SELECT 'live_vs_history', count(*) FROM ({MODEL_ACTIVITY_CUBE})
          WHERE gt IS NOT NULL AND model IS NOT NULL
UNION ALL SELECT 'topic_raw_messages', count(*) FROM topic_messages
          WHERE topic = 'activity-data' HAVING count(*) > 0"""

LANDING_BATCH_SCAN = f"WITH {LINES_CTE} SELECT file_name, {COLUMNS} FROM landed"

LANDING_SCHEMA_INFER = f"""
WITH {LINES_CTE}, entries AS ({select_field_types("landed")})
SELECT field_name,
       CASE WHEN bool_and(kind = 'null') THEN 'string'
            WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
            WHEN bool_and(kind IN ('null', 'integer', 'big_integer', 'float')) THEN 'double'
            WHEN bool_and(kind IN ('null', 'boolean')) THEN 'boolean'
            WHEN bool_and(kind IN ('null', 'object')) THEN 'struct'
            WHEN bool_and(kind IN ('null', 'array')) THEN 'array'
            ELSE 'string' END AS data_type,
       CAST(row_number() OVER (ORDER BY field_name) AS INTEGER) AS position
FROM entries GROUP BY field_name"""

_MISTYPED = " OR ".join(
    [
        *(
            f"({json_type(key)} <> 'NULL' AND {column} IS NULL)"
            for key, column in [
                ("Arrival_Time", "arrival_time"),
                ("Creation_Time", "creation_time"),
                ("Index", "reading_index"),
                *zip("xyz", "xyz"),
            ]
        ),
        *(
            f"{json_type(key)} NOT IN ('NULL', 'VARCHAR')"
            for key in ("Device", "Model", "User", "gt")
        ),
    ]
)

LANDING_VALIDATION = f"""
WITH {LINES_CTE},
classes AS (
    SELECT file_name,
           CASE WHEN is_blank THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN {_MISTYPED} THEN 'mistyped'
                WHEN device IS NULL OR creation_time IS NULL THEN 'incomplete'
                ELSE 'valid' END AS class
    FROM lines WHERE {VISIBLE_FILE_FILTER})
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (class = 'blank') AS blank_count,
       count(*) FILTER (class = 'malformed') AS malformed_count,
       count(*) FILTER (class = 'mistyped') AS mistyped_count,
       count(*) FILTER (class = 'incomplete') AS incomplete_count,
       count(*) FILTER (class = 'valid') AS valid_count
FROM classes GROUP BY file_name"""

LANDING_MANIFEST_AUDIT = f"""
WITH mentions AS (
    SELECT unnest(added_files) AS file_name, written_at, manifest_name, false AS removed
    FROM commit_manifests
    UNION ALL
    SELECT unnest(removed_files), written_at, manifest_name, true FROM commit_manifests),
verdicts AS (
    SELECT * FROM mentions WHERE file_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY written_at DESC, manifest_name DESC, removed DESC) = 1)
SELECT file_name, manifest_name,
       CASE WHEN manifest_name IS NULL THEN 'uncommitted'
            WHEN removed THEN if(modified_at IS NULL, 'removed', 'stale')
            ELSE if(modified_at IS NULL, 'missing', 'committed') END AS status,
       coalesce(line_count, 0) AS line_count
FROM verdicts FULL JOIN landing_files USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS line_count FROM landing_lines GROUP BY 1) USING (file_name)
WHERE manifest_name IS NOT NULL OR {VISIBLE_FILE_FILTER}"""

INFERRED_SCHEMA_CUBE = f"""
WITH {LINES_CTE},
measures AS (
    SELECT field_name FROM ({LANDING_SCHEMA_INFER})
    WHERE data_type IN ('bigint', 'double')
      AND field_name NOT IN ('Arrival_Time', 'Creation_Time', 'Index', 'gt', 'Model')),
numbers AS (
    SELECT gt, model, field_name, TRY_CAST(list_last(list(entry.value ORDER BY entry.id)
               FILTER (entry.key = field_name))::VARCHAR AS DOUBLE) AS number
    FROM (SELECT *, row_number() OVER () AS line FROM landed) AS objects
    LEFT JOIN json_each(objects.doc) AS entry ON true, measures
    GROUP BY line, gt, model, field_name)
SELECT gt, model, {GROUPING_ID}, field_name, count(number) AS value_count, avg(number) AS avg_value
FROM numbers GROUP BY field_name, CUBE (gt, model)"""

COMMITTED_FOLDER_SYNC = f"""
WITH {LINES_CTE},
manifests AS (
    SELECT *, row_number() OVER (ORDER BY written_at, manifest_name) AS place
    FROM commit_manifests),
states AS (
    SELECT manifest_name, place, file_name,
           CASE WHEN list_contains(removed_files, file_name) THEN false
                WHEN list_contains(added_files, file_name) THEN true END AS said
    FROM manifests, (SELECT DISTINCT file_name FROM landed)),
held AS (
    SELECT *, coalesce(last_value(said IGNORE NULLS) OVER turns, false) AS now
    FROM states WINDOW turns AS (PARTITION BY file_name ORDER BY place)),
changes AS (
    SELECT *, lag(now, 1, false) OVER (PARTITION BY file_name ORDER BY place) AS was FROM held)
SELECT manifest_name, gt, count(*) FILTER (now AND NOT was) AS added_count,
       count(*) FILTER (was AND NOT now) AS removed_count, count(*) FILTER (now) AS reading_count
FROM changes JOIN landed USING (file_name) WHERE now OR was GROUP BY manifest_name, gt"""
