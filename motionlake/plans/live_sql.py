"""DuckDB reference queries for the live plans that have exact results."""

from motionlake.plans.sql_parts import (
    AXIS_MEANS,
    COLUMNS,
    FINITE,
    GROUPING_ID,
    IDENTIFIED,
    MAGNITUDE,
    floor_div,
    select_labelled_samples,
    utc_day,
)

_TIMELINE = "WINDOW timeline AS (PARTITION BY device ORDER BY creation_time)"
_HISTORY_AND_LIVE_CTE = """
both_sides AS (
    SELECT *, false AS is_live FROM readings UNION ALL SELECT *, true FROM live_readings)"""

LEADING_MODELS = """
WITH counts AS (SELECT gt, model, count(*) AS n FROM live_readings GROUP BY ALL)
SELECT gt, CAST(sum(n) OVER (PARTITION BY gt) AS BIGINT) AS reading_count,
       sum(n) OVER (PARTITION BY gt) / sum(n) OVER () AS share,
       model AS top_model, if(model IS NULL, NULL, n) AS top_model_count
FROM counts QUALIFY row_number() OVER (PARTITION BY gt ORDER BY model IS NULL, n DESC, model) = 1"""

LIVE_VS_HISTORY_SUBTOTALS = f"""
WITH {_HISTORY_AND_LIVE_CTE}
SELECT gt, model, {GROUPING_ID},
       count(*) FILTER (is_live) AS live_count, count(*) FILTER (NOT is_live) AS hist_count,
       {", ".join(f"avg({axis}) FILTER (is_live) AS avg_{axis}" for axis in "xyz")},
       {", ".join(f"avg({axis}) FILTER (NOT is_live) AS hist_avg_{axis}" for axis in "xyz")}
FROM both_sides WHERE {FINITE} GROUP BY CUBE (gt, model) HAVING count(*) > 0"""

LIVE_DRIFT_ALERTS = f"""
WITH {_HISTORY_AND_LIVE_CTE}
SELECT gt, model, axis, avg(v) FILTER (is_live) AS live_mean,
       avg(v) FILTER (NOT is_live) AS hist_mean, stddev_samp(v) FILTER (NOT is_live) AS hist_sd,
       if(count(DISTINCT v) FILTER (NOT is_live) > 1, (live_mean - hist_mean) / hist_sd, NULL)
           AS shift,
       coalesce(abs(shift) > 0.5, false) AS drifted
FROM (SELECT gt, model, is_live, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS v
      FROM both_sides WHERE {FINITE} AND gt IS NOT NULL AND model IS NOT NULL)
GROUP BY gt, model, axis
HAVING count(*) FILTER (is_live) >= 20 AND count(*) FILTER (NOT is_live) >= 20"""

LIVE_OUTLIER_READINGS = f"""
WITH baseline AS (
    SELECT gt, model, avg({MAGNITUDE}) AS mean, stddev_samp({MAGNITUDE}) AS sd
    FROM readings WHERE {FINITE} GROUP BY ALL
    HAVING count(*) >= 30 AND count(DISTINCT {MAGNITUDE}) > 1)
SELECT device, creation_time, gt, model, {MAGNITUDE} AS magnitude, (magnitude - mean) / sd AS score
FROM live_readings JOIN baseline USING (gt, model) WHERE {FINITE} AND abs(score) > 3"""

BASELINE_REFRESH = f"""
WITH {_HISTORY_AND_LIVE_CTE}
SELECT gt, model, count(*) FILTER (NOT is_live) AS history_count,
       count(*) FILTER (is_live) AS live_count, {AXIS_MEANS},
       stddev_samp(x) AS sd_x, stddev_samp(y) AS sd_y, stddev_samp(z) AS sd_z
FROM both_sides WHERE {FINITE} GROUP BY gt, model"""

_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "arrival_time",
        "gt",
        "model",
        "user_name",
        "reading_index",
        "x",
        "y",
        "z",
    )
)

HISTORY_UPSERT = f"""
WITH {_HISTORY_AND_LIVE_CTE}
SELECT {COLUMNS},
       CASE WHEN bool_and(is_live) OVER versions THEN 'inserted'
            WHEN is_live THEN 'updated' ELSE 'kept' END AS action
FROM both_sides WHERE {IDENTIFIED}
WINDOW versions AS (PARTITION BY device, creation_time)
QUALIFY row_number() OVER (versions ORDER BY {_LATEST_FIRST}, is_live) = 1"""

STREAM_DEDUP = "SELECT DISTINCT * EXCLUDE (arrival_time) FROM live_readings"

WINDOWED_ACTIVITY_COUNTS = f"""
SELECT window_start, gt, count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (late) AS late_count
FROM (SELECT gt, {floor_div("creation_time", 600_000_000_000)} * 600000 AS window_start,
             coalesce(arrival_time > window_start + 1200000, false) AS late
      FROM live_readings WHERE creation_time IS NOT NULL)
GROUP BY ALL"""

SLIDING_MODEL_MEANS = f"""
SELECT ({floor_div("arrival_time", 900_000)} - back) * 900000 AS window_start, model,
       count(*) AS reading_count, {AXIS_MEANS}
FROM live_readings, range(4) AS slides(back)
WHERE arrival_time IS NOT NULL AND {FINITE} GROUP BY ALL"""

DEVICE_SESSIONS = f"""
SELECT device, min(creation_time) AS start_time, max(creation_time) AS end_time,
       count(*) AS reading_count, count(*) FILTER (gt LIKE '%stairs%') AS stairs_count
FROM (SELECT *, sum(opens) OVER timeline AS session
      FROM (SELECT *, if(creation_time - lag(creation_time) OVER timeline > 30000000000, 1, 0)
                          AS opens
            FROM live_readings WHERE {IDENTIFIED} {_TIMELINE})
      {_TIMELINE})
GROUP BY device, session"""

DEVICE_LATEST_STATE = f"""
SELECT device, creation_time, gt, user_name, model, count(*) OVER own AS reading_count,
       max(arrival_time) OVER own AS last_arrival,
       coalesce(max(arrival_time) OVER () - max(arrival_time) OVER own > 86400000, true) AS silent
FROM live_readings WHERE {IDENTIFIED}
WINDOW own AS (PARTITION BY device)
QUALIFY row_number() OVER (
    own ORDER BY creation_time DESC, arrival_time DESC NULLS LAST, gt DESC NULLS LAST,
                 user_name DESC NULLS LAST, model DESC NULLS LAST) = 1"""

LIVE_ACTIVITY_CHANGES = f"""
WITH openings AS (
    SELECT device, creation_time, lag(gt) OVER timeline AS from_gt, gt AS to_gt
    FROM ({select_labelled_samples("live_readings")}) {_TIMELINE}
    QUALIFY from_gt IS DISTINCT FROM to_gt)
SELECT *, creation_time - lag(creation_time) OVER timeline AS held_ns
FROM openings {_TIMELINE} QUALIFY held_ns IS NOT NULL"""

CROSS_DEVICE_LABEL_CONFLICTS = f"""
WITH labelled AS (
    SELECT DISTINCT user_name, device, creation_time, gt FROM live_readings
    WHERE user_name IS NOT NULL AND {IDENTIFIED} AND gt <> 'null')
SELECT a.*, b.device AS other_device, b.creation_time AS other_time, b.gt AS other_gt
FROM labelled AS a JOIN labelled AS b
  ON a.user_name = b.user_name AND a.device < b.device AND a.gt <> b.gt
 AND b.creation_time BETWEEN a.creation_time - 100000000 AND a.creation_time + 100000000"""

LIVE_FALL_ALERTS = f"""
WITH samples AS (
    SELECT device, creation_time, max(x * x + y * y + z * z) AS power
    FROM live_readings WHERE {IDENTIFIED} AND {FINITE} GROUP BY ALL)
SELECT device, creation_time AS impact_time, power, count(*) OVER aftermath AS after_count,
       CASE WHEN after_count < 5 THEN 'silent'
            WHEN bool_and(power BETWEEN 64 AND 144) OVER aftermath THEN 'fall'
            ELSE 'moving' END AS verdict
FROM samples {_TIMELINE},
    bounce AS (timeline RANGE BETWEEN 1 FOLLOWING AND 1000000000 FOLLOWING),
    aftermath AS (timeline RANGE BETWEEN 1000000001 FOLLOWING AND 3000000000 FOLLOWING)
QUALIFY power > 400 AND coalesce(max(power) OVER bounce, 0) <= 400"""

SEALED_WEAR_TIME = f"""
WITH believed AS (
    SELECT device, {utc_day("creation_time")} AS day,
           {floor_div("creation_time", 60_000_000_000)} * 60000 AS minute_start,
           arrival_time > minute_start + 3600000 AS is_late
    FROM live_readings
    WHERE {IDENTIFIED} AND {floor_div("creation_time", 1_000_000)} - 600000 <= arrival_time),
minutes AS (
    SELECT device, day, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
    FROM believed GROUP BY device, day, minute_start)
SELECT device, day, count(*) FILTER (on_time > 0) AS worn_minutes,
       CAST(sum(on_time) AS BIGINT) AS sealed_count, max(on_time) AS peak_count,
       CAST(sum(late) AS BIGINT) AS late_count
FROM minutes GROUP BY device, day"""

LIVE_DEVICE_OUTAGES = """
WITH arrivals AS (
    SELECT device, arrival_time AS silent_since,
           lead(arrival_time) OVER (PARTITION BY device ORDER BY arrival_time) AS back_at
    FROM live_readings WHERE device IS NOT NULL AND arrival_time IS NOT NULL)
SELECT *, back_at - silent_since AS silent_ms
FROM arrivals WHERE back_at IS NULL OR back_at - silent_since > 21600000"""
