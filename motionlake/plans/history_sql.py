"""DuckDB reference queries that define the expected output of the history plans."""

from string import ascii_lowercase, ascii_uppercase

from motionlake.plans.sql_parts import (
    FINITE,
    HISTORY_MEANS,
    IDENTIFIED,
    MAGNITUDE,
    floor_div,
    select_labelled_samples,
    shortened,
    utc_day,
    select_feature_windows,
)
from motionlake.schema import ACTIVITIES, READING_SCHEMA, VERSION_ORDER

_TIMELINE = "WINDOW timeline AS (PARTITION BY device ORDER BY creation_time)"
_DELAY = f"arrival_time - {floor_div('creation_time', 1_000_000)}"

HISTORICAL_MEANS = f"SELECT gt, model, {HISTORY_MEANS} FROM readings GROUP BY gt, model"


def _clipping_pass_sql(number: int) -> str:
    return f"""
kept{number + 1} AS (
    SELECT * FROM kept{number}
    WINDOW peers AS (PARTITION BY gt, model)
    QUALIFY min(m) OVER peers = max(m) OVER peers
         OR abs(m - avg(m) OVER peers) <= 3.000000000003 * stddev_pop(m) OVER peers)"""


CLIPPED_BASELINE = f"""
WITH kept0 AS (
    SELECT gt, model, {MAGNITUDE} AS m, count(*) OVER (PARTITION BY gt, model) AS reading_count
    FROM readings WHERE {FINITE}),
{",".join(map(_clipping_pass_sql, range(10)))}
SELECT gt, model, reading_count, count(*) AS kept_count,
       avg(m) AS avg_magnitude, stddev_pop(m) AS sd_magnitude
FROM kept10 GROUP BY ALL"""

MODEL_DISTRIBUTION_SHIFT = """
WITH sides AS (
    SELECT model, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS v, is_live
    FROM (SELECT *, false AS is_live FROM readings UNION ALL SELECT *, true FROM live_readings)
    WHERE model IS NOT NULL),
shares AS (
    SELECT model, axis,
           count(*) FILTER (NOT is_live) OVER whole AS hist_count,
           count(*) FILTER (is_live) OVER whole AS live_count,
           count(*) FILTER (NOT is_live) OVER so_far AS hist_so_far,
           count(*) FILTER (is_live) OVER so_far AS live_so_far
    FROM sides WHERE isfinite(v)
    WINDOW whole AS (PARTITION BY model, axis), so_far AS (PARTITION BY model, axis ORDER BY v))
SELECT model, axis, hist_count, live_count,
       max(abs(hist_so_far / hist_count - live_so_far / live_count)) AS ks_distance
FROM shares WHERE hist_count > 0 AND live_count > 0 GROUP BY ALL"""


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = (
        f"CAST({f'length({column})' if data_type == 'string' else column} AS DOUBLE)"
    )
    is_invalid = (
        f"trim({column}, ' ') = ''"
        if data_type == "string"
        else f"NOT isfinite({numeric_expr})"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       count(*) FILTER ({is_invalid}) AS odd_count,
       min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
       max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
FROM {table}"""


READINGS_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.simpleString())
    for table in ("readings", "live_readings")
    for field in READING_SCHEMA
)

HISTORY_DAILY_ARCHIVE = f"""
SELECT {utc_day("creation_time")} AS day, CAST(sum(copies) AS BIGINT) AS input_rows,
       count(*) AS stored_rows, count(DISTINCT device) AS device_count,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL) GROUP BY day"""

LATEST_READINGS_PREVIEW = f"""
SELECT CAST(place AS INTEGER) AS position, arrival_time, creation_time,
       {", ".join(map(shortened, ["device", "user_name", "model", "gt"]))}
FROM (SELECT *, row_number() OVER (
          ORDER BY arrival_time DESC NULLS LAST, creation_time DESC NULLS LAST,
                   device DESC NULLS LAST, user_name DESC NULLS LAST, model DESC NULLS LAST,
                   gt DESC NULLS LAST) AS place
      FROM live_readings)
WHERE place <= 20"""

USER_ACTIVITY_MIX = f"""
SELECT user_name,
       {", ".join(f"count(*) FILTER (label = '{name}') AS {name}_count" for name in ACTIVITIES)},
       count(*) FILTER (label IN ('', 'null')) AS unlabelled_count,
       count(*) FILTER (label NOT IN {("", "null", *ACTIVITIES)}) AS other_count,
       (stairsup_count + stairsdown_count) / nullif(count(*) - unlabelled_count, 0) AS stairs_share
FROM (SELECT user_name, translate(trim(coalesce(gt, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS label
      FROM readings)
GROUP BY user_name"""

TOP_STAIRS_USERS = """
SELECT model,
       CAST(row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, user_name) AS INTEGER)
           AS position,
       user_name, count(*) AS stairs_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS model_share
FROM readings WHERE model IS NOT NULL AND user_name IS NOT NULL AND gt LIKE '%stairs%'
GROUP BY model, user_name QUALIFY position <= 10"""


def _runs_sql(samples_sql: str, run_columns: list[str], max_gap: int) -> str:
    same_as_previous = " AND ".join(
        f"{name} = lag({name}) OVER timeline" for name in run_columns
    )
    return f"""
SELECT device, min(creation_time) AS start_time, max(creation_time) AS end_time,
       {", ".join(run_columns)}, count(*) AS sample_count
FROM (SELECT *, sum(opens) OVER timeline AS run
      FROM (SELECT *, if({same_as_previous}
                         AND creation_time - lag(creation_time) OVER timeline <= {max_gap}, 0, 1)
                          AS opens
            FROM ({samples_sql}) {_TIMELINE})
      {_TIMELINE})
GROUP BY device, run, {", ".join(run_columns)}"""


ACTIVITY_BOUTS = _runs_sql(select_labelled_samples("readings"), ["gt"], 2_000_000_000)

ACTIVITY_TRANSITIONS = f"""
SELECT from_gt, gt AS to_gt, count(*) AS change_count, count(DISTINCT device) AS device_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_gt) AS probability
FROM (SELECT *, lag(gt) OVER timeline AS from_gt,
             creation_time - lag(creation_time) OVER timeline AS gap
      FROM ({select_labelled_samples("readings", "gt <> 'null'")}) {_TIMELINE})
WHERE from_gt <> gt AND gap <= 10000000000 GROUP BY from_gt, gt"""

DAILY_ACTIVITY_TIME = f"""
SELECT *, active_seconds / sum(active_seconds) OVER (PARTITION BY user_name, day) AS day_share
FROM (SELECT user_name, {utc_day("creation_time")} AS day, gt,
             count(DISTINCT {floor_div("creation_time", 1_000_000_000)}) AS active_seconds
      FROM readings WHERE user_name IS NOT NULL AND creation_time IS NOT NULL GROUP BY ALL)"""

DAILY_INTENSITY = f"""
WITH samples AS (
    SELECT user_name, device, creation_time,
           avg(greatest({MAGNITUDE} / 9.81 - 1, 0) * 1000) AS excess
    FROM readings WHERE user_name IS NOT NULL AND {IDENTIFIED} AND {FINITE} GROUP BY ALL),
epochs AS (
    SELECT user_name, device, {floor_div("creation_time", 5_000_000_000)} AS epoch,
           (sum(excess) - max(excess)) / nullif(count(*) - 1, 0) AS effort,
           count(DISTINCT {floor_div("creation_time", 1_000_000_000)}) AS seconds
    FROM samples GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY user_name, epoch ORDER BY effort DESC NULLS LAST, seconds DESC) = 1)
SELECT user_name, {utc_day("epoch * 5000000000")} AS day,
       CAST(sum(if(effort < 45, seconds, 0)) AS BIGINT) AS sedentary_seconds,
       CAST(sum(if(effort >= 45 AND effort < 100, seconds, 0)) AS BIGINT) AS light_seconds,
       CAST(sum(if(effort >= 100 AND effort < 430, seconds, 0)) AS BIGINT) AS moderate_seconds,
       CAST(sum(if(effort >= 430, seconds, 0)) AS BIGINT) AS vigorous_seconds,
       sum(effort * seconds) / sum(seconds) FILTER (effort IS NOT NULL) AS avg_effort_mg,
       CAST(sum(if(effort IS NULL, seconds, 0)) AS BIGINT) AS unrated_seconds
FROM epochs GROUP BY 1, 2"""

_ON_FOOT = f"""
SELECT device, creation_time,
       power > 121 AND power > coalesce(earlier, 0) AND power >= coalesce(later, 0) AS is_step
FROM (SELECT *,
             max(power) OVER (timeline RANGE BETWEEN 250000000 PRECEDING AND 1 PRECEDING)
                 AS earlier,
             max(power) OVER (timeline RANGE BETWEEN 1 FOLLOWING AND 250000000 FOLLOWING) AS later
      FROM (SELECT device, creation_time, max(x * x + y * y + z * z) AS power FROM readings
            WHERE {IDENTIFIED} AND {FINITE} AND gt IN ('walk', 'stairsup', 'stairsdown')
            GROUP BY ALL)
      {_TIMELINE})"""

STEP_COUNTS = f"""
SELECT device, {utc_day("creation_time")} AS day, count(*) AS sample_count,
       count(*) FILTER (is_step) AS step_count
FROM ({_ON_FOOT}) GROUP BY ALL"""

STEP_CADENCE = f"""
SELECT device, count(*) AS interval_count, 6e10 / quantile_disc(gap, 0.5) AS steps_per_minute,
       (quantile_disc(gap, 0.75) - quantile_disc(gap, 0.25)) / quantile_disc(gap, 0.5) AS unevenness
FROM (SELECT device, creation_time - lag(creation_time) OVER timeline AS gap
      FROM ({_ON_FOOT}) WHERE is_step {_TIMELINE})
WHERE gap <= 2000000000 GROUP BY device"""

LABEL_CORRECTIONS = f"""
SELECT from_gt, to_gt, count(DISTINCT (device, creation_time)) AS sample_count,
       count(DISTINCT device) AS device_count, max(delay) AS max_delay_ms
FROM (SELECT *, lag(to_gt) OVER versions AS from_gt,
             arrival_time - min(arrival_time) OVER versions AS delay
      FROM (SELECT device, creation_time, arrival_time, max(gt) AS to_gt
            FROM (FROM readings UNION ALL FROM live_readings)
            WHERE {IDENTIFIED} AND arrival_time IS NOT NULL AND gt IS NOT NULL GROUP BY ALL)
      WINDOW versions AS (PARTITION BY device, creation_time ORDER BY arrival_time))
WHERE from_gt <> to_gt GROUP BY from_gt, to_gt"""

LABEL_GAP_FILL = f"""
WITH labelled AS ({select_labelled_samples("readings", "gt <> 'null'")}),
gaps AS (
    SELECT DISTINCT device, creation_time FROM readings WHERE {IDENTIFIED}
    EXCEPT SELECT device, creation_time FROM labelled)
SELECT g.device, g.creation_time,
       if(g.creation_time - p.creation_time <= 5000000000, p.gt, NULL) AS previous_gt,
       if(n.creation_time - g.creation_time <= 5000000000, n.gt, NULL) AS next_gt,
       if(previous_gt = next_gt, next_gt, NULL) AS filled_gt
FROM gaps AS g
ASOF LEFT JOIN labelled AS p ON g.device = p.device AND g.creation_time > p.creation_time
ASOF LEFT JOIN labelled AS n ON g.device = n.device AND g.creation_time < n.creation_time"""

ARRIVAL_DELAY_PERCENTILES = f"""
SELECT model, n AS reading_count,
       min(delay) FILTER (place * 100 >= n * 50) AS p50_ms,
       min(delay) FILTER (place * 100 >= n * 95) AS p95_ms,
       min(delay) FILTER (place * 100 >= n * 99) AS p99_ms,
       max(delay) AS max_ms, count(*) FILTER (delay < 0) AS negative_count,
       count(*) FILTER (delay > 600000) AS late_count
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY delay) AS place,
             count(*) OVER (PARTITION BY model) AS n
      FROM (SELECT model, {_DELAY} AS delay FROM readings) WHERE delay IS NOT NULL)
GROUP BY model, n"""

ARRIVAL_DISORDER = f"""
SELECT device, count(*) AS reading_count, count(*) FILTER (behind > 0) AS overtaken_count,
       greatest(max(behind), 0) AS max_lag_ns
FROM (SELECT device, max(creation_time) OVER (
                 PARTITION BY device ORDER BY arrival_time
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - creation_time AS behind
      FROM readings WHERE {IDENTIFIED} AND arrival_time IS NOT NULL)
GROUP BY device"""

DEVICE_CLOCK_DRIFT = f"""
WITH points AS (
    SELECT device, {floor_div("arrival_time", 3_600_000)} AS hour, min({_DELAY}) AS delay
    FROM readings WHERE {IDENTIFIED} AND arrival_time IS NOT NULL GROUP BY ALL),
slopes AS (
    SELECT device, 24 * median((b.delay - a.delay) / (b.hour - a.hour)) AS drift_ms_per_day
    FROM points AS a JOIN points AS b USING (device) WHERE a.hour < b.hour GROUP BY device)
SELECT device, count(*) AS point_count, median(CAST(delay AS DOUBLE)) AS offset_ms, drift_ms_per_day
FROM points LEFT JOIN slopes USING (device) GROUP BY ALL"""

DEVICE_SAMPLING_HEALTH = f"""
WITH gaps AS (
    SELECT device, copies, creation_time - lag(creation_time) OVER timeline AS gap,
           reading_index - lag(reading_index) OVER timeline AS rise
    FROM (SELECT device, creation_time, count(*) AS copies, min(reading_index) AS reading_index
          FROM readings WHERE {IDENTIFIED} GROUP BY ALL)
    {_TIMELINE})
SELECT device, count(*) AS sample_count, CAST(sum(copies - 1) AS BIGINT) AS repeat_count,
       quantile_disc(gap, 0.5) FILTER (gap <= 60000000000) AS median_interval_ns,
       count(*) FILTER (gap > 1000000000 AND gap <= 60000000000) AS dropout_count,
       CAST(coalesce(sum(rise - 1) FILTER (gap <= 60000000000 AND rise > 1), 0) AS BIGINT)
           AS lost_count
FROM gaps GROUP BY device"""

_MAX_MAGNITUDE_SAMPLES = f"""
    SELECT device, creation_time, x, y, z FROM readings WHERE {IDENTIFIED} AND {FINITE}
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time ORDER BY x DESC, y DESC, z DESC) = 1"""

STUCK_SENSOR_RUNS = f"""
SELECT device, start_time, end_time, sample_count, x, y, z
FROM ({_runs_sql(_MAX_MAGNITUDE_SAMPLES, ["x", "y", "z"], 1_000_000_000)}) WHERE sample_count >= 10"""

_DISTANCE = "sqrt((x - offset_x) ^ 2 + (y - offset_y) ^ 2 + (z - offset_z) ^ 2)"


def _calibration_pass_sql(number: int) -> str:
    offsets = ", ".join(
        f"avg({axis} - coalesce(9.81 * ({axis} - offset_{axis}) / nullif({_DISTANCE}, 0), 0))"
        for axis in "xyz"
    )
    return f"""
fit{number + 1}(device, offset_x, offset_y, offset_z) AS (
    SELECT device, {offsets} FROM resting JOIN fit{number} USING (device) GROUP BY device)"""


DEVICE_CALIBRATION = f"""
WITH resting AS MATERIALIZED (
    SELECT device, x, y, z FROM readings
    WHERE device IS NOT NULL AND gt IN ('sit', 'stand') AND {MAGNITUDE} BETWEEN 8.8 AND 10.8),
fit0(device, offset_x, offset_y, offset_z) AS (
    SELECT device, 0.0, 0.0, 0.0 FROM resting GROUP BY device HAVING count(*) >= 30),
{",".join(map(_calibration_pass_sql, range(10)))}
SELECT device, count(*) AS reading_count, offset_x, offset_y, offset_z,
       sqrt(avg(({MAGNITUDE} - 9.81) ^ 2)) AS error_before,
       sqrt(avg(({_DISTANCE} - 9.81) ^ 2)) AS error_after
FROM resting JOIN fit10 USING (device) GROUP BY ALL"""

SHARED_DEVICE_GROUPS = """
WITH RECURSIVE worn AS (
    SELECT DISTINCT user_name, device FROM (FROM readings UNION ALL FROM live_readings)
    WHERE user_name IS NOT NULL AND device IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_name AS a, b.user_name AS b FROM worn a JOIN worn b USING (device)),
reach(user_name, other) AS (
    SELECT a, b FROM links UNION SELECT user_name, b FROM reach JOIN links ON other = a),
members AS (SELECT user_name, min(other) AS group_name FROM reach GROUP BY user_name)
SELECT user_name, group_name, user_count, device_count
FROM members JOIN (
    SELECT group_name, count(DISTINCT user_name) AS user_count,
           count(DISTINCT device) AS device_count
    FROM members JOIN worn USING (user_name) GROUP BY group_name) USING (group_name)"""

MOTION_WINDOW_STATS = f"""
WITH votes AS (
    SELECT device, {floor_div("creation_time", 2_000_000_000)} * 2000000000 AS window_start, gt
    FROM readings WHERE {IDENTIFIED} AND {FINITE} AND gt IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY device, window_start ORDER BY count(*) DESC, gt) = 1)
SELECT * EXCLUDE (label, user_name, model)
FROM ({select_feature_windows("readings")}) LEFT JOIN votes USING (device, window_start)"""

RESAMPLED_SIGNAL = f"""
WITH samples AS (
    SELECT device, creation_time, avg(x) AS x, avg(y) AS y, avg(z) AS z
    FROM readings WHERE {IDENTIFIED} AND {FINITE} GROUP BY ALL),
spans AS (
    SELECT *, lead(creation_time) OVER timeline AS next_time, lead(x) OVER timeline AS next_x,
           lead(y) OVER timeline AS next_y, lead(z) OVER timeline AS next_z
    FROM samples {_TIMELINE}),
between_samples AS (
    SELECT *, 100000000 * unnest(generate_series({floor_div("creation_time", 100_000_000)} + 1,
                                                 {floor_div("next_time - 1", 100_000_000)}))
                                                     AS grid_time
    FROM spans WHERE next_time - creation_time <= 1000000000)
SELECT device, creation_time AS grid_time, x, y, z FROM samples WHERE creation_time % 100000000 = 0
UNION ALL
SELECT device, grid_time, x + (next_x - x) * part, y + (next_y - y) * part, z + (next_z - z) * part
FROM (SELECT *, (grid_time - creation_time) / (next_time - creation_time) AS part
      FROM between_samples)"""

PAIRED_DEVICE_ALIGNMENT = f"""
WITH samples AS (
    SELECT user_name, device, creation_time, max({MAGNITUDE}) AS magnitude
    FROM readings WHERE user_name IS NOT NULL AND {IDENTIFIED} AND {FINITE} GROUP BY ALL)
SELECT a.user_name, a.device, a.creation_time, b.device AS other_device,
       b.creation_time AS other_time, a.magnitude, b.magnitude AS other_magnitude
FROM samples AS a JOIN samples AS b
  ON a.user_name = b.user_name AND a.device < b.device
 AND b.creation_time BETWEEN a.creation_time - 100000000 AND a.creation_time + 100000000
QUALIFY row_number() OVER (
    PARTITION BY a.user_name, a.device, a.creation_time, b.device
    ORDER BY abs(b.creation_time - a.creation_time), b.creation_time) = 1"""

_BOUTS_AND_FAULTS = f"""
WITH samples AS (
    SELECT * FROM readings WHERE {IDENTIFIED} AND gt IS NOT NULL AND {FINITE}
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time
        ORDER BY arrival_time DESC NULLS LAST, gt DESC, x DESC, y DESC, z DESC) = 1),
bouts AS ({_runs_sql("FROM samples", ["gt"], 2_000_000_000)}),
faults(device, fault_kind, fault_start, fault_end) AS (
    SELECT device, 'stuck', start_time, end_time
    FROM ({_runs_sql("FROM samples", ["x", "y", "z"], 1_000_000_000)}) WHERE sample_count >= 10
    UNION ALL
    (SELECT device, 'dropout', lag(creation_time) OVER timeline AS earlier, creation_time
     FROM samples {_TIMELINE}
     QUALIFY creation_time - earlier BETWEEN 1000000001 AND 60000000000)
    UNION ALL
    SELECT device, 'spike', creation_time, creation_time
    FROM samples WHERE x * x + y * y + z * z > 1600)"""

BOUT_FAULT_OVERLAPS = f"""{_BOUTS_AND_FAULTS}
SELECT device, start_time AS bout_start, end_time AS bout_end, gt, fault_kind, fault_start,
       fault_end, least(end_time, fault_end) - greatest(start_time, fault_start) AS overlap_ns
FROM bouts JOIN faults USING (device) WHERE start_time <= fault_end AND fault_start <= end_time"""

CLEAN_BOUT_STRETCHES = f"""{_BOUTS_AND_FAULTS},
holes AS (
    SELECT device, CAST(fault_start AS HUGEINT) - 500000000 AS hole_start,
           CAST(fault_end AS HUGEINT) + 500000000 AS hole_end
    FROM faults),
beginnings AS (
    SELECT device, start_time, end_time, gt, start_time AS clean_start FROM bouts
    UNION
    SELECT device, start_time, end_time, gt, hole_end + 1 FROM bouts JOIN holes USING (device)
    WHERE hole_end + 1 BETWEEN start_time AND end_time),
clean AS (
    SELECT device, start_time, end_time, gt, clean_start,
           least(end_time, min(hole_start - 1) FILTER (hole_end >= clean_start)) AS clean_end
    FROM beginnings LEFT JOIN holes USING (device)
    GROUP BY device, start_time, end_time, gt, clean_start HAVING clean_start <= clean_end)
SELECT clean.device, start_time AS bout_start, end_time AS bout_end, clean.gt,
       CAST(clean_start AS BIGINT) AS clean_start, CAST(clean_end AS BIGINT) AS clean_end,
       count(creation_time) AS sample_count
FROM clean LEFT JOIN samples
    ON samples.device = clean.device AND creation_time BETWEEN clean_start AND clean_end
GROUP BY ALL"""

RECORDING_LOAD = f"""
WITH samples AS (
    SELECT *, coalesce(CAST(creation_time AS HUGEINT) - lag(creation_time) OVER own > 30000000000,
                       true) AS opens
    FROM (SELECT DISTINCT model, device, creation_time FROM readings WHERE {IDENTIFIED})
    WINDOW own AS (PARTITION BY model, device ORDER BY creation_time)),
recordings AS (
    SELECT model, CAST(min(creation_time) AS HUGEINT) AS began,
           CAST(max(creation_time) AS HUGEINT) AS ended,
           (count(*) - 1) * 1000000000 // greatest(ended - began, 1) AS rate
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY model, device ORDER BY creation_time) AS run
          FROM samples)
    GROUP BY model, device, run),
instants AS (
    SELECT model, began AS instant FROM recordings UNION SELECT model, ended + 1 FROM recordings),
loads AS (
    SELECT instants.model, instant, count(rate) AS recording_count, sum(rate) AS total_rate
    FROM instants LEFT JOIN recordings
        ON instants.model IS NOT DISTINCT FROM recordings.model AND instant BETWEEN began AND ended
    GROUP BY ALL),
changes AS (
    FROM loads QUALIFY [recording_count, total_rate] IS DISTINCT FROM
        lag([recording_count, total_rate]) OVER (PARTITION BY model ORDER BY instant)),
stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY model ORDER BY instant) AS next_change FROM changes)
SELECT model, CAST(instant AS BIGINT) AS start_time, CAST(next_change - 1 AS BIGINT) AS end_time,
       recording_count, CAST(total_rate AS BIGINT) AS samples_per_second
FROM stretches WHERE recording_count > 0"""

ACTIVITY_SPECTRUM = f"""
WITH placed AS (
    SELECT device, gt, model, {floor_div("creation_time", 4_000_000_000)} AS slot,
           (creation_time - slot * 4000000000) / 1e9 AS t, {MAGNITUDE} AS magnitude
    FROM readings WHERE {IDENTIFIED} AND gt IS NOT NULL AND model IS NOT NULL AND {FINITE}),
centred AS (
    SELECT *, if(min(magnitude) OVER own = max(magnitude) OVER own, 0,
                 magnitude - avg(magnitude) OVER own) AS d
    FROM placed WINDOW own AS (PARTITION BY device, gt, model, slot)
    QUALIFY count(*) OVER own >= 16),
powers AS (
    SELECT gt, model, CAST(rhythm AS INTEGER) AS cycles_per_minute,
           avg(d * cos(pi() * rhythm / 30 * t)) ^ 2 + avg(d * sin(pi() * rhythm / 30 * t)) ^ 2
               AS power
    FROM centred, range(30, 181, 6) AS rhythms(rhythm) GROUP BY device, gt, model, slot, rhythm)
SELECT gt, model, cycles_per_minute, count(*) AS window_count, avg(power) AS avg_power,
       row_number() OVER (PARTITION BY gt, model ORDER BY avg(power) DESC, cycles_per_minute) = 1
           AS dominant
FROM powers GROUP BY gt, model, cycles_per_minute"""


def _normalize_text_sql(column: str) -> str:
    lowercased = (
        f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"nullif(nullif({lowercased}, ''), 'null') AS {column}"


CURATED_HISTORY = f"""
WITH kept AS (
    SELECT * FROM readings WHERE {IDENTIFIED} AND {FINITE}
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in VERSION_ORDER)}) = 1
        AND x * x + y * y + z * z <= 1600),
clocks AS (
    SELECT device, list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) + 1) // 2]
                       AS median
    FROM (SELECT device, {_DELAY} AS delay FROM kept) GROUP BY device)
SELECT device, creation_time, if(median < 0 OR median > 259200000, median, 0) AS offset_ms,
       {floor_div("creation_time", 1_000_000)} + offset_ms AS measured_ms,
       DATE '1970-01-01' + CAST({floor_div("measured_ms", 86_400_000)} AS INTEGER) AS day,
       user_name, {_normalize_text_sql("model")}, {_normalize_text_sql("gt")}, x, y, z
FROM kept JOIN clocks USING (device)"""

FEED_REPEATS_OF_HISTORY = "FROM live_readings INTERSECT ALL FROM readings"

FEED_ADDITIONS_TO_HISTORY = "FROM live_readings EXCEPT ALL FROM readings"
