"""DuckDB reference queries for the machine learning plans that have an exact expected output."""

from motionlake.plans.sql_parts import select_feature_windows

_FEATURE_COLUMNS = ["avg_x", "avg_y", "avg_z", "sd_x", "sd_y", "sd_z"]
_DISTANCE = " + ".join(f"(w.{name} - c.{name}) ^ 2" for name in _FEATURE_COLUMNS)


def _clustering_pass_sql(number: int) -> str:
    centroid_exprs = ", ".join(
        f"coalesce(avg(m.{name}), any_value(c.{name})) AS {name}"
        for name in _FEATURE_COLUMNS
    )
    return f"""
centres{number + 1} AS MATERIALIZED (
    SELECT cluster, count(m.device) AS window_count, {centroid_exprs}
    FROM centres{number} AS c LEFT JOIN (
        SELECT w.*, c.cluster FROM points AS w, centres{number} AS c
        QUALIFY row_number() OVER (
            PARTITION BY w.device, w.window_start ORDER BY {_DISTANCE}, c.cluster) = 1
    ) AS m USING (cluster)
    GROUP BY cluster)"""


MOTION_CLUSTERS = f"""
WITH points AS MATERIALIZED ({select_feature_windows("readings")}),
centres0 AS MATERIALIZED (
    SELECT label AS cluster, {", ".join(f"avg({name}) AS {name}" for name in _FEATURE_COLUMNS)}
    FROM points WHERE label IS NOT NULL GROUP BY label),
{",".join(map(_clustering_pass_sql, range(10)))}
SELECT * FROM centres10"""
