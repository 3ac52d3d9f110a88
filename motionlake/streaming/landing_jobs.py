"""Streaming jobs that read from the landing folder."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide
from pyspark.sql.types import StringType, StructField, StructType

from motionlake.analyses.baselines import (
    join_historical_means,
    compute_historical_means,
)
from motionlake.analyses.landing import infer_fields, to_schema
from motionlake.functions.json_text import is_blank
from motionlake.operators.aggregates import (
    GROUPING_ID,
    count_by,
    to_means,
    totals_by,
    with_subtotals,
)
from motionlake.operators.codec import json_fields
from motionlake.operators.selection import STAIRS_COLUMNS, drop_nulls, filter_stairs
from motionlake.schema import ACTIVITY_AND_MODEL, METADATA_COLUMNS, COLUMN_TO_JSON_KEY
from motionlake.sources.landing import LandingFolder
from motionlake.storage.location import Location
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming.job import AVAILABLE_NOW_TRIGGER, Job, Running
from motionlake.streaming.progress import observe_row_count
from motionlake.streaming.sinks import (
    append_table,
    print_table,
    replace_table,
    snapshot_each_batch,
)

INTAKE_LOG_SCHEMA = "batch_id long, file_name string, input_rows long, total_rows long"


def _count_activities(folder: LandingFolder) -> DataFrame:
    return count_by(observe_row_count(folder.reading_stream(["gt"])), ["gt"])


def _read_measurement_stream(folder: LandingFolder) -> DataFrame:
    """Stream the activity, model and all numeric non-metadata columns in the folder's schema."""
    measure_columns = [
        name for name in folder.numeric_columns if name not in METADATA_COLUMNS
    ]
    return folder.reading_stream([*ACTIVITY_AND_MODEL, *measure_columns])


def start_activity_counts(folder: LandingFolder, job: Job) -> Running:
    """Maintain a running count of readings per activity label."""
    return replace_table(_count_activities(folder), job)


def start_single_count(folder: LandingFolder, job: Job) -> Running:
    """Add all pending files to the counts in one batch, print them and stop, ignoring the folder's
    file limit and the job's trigger. No batch runs if there are no new files.
    """
    unthrottled_folder = replace(folder, files_per_batch=None)
    return print_table(
        _count_activities(unthrottled_folder),
        replace(job, trigger=AVAILABLE_NOW_TRIGGER),
    )


def start_count_snapshots(folder: LandingFolder, job: Job) -> Running:
    """Snapshot the activity counts after each batch."""
    return snapshot_each_batch(_count_activities(folder), job)


def start_stairs_readings(folder: LandingFolder, job: Job) -> Running:
    """Append every reading taken on stairs, with its model and timestamps."""
    return append_table(filter_stairs(folder.reading_stream(STAIRS_COLUMNS)), job)


def start_activity_cube(folder: LandingFolder, job: Job) -> Running:
    """Maintain running means of the measures by activity and model, with all subtotals."""
    totals = totals_by(_read_measurement_stream(folder), ACTIVITY_AND_MODEL)
    return replace_table(
        totals, job, lambda df: to_means(with_subtotals(df, ACTIVITY_AND_MODEL))
    )


def pin_schema(
    folder: LandingFolder, path: str, base_schema: StructType
) -> LandingFolder:
    """Return the folder with ``base_schema`` plus the other fields inferred on the first call."""
    fields = SnapshotTable(folder.spark, path).read_or_fill(
        lambda: infer_fields(folder.lines())
    )
    extra_fields = [
        field for field in to_schema(fields) if field.name not in base_schema.names
    ]
    return replace(folder, schema=StructType([*base_schema, *extra_fields]))


def start_inferred_cube(folder: LandingFolder, job: Job) -> Running:
    """Maintain running means of the inferred numeric fields, one row per group and field.

    The schema is inferred on the first run and persisted, so restarts use the same measures.
    """
    key_fields = [
        StructField(COLUMN_TO_JSON_KEY[name], StringType())
        for name in ACTIVITY_AND_MODEL
    ]
    folder = pin_schema(folder, job.path("fields"), StructType(key_fields))
    readings = _read_measurement_stream(folder)
    measure_fields = json_fields(readings.columns[len(key_fields) :], folder.schema)

    def compute_field_means(totals: DataFrame) -> DataFrame:
        means = [
            struct(
                lit(field.name),
                col(f"n_{name}"),
                try_divide(f"sum_{name}", f"n_{name}"),
            )
            for name, field in measure_fields.items()
        ]
        struct_type = "struct<field_name: string, value_count: long, avg_value: double>"
        means_array = array(*[mean.cast(struct_type) for mean in means]).cast(
            f"array<{struct_type}>"
        )
        cube = with_subtotals(totals, ACTIVITY_AND_MODEL)
        return cube.select(*ACTIVITY_AND_MODEL, GROUPING_ID, inline(means_array))

    return replace_table(
        totals_by(readings, ACTIVITY_AND_MODEL), job, compute_field_means
    )


def snapshot_history(folder: LandingFolder, job: Job) -> DataFrame:
    """Return historical means over the files present when this was first called for the job."""
    columns = [*ACTIVITY_AND_MODEL, *folder.numeric_columns]
    table = SnapshotTable(folder.spark, job.path("history"))
    return table.read_or_fill(
        lambda: compute_historical_means(folder.readings(columns))
    )


def start_live_vs_history(folder: LandingFolder, job: Job) -> Running:
    """Join running means per activity and model to the snapshot of historical means."""
    history = snapshot_history(folder, job)
    totals = totals_by(
        drop_nulls(_read_measurement_stream(folder), *ACTIVITY_AND_MODEL),
        ACTIVITY_AND_MODEL,
    )
    return replace_table(join_historical_means(to_means(totals), history), job)


def start_intake_log(folder: LandingFolder, job: Job) -> Running:
    """Log the non-blank line count and running total for each batch and file."""
    spark = folder.spark
    log_dir = Location(spark, job.path("log")).make_folder()
    source_log_dir = Location(spark, job.path("checkpoint/sources/0"))

    def get_log_file(batch_id: int) -> Location:
        return log_dir / f"batch-{batch_id:012d}.json"

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_log_file(batch_id).exists():
            return
        file_names = list(
            dict.fromkeys(
                map(folder.file_at, _list_batch_files(source_log_dir, batch_id))
            )
        )
        if len(file_names) == 1:
            counts = {file_names[0]: batch_df.count()}
        else:
            counts = dict(count_by(batch_df, ["file_name"]).collect())
        total = (
            _read_last_record(get_log_file(batch_id - 1))["total_rows"]
            if batch_id
            else 0
        )
        records = []
        for name in file_names:
            row_count = counts.get(name, 0)
            total += row_count
            records.append(
                dict(
                    batch_id=batch_id,
                    file_name=name,
                    input_rows=row_count,
                    total_rows=total,
                )
            )
        get_log_file(batch_id).create_once("\n".join(map(json.dumps, records)))

    non_blank_lines = (
        folder.line_stream().filter(~is_blank("line_text")).select("file_name")
    )
    query = job.for_each_batch(non_blank_lines, log_batch)
    return Running(
        query, lambda: spark.read.schema(INTAKE_LOG_SCHEMA).json(log_dir.path)
    )


def _read_last_record(file: Location) -> dict:
    return json.loads(file.read_text().rpartition("\n")[2])


def _list_batch_files(source_log_dir: Location, batch_id: int) -> list[str]:
    """List a batch's input files from the checkpoint, since its rows don't reveal empty files."""
    batch_file = source_log_dir / str(batch_id)
    compact_file = source_log_dir / f"{batch_id}.compact"
    _, *lines = (
        (batch_file if batch_file.exists() else compact_file).read_text().splitlines()
    )
    return [
        entry["path"]
        for entry in map(json.loads, lines)
        if entry["batchId"] == batch_id
    ]
