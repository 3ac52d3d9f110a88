"""Basic plans, each demonstrating a single source, sink, operator or streaming behaviour."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from motionlake.analyses import baselines, landing, messages
from motionlake.analyses.activities import with_activity_class
from motionlake.analyses.messages import POSITION_COLUMNS
from motionlake.functions import labels
from motionlake.functions.json_text import IS_OBJECT
from motionlake.operators import selection
from motionlake.operators.aggregates import GROUPING_ID, count_by, cube_means
from motionlake.operators.codec import decode, encode, payload_text
from motionlake.plans import SWITCH_OVER
from motionlake.plans.landing import file_intake_log, replay_landing_folder
from motionlake.plans.topics import create_topic
from motionlake.schema import (
    ACTIVITY_AND_MODEL,
    DATA_FILE_GLOB,
    READING_SCHEMA,
    SAMPLE_KEY,
)
from motionlake.session import create_inline_df
from motionlake.sources.dataset import Dataset
from motionlake.sources.topics import Edge
from motionlake.storage.scratch import make_unique_path, materialize
from motionlake.streaming import landing_jobs, sinks
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, Job
from motionlake.streaming.monitor import count_result_rows, run_concurrently

# Files per micro-batch, low enough that the batching plans produce several batches.
FEW_FILES = 20


def _live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(Dataset(spark, data_dir).live_stream(), ["gt"])


def json_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder in batch mode."""
    with replay_landing_folder(spark, data_dir) as folder:
        return materialize(folder.readings().drop("file_name"), "readings")


def json_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON field's type in a stream opened with the folder's inferred schema."""
    with replay_landing_folder(spark, data_dir) as folder:
        schema = landing.to_schema(landing.infer_fields(folder.lines()))
        stream_df = replace(folder, schema=schema).reading_stream()
    field_types = [
        (key, data_type) for key, (_, data_type) in zip(schema.names, stream_df.dtypes)
    ]
    return create_inline_df(spark, field_types, "field_name string, data_type string")


def json_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder as a stream, processing each file once."""
    job = Job.fresh(spark, "json_file_stream")
    with replay_landing_folder(spark, data_dir) as folder:
        return sinks.append_table(folder.reading_stream(), job).wait()


def json_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the files that match the data file glob."""
    with Dataset(spark, data_dir).landing_folder(pattern=DATA_FILE_GLOB) as folder:
        return materialize(folder.readings(), "readings")


def json_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readings from valid JSON lines, skipping malformed ones."""
    with replay_landing_folder(spark, data_dir) as folder:
        valid_df = messages.lines_to_payloads(folder.lines())
        return materialize(
            decode(valid_df, "msg_value").select(*READING_SCHEMA.names), "readings"
        )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from its earliest offsets; return each partition's offset range and count."""
    stream_df = Dataset(spark, data_dir).topic().stream(Edge.EARLIEST)
    offset_ranges_df = stream_df.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("message_count"),
    )
    return sinks.replace_table(
        offset_ranges_df, Job.fresh(spark, "topic_replay")
    ).wait()


def sql_over_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a streaming aggregate's result table by name in SQL."""
    sinks.replace_table(
        _live_counts(spark, data_dir), Job.fresh(spark, "label_counts")
    ).wait()
    return spark.sql("SELECT * FROM label_counts")


def memory_sink_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bounded aggregate (eight activity classes) to a memory sink in complete mode."""
    counts_df = count_by(
        with_activity_class(Dataset(spark, data_dir).live_stream()), ["activity"]
    )
    return sinks.memory_table(counts_df, Job.fresh(spark, "class_counts")).wait()


def named_sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new rows to a named table. The output is unbounded, so it goes to storage, not memory."""
    stairs_df = selection.filter_stairs(Dataset(spark, data_dir).live_stream())
    sinks.append_table(stairs_df, Job.fresh(spark, "live_stairs")).wait()
    return spark.table("live_stairs")


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print an aggregate to the console after each micro-batch."""
    return sinks.print_table(
        _live_counts(spark, data_dir), Job.fresh(spark, "printed")
    ).wait()


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live readings as keyless messages, then read them back and decode them."""
    topic = create_topic(spark)
    topic.publish(Dataset(spark, data_dir).live(), messages.reading_payloads)
    return decode(topic.read(), "msg_value", special_numbers=True).select(
        *READING_SCHEMA.names
    )


def derive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the boolean ``stairs`` column to the live readings."""
    return selection.flag_stairs(Dataset(spark, data_dir).live())


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings whose stairs flag is true, dropping both false and null."""
    return selection.filter_stairs(
        Dataset(spark, data_dir).live(), READING_SCHEMA.names
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings with a non-null label, including the literal string 'null'."""
    return selection.drop_nulls(Dataset(spark, data_dir).live(), "gt")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns case-insensitively, preserving the caller's casing in the result."""
    return (
        Dataset(spark, data_dir)
        .live()
        .select("gt", "Model", "Arrival_Time", "Creation_Time")
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the timestamp and index columns from the live readings."""
    return selection.drop_metadata_columns(Dataset(spark, data_dir).live())


def drop_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the timestamp and index means from a cube, which prunes those columns from the scan."""
    cube_df = cube_means(Dataset(spark, data_dir).history(), ACTIVITY_AND_MODEL)
    return selection.drop_metadata_columns(cube_df, prefix="avg_")


def message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, user, activity and device of each message across all topics."""
    return messages.summarise_messages(Dataset(spark, data_dir).table("topic_messages"))


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a streaming cube to historical means. Subtotals are dropped, as null keys never match."""
    dataset = Dataset(spark, data_dir)
    baseline_df = materialize(
        baselines.compute_historical_means(dataset.history()), "history"
    )
    cube_df = cube_means(
        selection.drop_metadata_columns(dataset.live_stream()), ACTIVITY_AND_MODEL
    )
    joined_df = baselines.join_historical_means(cube_df, baseline_df).drop(GROUPING_ID)
    return sinks.replace_table(joined_df, Job.fresh(spark, "stream_static_join")).wait()


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of live readings per label, with null as a separate group."""
    job = Job.fresh(spark, "running_count")
    return sinks.replace_table(_live_counts(spark, data_dir), job).wait()


def running_cube_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of every numeric column over a cube of activity and model."""
    cube_df = cube_means(Dataset(spark, data_dir).live_stream(), ACTIVITY_AND_MODEL)
    return sinks.replace_table(cube_df, Job.fresh(spark, "running_cube_means")).wait()


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 oldest historical readings, truncating long strings for display."""
    history_df = Dataset(spark, data_dir).history().select(*SAMPLE_KEY, "gt")
    order_by = [asc_nulls_last(name) for name in ("creation_time", "device", "gt")]
    return selection.preview(history_df, order_by)


def label_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical readings per label and flag matches of the case-sensitive stairs pattern."""
    counts_df = count_by(Dataset(spark, data_dir).history(), ["gt"])
    return counts_df.withColumn("matches", labels.label_like(labels.STAIRS_PATTERN))


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload as an unparsed string."""
    return (
        Dataset(spark, data_dir)
        .topic()
        .read()
        .select(*POSITION_COLUMNS, payload_text().alias("json"))
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each live reading to JSON, including null fields."""
    return Dataset(spark, data_dir).live().select(encode().cast("string").alias("json"))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of payloads into readings. Malformed payloads yield rows with null fields."""
    decoded_df = decode(Dataset(spark, data_dir).topic().stream(), "msg_value")
    readings_df = decoded_df.select(*POSITION_COLUMNS, IS_OBJECT, *READING_SCHEMA.names)
    return sinks.append_table(readings_df, Job.fresh(spark, "decode_records")).wait()


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract selected fields from each payload, returning null for missing keys."""
    fields = ["device", "model", "reading_index"]
    decoded_df = decode(Dataset(spark, data_dir).topic().read(), "msg_value", fields)
    return decoded_df.select(*POSITION_COLUMNS, *fields)


def trigger_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a long-running streaming count on an empty folder and process files as they arrive."""
    job = Job.fresh(spark, "trigger_default", trigger=MICRO_BATCH_TRIGGER)
    with Dataset(spark, data_dir).landing_replay() as replay:
        query = landing_jobs.start_activity_counts(
            replay.folder(files_per_batch=None), job
        )
        try:
            replay.land(replay.waiting)
        finally:
            counts_df = query.finish()
    return counts_df


def trigger_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single-batch count twice: once for the earlier files and once for the later ones."""
    job = Job.fresh(spark, "trigger_once")
    with Dataset(spark, data_dir).landing_replay() as replay:
        for _ in replay.in_two_loads(SWITCH_OVER):
            counts_df = landing_jobs.start_single_count(replay.folder(), job).wait()
    return counts_df


def file_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows in each micro-batch, with a limit of 20 files per batch."""
    batches = file_intake_log(spark, data_dir, FEW_FILES, listed_only=False).groupBy(
        "batch_id"
    )
    return batches.agg(
        count("*").alias("file_count"), F.sum("input_rows").alias("input_rows")
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stairs readings job from its checkpoint without losing or duplicating rows."""
    job = Job.fresh(spark, "checkpoint_resume")
    with Dataset(spark, data_dir).landing_replay() as replay:
        folder = replay.folder(files_per_batch=None)
        for _ in replay.in_two_loads(SWITCH_OVER):
            stairs_df = landing_jobs.start_stairs_readings(folder, job).wait()
    return stairs_df


def concurrent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three concurrent queries on one stream and return each result's row count."""
    stream_df = Dataset(spark, data_dir).live_stream()
    cube_df = cube_means(selection.drop_metadata_columns(stream_df), ACTIVITY_AND_MODEL)
    query_starters = {
        "counts": partial(sinks.replace_table, count_by(stream_df, ["gt"])),
        "stairs": partial(sinks.append_table, selection.filter_stairs(stream_df)),
        "cube": partial(sinks.replace_table, cube_df),
    }
    return count_result_rows(
        run_concurrently(query_starters, make_unique_path(spark, "concurrent_queries"))
    )


def result_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the running count after each micro-batch of 20 files."""
    job = Job.fresh(spark, "result_snapshots")
    with Dataset(spark, data_dir).landing_replay() as replay:
        for folder in replay.in_batches_of(FEW_FILES):
            snapshots_df = landing_jobs.start_count_snapshots(folder, job).wait()
    return snapshots_df
