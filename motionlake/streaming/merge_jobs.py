"""Deduplication, upsert and join jobs that track individual readings indefinitely.

These jobs have no watermark, so late readings are never dropped. The history is too large for the
state store and is kept in a table. The other jobs use Spark's RocksDB state store, so the cost of a
batch depends on its own size rather than on the accumulated state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    expr,
    isnan,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from motionlake.functions.labels import is_labelled
from motionlake.functions.signal import all_not_null
from motionlake.functions.times import MILLISECOND, MINUTE, floor_div, utc_day
from motionlake.operators.aggregates import ROW_COUNT, max_row_per_key
from motionlake.operators.codec import decode_identified
from motionlake.operators.selection import drop_nulls
from motionlake.schema import AXES, READING_SCHEMA, SAMPLE_KEY, VERSION_ORDER
from motionlake.session import overridden
from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import Topic
from motionlake.storage.location import Location
from motionlake.storage.tables import AppendTable, PartitionedTable
from motionlake.streaming.job import Job, Running, StateSize
from motionlake.streaming.sinks import RESULT_TABLE, append_table, cached, replace_table
from motionlake.streaming.topic_jobs import subscribe

# Gives about four million rows per partition for a month of history.
HISTORY_ROWS_PER_BUCKET = 2**27
# Otherwise a stream-stream join opens four RocksDB stores per partition, each with its own files
# and buffers.
_JOIN_STATE_FORMAT_CONF = {"spark.sql.streaming.join.stateFormatVersion": 3}
# Width of a range join bin (cell), in multiples of the conflict tolerance (steps). Wider bins
# replicate fewer readings into the next bin, but need more comparisons per reading.
_STEPS_PER_CELL = 3


def _normalize_float(axis: str) -> Column:
    """Normalize signed zeros and NaNs, since state keys are compared as bytes."""
    return when(isnan(axis), float("nan")).otherwise(col(axis) + 0.0)


def start_deduplication(feed: DataFrame, job: Job) -> Running:
    """Deduplicate readings. Resends differ only in ``arrival_time``, so that column is dropped.

    ``dropDuplicates`` would send every copy of a reading to one task, whereas an aggregate combines
    them before the shuffle. The state holds the timestamps of the first and last batch containing
    the reading, which are deterministic on replay. A reading is new while the two are equal.
    """
    readings = feed.drop("arrival_time").withColumns(
        {axis: _normalize_float(axis) for axis in AXES}
    )
    grouped = readings.withColumn("_batch", current_timestamp()).groupBy(
        *readings.columns
    )
    flagged_df = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
    return append_table(
        flagged_df.filter("_new").drop("_new"), job, StateSize.MANY_GROUPS, "update"
    )


def start_history_upsert(
    feed: DataFrame, history: DataFrame, job: Job, buckets: int | None = None
) -> Running:
    """Upsert the feed into the history, keeping the highest version of each reading.

    The history is loaded on the first run only and partitioned by day and bucket. Each batch
    rewrites only the affected partitions, so the job is stateless and tolerates duplicate or
    out-of-order rows. ``action`` compares a row with the original history: kept, updated or
    inserted. Rows missing a device or creation time go to the job's ``quarantine`` table.

    The number of ``buckets`` per day is fixed on the first run, by default from the history's size.
    Rows are bucketed by device and hour, so a late upload touches few buckets and a high-volume
    device is spread over many.
    """
    spark = feed.sparkSession
    table = PartitionedTable(
        spark, job.path(RESULT_TABLE), partition_by=["day", "bucket"]
    )
    quarantine = AppendTable(spark, job.path("quarantine"))
    bucket_count_file = Location(spark, job.path("buckets"))
    if not bucket_count_file.exists():
        bucket_count_file.create_once(
            str(buckets or history.count() // HISTORY_ROWS_PER_BUCKET + 1)
        )
    bucket_hash = xxhash64("device", floor_div("creation_time", 60 * MINUTE))
    partition_columns = {
        "day": utc_day(),
        "bucket": pmod(bucket_hash, lit(int(bucket_count_file.read_text()))),
    }

    def quarantine_null_keys(df: DataFrame, version: int) -> DataFrame:
        quarantine.append(
            df.filter(~all_not_null(*SAMPLE_KEY)).select(*READING_SCHEMA.names), version
        )
        return drop_nulls(df, *SAMPLE_KEY).select(*READING_SCHEMA.names)

    initial_df = max_row_per_key(
        quarantine_null_keys(history, 0), SAMPLE_KEY, VERSION_ORDER
    )
    table.replace(
        initial_df.withColumns({"action": lit("kept"), **partition_columns}), 0
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            incoming_df = quarantine_null_keys(batch_df, batch_id + 1)
            existing_df = table.read(like=incoming_df.withColumns(partition_columns))
            table.replace(
                _merged(existing_df, incoming_df).withColumns(partition_columns),
                batch_id + 1,
            )

    query = job.for_each_batch(feed, upsert_batch)
    return Running(query, lambda: table.read().select(*READING_SCHEMA.names, "action"))


def _merged(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep the highest version per key. Existing rows win ties, as incoming rows have no action."""
    combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    readings = combined_df.groupBy(*reversed(SAMPLE_KEY)).agg(
        F.max(struct(*VERSION_ORDER, "action")).alias("winner"),
        bool_or(col("action") != "inserted").alias("historic"),
    )
    change_type = when(col("historic"), "updated").otherwise("inserted")
    latest_df = readings.select(*SAMPLE_KEY, "winner.*", change_type.alias("changed"))
    return latest_df.withColumn("action", coalesce("action", "changed")).drop("changed")


def start_merged_counts(folder: LandingFolder, topic: Topic, job: Job) -> Running:
    """Count distinct readings per activity across the folder and the topic, broken down by source.

    Each reading is counted once for its source and once for ``any``. The breakdown is derived from
    those counts by inclusion-exclusion.
    """
    sources = {
        "file": decode_identified(folder.line_stream(), "line_text", ["gt"]),
        "topic": decode_identified(subscribe(topic, job), "msg_value", ["gt"]),
    }
    file_df, topic_df = (
        readings.withColumn("way", explode(lit([source, "any"])))
        for source, readings in sources.items()
    )
    file_count, topic_count, total_count = (
        count_if(col("way") == source) for source in (*sources, "any")
    )
    counts = (
        file_df.unionByName(topic_df)
        .dropDuplicates()
        .groupBy("gt")
        .agg(
            total_count.alias(ROW_COUNT),
            (total_count - topic_count).alias("files_only"),
            (total_count - file_count).alias("topic_only"),
            (file_count + topic_count - total_count).alias("in_both"),
        )
    )
    return replace_table(counts, job, state=StateSize.MANY_GROUPS)


def start_label_conflicts(
    feed: DataFrame, job: Job, within: int = 100 * MILLISECOND
) -> Running:
    """Emit each distinct pair of readings in which two of a user's devices report different
    activities at most ``within`` apart.

    The stream is self-joined on user and time bin, which spreads a high-volume user over many join
    keys. Matching only looks forward in time, so only readings near the end of a bin are replicated
    into the next one.
    """
    columns = [*SAMPLE_KEY, "gt"]
    other_columns = ["other_device", "other_time", "other_gt"]
    readings = (
        drop_nulls(feed, "user_name", *columns)
        .filter(is_labelled())
        .select("user_name", *columns)
    )
    # Renaming both sides first makes their plans equivalent, so Spark reuses the scan and shuffle.
    early_df = readings.toDF(
        "early_user", "early_device", "early_time", "early_gt"
    ).dropDuplicates()
    late_df = readings.toDF(
        "late_user", "late_device", "late_time", "late_gt"
    ).dropDuplicates()

    def to_time_bin(time_column: str, offset_steps: int = 0) -> Column:
        return floor_div(floor_div(time_column, within) + offset_steps, _STEPS_PER_CELL)

    candidate_bin = explode(
        sequence(to_time_bin("early_time"), to_time_bin("early_time", offset_steps=1))
    )
    join_condition = (col("cell") == to_time_bin("late_time")) & expr(
        "early_user = late_user AND early_device != late_device AND early_gt != late_gt"
        f" AND late_time - early_time BETWEEN 0 AND {within}"
        " AND (early_time < late_time OR early_device < late_device)"
    )
    pairs = early_df.withColumn("cell", candidate_bin).join(late_df, join_condition)
    device_ordered_exprs = [
        f"if(early_device < late_device, {side}_{name}, {other_side}_{name})"
        for side, other_side in [("early", "late"), ("late", "early")]
        for name in ("device", "time", "gt")
    ]
    conflicts = pairs.selectExpr("early_user", *device_ordered_exprs)
    with overridden(feed.sparkSession, _JOIN_STATE_FORMAT_CONF):
        return append_table(
            conflicts.toDF("user_name", *columns, *other_columns),
            job,
            StateSize.MANY_GROUPS,
        )
