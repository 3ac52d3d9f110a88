"""Daily activity report over the folder and the topic, accounting for duplicates and corrections.

The first stream deduplicates readings and writes a changelog: weight 1 for a reading's new latest
record, and -1 to retract the one it supersedes. The second stream sums those weights per user, day,
label and second. Both use Spark's state store, and neither reads its own output.

Invalid records pass through the first stream to its sink alongside valid ones. A separate branch
would read and decode all input a second time.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from motionlake.functions.json_text import IS_OBJECT, is_blank
from motionlake.functions.times import DAY, MINUTE, SECOND, floor_div, utc_day
from motionlake.operators.aggregates import ROW_COUNT, max_row_per_key
from motionlake.operators.codec import decode, was_not_text
from motionlake.schema import SAMPLE_KEY
from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import Topic
from motionlake.streaming.file_sink import TABLE_COLUMN, FileSink, RoutedStream
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import upsert_table
from motionlake.streaming.state import (
    pre_aggregate,
    null_safe_sort_keys,
    fold_by_key,
    max_row_per_time,
)
from motionlake.streaming.topic_jobs import subscribe

# Deduplication keeps the record that sorts highest by these columns for each reading.
DEDUP_ORDER = ("arrival_time", "gt", "user_name")
REPORT_KEY = ("user_name", "day", "gt")
WINNERS, QUARANTINE = "winners", "quarantine"
# Columns retained for valid and invalid records, respectively.
_SOUND = (*SAMPLE_KEY, *DEDUP_ORDER)
_UNSOUND = ("source", "content", "reason")
# Enough salt keys to distribute invalid records evenly without adding much overhead.
_INVALID_KEYS_PER_TASK = 8


def start_daily_report(folder: LandingFolder, topic: Topic, job: Job) -> Running:
    """Count deduplicated readings and active seconds per user, UTC day and label.

    The job's ``FileSink`` holds the changelog in ``WINNERS`` and invalid records in ``QUARANTINE``.
    """
    sink = FileSink(folder.spark, job)
    records = _read_records(folder, topic, job)
    num_partitions = job.state_partitions or int(
        folder.spark.conf.get("spark.sql.shuffle.partitions")
    )
    routed_stream = _route_changes(_build_dedup_changelog(records, num_partitions))

    def start_report() -> Running:
        changes = _compute_report_changes(sink.stream(WINNERS))
        return upsert_table(changes, job.follower("report"), REPORT_KEY, mode="append")

    dedup_job = Running(
        sink.start(routed_stream), lambda: get_deduplicated_records(folder.spark, job)
    )
    return dedup_job.followed_by(start_report).then(
        lambda report: report.filter(col(ROW_COUNT) > 0)
    )


def get_deduplicated_records(spark: SparkSession, job: Job) -> DataFrame:
    """Return the latest record for each reading processed by a report job."""
    return max_row_per_key(FileSink(spark, job).read(WINNERS), SAMPLE_KEY, DEDUP_ORDER)


def _read_records(folder: LandingFolder, topic: Topic, job: Job) -> DataFrame:
    """Union and decode both streams, adding ``source`` and, for invalid records, a ``reason``."""
    lines = folder.line_stream().filter(~is_blank("line_text"))
    message_id = concat_ws("/", "topic", "partition_id", "msg_offset")
    raw_df = lines.select("file_name", col("line_text").cast("binary")).union(
        subscribe(topic, job).select(message_id, "msg_value")
    )
    reason = (
        when(~col(IS_OBJECT), "not a JSON object")
        .when(
            col("device").isNull() | was_not_text("device", "content"), "no text Device"
        )
        .when(col("creation_time").isNull(), "no integer Creation_Time")
    )
    decoded_df = decode(
        raw_df.toDF("source", "content"), "content", [*SAMPLE_KEY, *DEDUP_ORDER]
    )
    return decoded_df.withColumn("reason", reason)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Pre-aggregate duplicates. Invalid records are null except for the ``unsound`` struct."""
    is_valid = isnull("reason")
    projected_df = records.select(
        *[when(is_valid, col(name)).alias(name) for name in _SOUND],
        *[when(~is_valid, col(name)).alias(name) for name in _UNSOUND],
        lit(1).cast("long").alias("copies"),
    )
    group_keys = [*SAMPLE_KEY, "gt", "user_name", *_UNSOUND]
    invalid_struct = when(~is_valid, struct(*_UNSOUND, "copies")).alias("unsound")
    return pre_aggregate(
        projected_df, group_keys, arrival_time="max", copies="sum"
    ).select(*_SOUND, invalid_struct)


def _build_dedup_changelog(records: DataFrame, num_partitions: int) -> DataFrame:
    """Build a changelog of weighted inserts and retractions, passing invalid records through."""
    deduped_df = _deduplicate_records(records)
    # Invalid records have a null device, so their salted keys never collide with valid ones.
    salt = pmod(xxhash64("unsound"), lit(num_partitions * _INVALID_KEYS_PER_TASK))
    minute = coalesce(floor_div("creation_time", MINUTE), salt).alias("minute")
    # String sort keys are built in the state update function to keep rows narrow during the sort.
    arrival_sort_keys = null_safe_sort_keys(deduped_df, ["arrival_time"])
    keyed_df = deduped_df.select(
        *SAMPLE_KEY, *arrival_sort_keys, "gt", "user_name", "unsound", minute
    )
    versions = deduped_df.select(
        "creation_time", *null_safe_sort_keys(deduped_df, DEDUP_ORDER), "unsound"
    )
    output_schema = versions.schema.toNullable().add("weight", "long").toDDL()
    nullable_columns = [
        when(col(f"has_{name}"), col(name)).alias(name) for name in DEDUP_ORDER
    ]
    changes = fold_by_key(
        keyed_df, ["device", "minute"], _update_dedup_state, output_schema
    )
    return changes.select(*SAMPLE_KEY, *nullable_columns, "weight", "unsound.*").drop(
        "copies"
    )


def _update_dedup_state(
    before: list[tuple], rows: Iterator[tuple]
) -> tuple[list[tuple], Iterable[tuple]]:
    """Return a key's updated state and changelog rows.

    Each input row ends in ``unsound``. Invalid records pass through without adding any state.
    """
    first_row = next(rows)
    rows = chain([first_row], rows)
    if first_row[-1] is not None:
        null_padding = (None,) * (1 + 2 * len(DEDUP_ORDER))
        return before, (
            (*null_padding, invalid, None)
            for *_, invalid in rows
            for _ in range(invalid["copies"])
        )
    versions = (
        (
            creation_time,
            has_arrival,
            arrival_time,
            gt is not None,
            gt or "",
            user is not None,
            user or "",
        )
        for creation_time, has_arrival, arrival_time, gt, user, _ in rows
    )
    latest_rows = max_row_per_time(before, versions)
    inserted = set(latest_rows).difference(before)
    retracted = set(before).difference(latest_rows)
    return latest_rows, [(*row, None, 1) for row in inserted] + [
        (*row, None, -1) for row in retracted
    ]


def _route_changes(changes: DataFrame) -> RoutedStream:
    columns_by_table = {WINNERS: (*_SOUND, "weight"), QUARANTINE: _UNSOUND}
    schemas = {
        table: changes.select(*columns).schema
        for table, columns in columns_by_table.items()
    }
    target_table = when(isnull("reason"), WINNERS).otherwise(QUARANTINE)
    return RoutedStream(changes.withColumn(TABLE_COLUMN, target_table), schemas)


def _compute_report_changes(changelog: DataFrame) -> DataFrame:
    binned_df = changelog.withColumns(
        {
            "day": floor_div("creation_time", DAY),
            "second": floor_div(pmod("creation_time", lit(DAY)), SECOND),
        }
    )
    per_second_df = pre_aggregate(binned_df, [*REPORT_KEY, "second"], weight="sum")
    changes = fold_by_key(
        per_second_df,
        REPORT_KEY,
        _update_report_state,
        f"{ROW_COUNT} long, active_seconds long",
    )
    return changes.withColumn("day", utc_day("day", per_day=1))


def _update_report_state(
    before: list[tuple], weights: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    counts_by_second = Counter(dict(before))
    for second, weight in weights:
        counts_by_second[second] += weight
    active_seconds = sorted(
        (second, count) for second, count in counts_by_second.items() if count
    )
    return active_seconds, [(counts_by_second.total(), len(active_seconds))]
