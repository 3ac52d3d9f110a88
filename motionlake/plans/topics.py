"""Plans that publish files and tables to topics and consume topics into tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motionlake.analyses import messages
from motionlake.functions.json_text import key_count
from motionlake.operators.aggregates import count_by
from motionlake.operators.codec import decode, payload_text
from motionlake.plans import SWITCH_OVER
from motionlake.schema import (
    DATA_FILE_GLOB,
    READING_SCHEMA,
    READINGS_TOPIC,
    STAIRS_TOPIC,
    SUMMARY_GROUP,
)
from motionlake.session import create_inline_df
from motionlake.sources.dataset import Dataset
from motionlake.sources.replay import TableReplay
from motionlake.sources.topics import Edge, FileTopic, StartPosition
from motionlake.storage.location import Location
from motionlake.storage.scratch import make_unique_path
from motionlake.streaming import deadline_jobs, merge_jobs, report_jobs, topic_jobs
from motionlake.streaming.clock import Heartbeats
from motionlake.streaming.job import Job


def create_topic(spark: SparkSession, name: str = READINGS_TOPIC) -> FileTopic:
    return FileTopic(
        spark, Location(spark, make_unique_path(spark, name)).make_folder().path, name
    )


def _publish_landing_folder(spark: SparkSession, data_dir: str) -> FileTopic:
    topic = create_topic(spark)
    with Dataset(spark, data_dir).landing_folder(pattern=DATA_FILE_GLOB) as folder:
        topic_jobs.publish_folder(folder, topic)
    return topic


def _read_raw_messages(
    spark: SparkSession, data_dir: str, name: str, start: StartPosition
) -> DataFrame:
    topic = Dataset(spark, data_dir).topic()
    running_job = topic_jobs.start_raw_messages(topic, Job.fresh(spark, name), start)
    if running_job is None:
        return create_inline_df(
            spark, [], "partition_id long, msg_offset long, json string"
        )
    return running_job.wait()


def files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid JSON lines from the data files to a new topic and read them back."""
    published_df = (
        _publish_landing_folder(spark, data_dir)
        .read()
        .withColumn("payload", payload_text())
    )
    key_count_col = key_count(col("payload")).alias("key_count")
    decoded_df = decode(published_df, "payload", ["creation_time", "gt"])
    return decoded_df.select(
        "topic", "msg_key", "payload", key_count_col, "creation_time", "gt"
    )


def files_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data files, consume the topic and count messages by user, activity and device."""
    topic = _publish_landing_folder(spark, data_dir)
    job = Job.fresh(spark, "files_to_summary")
    summary_df = topic_jobs.start_summary(topic, job).wait()
    return count_by(summary_df, ["user_name", "activity", "device"], "message_count")


def readings_to_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical readings as JSON and return each payload with its decoded reading."""
    topic = create_topic(spark)
    topic.publish(Dataset(spark, data_dir).history(), messages.reading_payloads)
    decoded_df = decode(topic.read(), "msg_value", special_numbers=True)
    key_count_col = key_count(col("msg_value").cast("string")).alias("key_count")
    return decoded_df.select(
        col("msg_value").alias("payload"), key_count_col, *READING_SCHEMA.names
    )


def topic_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload in the topic as unparsed text."""
    return _read_raw_messages(
        spark, data_dir, "topic_raw_messages", Edge.EARLIEST
    ).select("json")


def topic_subscribe_latest(
    spark: SparkSession, data_dir: str, start: datetime = SWITCH_OVER
) -> DataFrame:
    """Return the messages read by a consumer that subscribes at ``start`` and skips the backlog."""
    return _read_raw_messages(spark, data_dir, "topic_subscribe_latest", start)


def topic_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position, user, activity and device, from the earliest offsets."""
    topic = Dataset(spark, data_dir).topic()
    job = Job.fresh(spark, "topic_to_summary")
    return topic_jobs.start_summary(topic, job).wait()


def topic_group_resume(
    spark: SparkSession, data_dir: str, group: str = SUMMARY_GROUP
) -> DataFrame:
    """Summarize messages, resuming from a consumer group's committed offsets."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "topic_group_resume")
    offsets = messages.get_committed_offsets(
        data.table("group_commits"), group, READINGS_TOPIC
    )
    return topic_jobs.start_summary(data.topic(), job, offsets).wait().drop("topic")


def topic_group_commit(
    spark: SparkSession,
    data_dir: str,
    group: str = SUMMARY_GROUP,
    messages_per_batch: int = 1_000_000,
) -> DataFrame:
    """Consume and commit a group's backlog, returning its old and new offsets and remaining lag."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "topic_group_commit")
    # Commit to a copy of the log to avoid modifying the recorded dataset.
    commit_log = job.path("commits")
    data.table("group_commits").write.parquet(commit_log)
    topic = replace(
        data.topic(), commit_log=commit_log, messages_per_batch=messages_per_batch
    )
    old_offsets = topic.position(group)
    summary_df = topic_jobs.start_group_summary(topic, job, group).wait()
    return messages.compute_consumer_progress(
        topic.read(), summary_df, old_offsets, topic.position(group)
    )


def topic_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed readings table, quarantining malformed messages."""
    topic = Dataset(spark, data_dir).topic()
    job = Job.fresh(spark, "topic_to_readings")
    return topic_jobs.start_decoding(topic, job).wait()


def topic_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts and mean acceleration by activity and model, with subtotals."""
    topic = Dataset(spark, data_dir).topic()
    job = Job.fresh(spark, "topic_activity_cube")
    return topic_jobs.start_topic_cube(topic, job).wait()


def stairs_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward stairs readings to a dedicated topic, keyed by device."""
    source = Dataset(spark, data_dir).topic()
    target = create_topic(spark, STAIRS_TOPIC)
    relay = topic_jobs.start_stairs_relay(
        source, target, Job.fresh(spark, "stairs_topic_relay")
    )
    return relay.wait().select(
        *messages.SOURCE_HEADERS, "topic", "msg_key", "msg_value"
    )


def merged_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct readings per activity, split by source: landing folder, topic or both."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "merged_feed_counts")
    with data.landing_folder(files_per_batch=None) as folder:
        return merge_jobs.start_merged_counts(folder, data.topic(), job).wait()


def feeds_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and active seconds per user, day and label across the folder and topic."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "feeds_to_daily_report")
    with data.landing_folder(files_per_batch=None) as folder:
        return report_jobs.start_daily_report(folder, data.topic(), job).wait()


def publish_deadline_alerts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (SWITCH_OVER,)
) -> DataFrame:
    """Find landed readings that were not published within two hours of their file's arrival.

    Files and messages are replayed chronologically, in batches split at the ``cuts`` timestamps.
    """
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "publish_deadline_alerts")
    with (
        data.landing_replay(listed_only=True) as file_replay,
        TableReplay(data.topic().read(), "msg_time", cuts) as message_replay,
    ):
        folder = file_replay.folder(pattern=DATA_FILE_GLOB, files_per_batch=None)
        for _, cutoff in zip(message_replay.in_loads(), [*sorted(cuts), None]):
            file_replay.land(
                file_replay.modified_before(cutoff) if cutoff else file_replay.waiting
            )
            if cutoff is None:
                Heartbeats(spark, job).end()
            topic = FileTopic(spark, message_replay.path)
            alerts_df = deadline_jobs.start_deadline_alerts(
                folder, topic, job, in_order=True
            ).wait()
    return alerts_df


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published record's user and its assigned partition and offset."""
    return messages.build_delivery_report(Dataset(spark, data_dir).topic().read())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields and value types, when they appeared and whether they are expected."""
    return messages.detect_schema_drift(Dataset(spark, data_dir).topic().read())


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are unpublished, over- or under-published, or missing from the files."""
    data = Dataset(spark, data_dir)
    return messages.reconcile(data.recorded_lines(DATA_FILE_GLOB), data.topic().read())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset range, offset gaps, size, duplicates and message share per topic partition."""
    return messages.audit_partitions(Dataset(spark, data_dir).table("topic_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition of the topics it consumes."""
    data = Dataset(spark, data_dir)
    return messages.compute_consumer_lag(
        data.table("group_commits"), data.table("topic_messages")
    )
