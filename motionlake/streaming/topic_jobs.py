"""Jobs that publish to or consume from a topic."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from motionlake.analyses import messages
from motionlake.analyses.messages import POSITION_COLUMNS
from motionlake.operators.aggregates import to_means, totals_by, with_subtotals
from motionlake.operators.codec import decode, decode_objects, payload_text
from motionlake.schema import ACTIVITY_AND_MODEL, AXES, MESSAGE_SCHEMA, READING_SCHEMA
from motionlake.session import create_empty_df
from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import Edge, FetchBatch, FileTopic, StartPosition, Topic
from motionlake.storage.location import Location
from motionlake.storage.tables import AppendTable
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import RESULT_TABLE, append_table, cached, replace_table

logger = logging.getLogger(__name__)

STARTING_OFFSETS_FILE = "first-offsets.json"
# Summary table versions reserved for each listing of message files, one per bounded fetch.
MAX_FETCHES = 10**9


def publish_folder(folder: LandingFolder, topic: Topic) -> None:
    """Publish each valid JSON line as an unkeyed message, blocking until all are sent."""
    topic.publish(messages.lines_to_payloads(folder.lines()))


def start_publishing(folder: LandingFolder, topic: Topic, job: Job) -> Running:
    """Publish valid JSON lines as files land, once per file. The job's result is the topic."""
    payloads = messages.lines_to_payloads(folder.line_stream())
    return Running(
        job.for_each_batch(payloads, lambda batch, _: topic.publish(batch)), topic.read
    )


def subscribe(
    topic: Topic, job: Job, start: StartPosition = Edge.EARLIEST
) -> DataFrame:
    """Return the topic's message stream for a job. ``start`` applies only to the first run."""
    return topic.stream(start, memo=job.path(STARTING_OFFSETS_FILE))


def reading_stream(topic: Topic, job: Job) -> DataFrame:
    """Decode the topic into a stream of readings for other jobs, skipping malformed messages."""
    return decode_objects(subscribe(topic, job), "msg_value").select(
        *READING_SCHEMA.names
    )


def start_raw_messages(
    topic: Topic, job: Job, start: StartPosition = Edge.LATEST
) -> Running | None:
    """Write each message's position and text payload (``json``), or return None if no topic exists."""
    if not topic.exists():
        logger.warning(
            "Topic %s does not exist, so %s is skipped.", topic.name, job.name
        )
        return None
    raw_df = subscribe(topic, job, start).select(
        *POSITION_COLUMNS, payload_text().alias("json")
    )
    return append_table(raw_df, job)


def start_summary(
    topic: Topic, job: Job, start: StartPosition = Edge.EARLIEST
) -> Running:
    """Write each message's position, user, activity and device."""
    if _uses_bounded_fetches(topic):
        return _start_summary(topic, job, start, lambda written_df: None)
    return append_table(messages.summarise_messages(subscribe(topic, job, start)), job)


def start_group_summary(topic: Topic, job: Job, group: str) -> Running:
    """Summarise messages for a consumer group, starting from and advancing its committed offsets.

    Offsets are committed after a batch's rows are written. If the job stops in between, the
    replayed batch skips the write and only commits.
    """
    if members := topic.active_members(group):
        raise RuntimeError(
            f"the broker takes no commit for {group} from outside while it has active members;"
            f" stop {', '.join(members)} first"
        )

    def commit_offsets(written_df: DataFrame) -> None:
        if end_offsets := dict(
            written_df.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
        ):
            committed = topic.position(group)
            offsets = {
                partition: max(end, committed.get(partition, end))
                for partition, end in end_offsets.items()
            }
            topic.commit(group, offsets)

    return _start_summary(topic, job, topic.position(group), commit_offsets)


def _uses_bounded_fetches(topic: Topic) -> bool:
    return isinstance(topic, FileTopic) and topic.messages_per_batch is not None


def _start_summary(
    topic: Topic,
    job: Job,
    start: StartPosition,
    after_write: Callable[[DataFrame], None],
) -> Running:
    schema = messages.summarise_messages(
        create_empty_df(topic.spark, MESSAGE_SCHEMA)
    ).schema
    table = AppendTable(topic.spark, job.path(RESULT_TABLE), schema)

    def write_batch(batch: DataFrame, batch_id: int, fetch_index: int = 0) -> None:
        version = batch_id * MAX_FETCHES + fetch_index
        table.append(messages.summarise_messages(batch), version)
        after_write(table.read_version(version))

    def fetch_and_write(positions: DataFrame, batch_id: int) -> None:
        # Save the fetch plan so a replay splits messages identically, even if the limit changes.
        plan_file = Location(topic.spark, job.path(f"fetches/{batch_id}.json"))
        if not plan_file.exists():
            plan_file.create_once(json.dumps(topic.plan(positions)))
        for fetch_index, fetch_args in enumerate(json.loads(plan_file.read_text())):
            write_batch(topic.fetch(FetchBatch(*fetch_args)), batch_id, fetch_index)

    if _uses_bounded_fetches(topic):
        positions = topic.position_stream(start, job.path(STARTING_OFFSETS_FILE))
        return Running(job.for_each_batch(positions, fetch_and_write), table.read)
    return Running(
        job.for_each_batch(subscribe(topic, job, start), write_batch), table.read
    )


def start_decoding(topic: Topic, job: Job) -> Running:
    """Decode typed readings with their positions. Invalid messages go to the job's ``quarantine``."""
    decoded_df = decode(subscribe(topic, job), "msg_value").withColumn(
        "reason", messages.rejection_reason()
    )
    is_valid = col("reason").isNull()
    # Only rejected payloads are needed again, so only those are cached.
    stream = decoded_df.select(
        *POSITION_COLUMNS,
        *READING_SCHEMA.names,
        "reason",
        when(~is_valid, col("msg_value")).alias("msg_value"),
    )
    result_schema = stream.drop("reason", "msg_value").schema
    readings_table = AppendTable(
        stream.sparkSession, job.path(RESULT_TABLE), result_schema
    )
    quarantine_table = AppendTable(stream.sparkSession, job.path("quarantine"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            readings_table.append(
                batch.filter(is_valid).select(*result_schema.names), batch_id
            )
            rejected_df = batch.filter(~is_valid).select(
                *POSITION_COLUMNS, "msg_value", "reason"
            )
            quarantine_table.append(rejected_df, batch_id)

    return Running(job.for_each_batch(stream, write_batch), readings_table.read)


def start_topic_cube(topic: Topic, job: Job) -> Running:
    """Maintain running counts and mean acceleration by activity and model, with all subtotals."""
    readings = decode_objects(
        subscribe(topic, job), "msg_value", [*ACTIVITY_AND_MODEL, *AXES]
    )

    def build_cube(totals: DataFrame) -> DataFrame:
        return to_means(
            with_subtotals(totals, ACTIVITY_AND_MODEL), count="message_count"
        )

    return replace_table(totals_by(readings, ACTIVITY_AND_MODEL, AXES), job, build_cube)


def start_stairs_relay(source: Topic, target: Topic, job: Job) -> Running:
    """Forward the stairs readings, keyed by device. Delivery is at-least-once: a replayed batch is
    republished with the same source positions. The job's result is the target topic.
    """
    stairs_messages = messages.build_stairs_messages(subscribe(source, job))
    query = job.for_each_batch(stairs_messages, lambda batch, _: target.publish(batch))
    return Running(query, lambda: messages.with_source_position(target.read()))
