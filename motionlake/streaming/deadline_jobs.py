"""Alerts for readings that arrived in the landing folder but did not reach the topic in time.

Uses a stream-stream left outer join on the reading key and a time range. Spark buffers each side
only while the other's watermark still allows a match, and emits an unmatched landed reading once
its join window closes.

Messages carry the producer's timestamp, which may be days before their append time. Rows behind
the watermark never reach the join, so they are written to a side table in the same commit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros

from motionlake.functions.times import HOUR_MS, MINUTE_MS
from motionlake.operators.codec import decode_identified
from motionlake.schema import SAMPLE_KEY
from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import Topic
from motionlake.streaming.clock import GLOBAL_WATERMARK_CONF, Heartbeats, to_event_time
from motionlake.streaming.file_sink import FileSink
from motionlake.streaming.job import Job, Running
from motionlake.streaming.topic_jobs import subscribe

ALERTS, OVERTAKEN = "alerts", "overtaken"


def start_deadline_alerts(
    folder: LandingFolder,
    topic: Topic,
    job: Job,
    within_ms: int = 2 * HOUR_MS,
    disorder_ms: int = 5 * MINUTE_MS,
    in_order: bool = False,
) -> Running:
    """Emit one alert per (file, reading) with no matching message within ``within_ms`` before or
    after the file landed. The alert is appended once both streams have passed that deadline.

    Files should arrive in modification-time order and messages in timestamp order, within a
    tolerance of ``disorder_ms``. A later message may cause a false alert, which is filtered out of
    the result. A later file raises no alert but is reported by ``get_unchecked_readings``. Set
    ``in_order`` for input known to be ordered: the job skips the pass that captures late rows and
    fails if one arrives. This option cannot be changed after the job's first start.

    Use ``Heartbeats`` to advance the watermarks when one stream is idle or both have ended. Spark
    checkpoints only the slower stream's watermark, so both must advance again after a restart.
    """
    heartbeats = Heartbeats(folder.spark, job)
    sink = FileSink(folder.spark, job)
    # Add 1 ms: a row exactly at the watermark is already late, and batches may share a timestamp.
    delay_ms = disorder_ms + 1

    def deduplicate(
        df: DataFrame, timestamp_col: str, event_time_col: str
    ) -> DataFrame:
        event_time_df = df.withColumn(event_time_col, to_event_time(col(timestamp_col)))
        return heartbeats.watermarked(
            event_time_df, delay_ms, event_time_col
        ).dropDuplicates()

    lines_df = folder.timed_line_stream()
    file_readings_df = decode_identified(
        lines_df, "line_text", kept=["file_name", "landed_at"]
    )
    messages_df = decode_identified(
        subscribe(topic, job), "msg_value", kept=["msg_time"]
    )
    landed_df = deduplicate(file_readings_df, "landed_at", "landed")
    sent_df = deduplicate(
        messages_df.toDF("sent_device", "sent_time", "msg_time"), "msg_time", "sent"
    )
    interval = f"INTERVAL {within_ms} MILLISECONDS"
    join_condition = expr(
        "device = sent_device AND creation_time = sent_time"
        f" AND sent >= landed - {interval} AND sent <= landed + {interval}"
    )
    deadline = timestamp_micros(unix_micros("landed_at") + within_ms * 1000)
    alerts_df = (
        landed_df.join(sent_df, join_condition, "left_outer")
        .filter("sent IS NULL")
        .select("file_name", *SAMPLE_KEY, "landed_at", deadline.alias("deadline"))
    )
    if in_order:
        return Running(
            sink.start({ALERTS: alerts_df}), lambda: sink.read(ALERTS), needs_order=True
        )

    # After the union, a null file_name identifies a message row.
    combined_df = file_readings_df.select(
        "file_name", *SAMPLE_KEY, _to_epoch_micros("landed_at")
    ).unionByName(
        messages_df.select(*SAMPLE_KEY, _to_epoch_micros("msg_time")),
        allowMissingColumns=True,
    )
    event_time = to_event_time(timestamp_micros("micros"))
    late_df = heartbeats.overtaken(
        combined_df.dropna(subset="micros"), event_time, delay_ms
    )
    query = sink.start({ALERTS: alerts_df, OVERTAKEN: late_df}, GLOBAL_WATERMARK_CONF)
    return Running(query, lambda: get_active_alerts(sink))


def get_active_alerts(sink: FileSink) -> DataFrame:
    """Return the job's alerts, excluding false positives caused by late messages.

    As long as files arrive in order, the result is independent of message order.
    """
    late_messages_df = (
        sink.read(OVERTAKEN).filter("file_name IS NULL").select(*SAMPLE_KEY, "micros")
    )
    sent_df = late_messages_df.distinct().toDF("sent_device", "sent_time", "sent")
    landed_micros = unix_micros("landed_at")
    deadline_micros = unix_micros("deadline")
    keys_match = expr("device = sent_device AND creation_time = sent_time")
    within_window = (
        F.abs(col("sent") - landed_micros) <= deadline_micros - landed_micros
    )
    return sink.read(ALERTS).join(sent_df, keys_match & within_window, "left_anti")


def get_unchecked_readings(sink: FileSink) -> DataFrame:
    """Return readings from late files, whose messages may already have been evicted from state."""
    landed_at = timestamp_micros("micros").alias("landed_at")
    late_readings_df = sink.read(OVERTAKEN).filter("file_name IS NOT NULL")
    return late_readings_df.select("file_name", *SAMPLE_KEY, landed_at).distinct()


def _to_epoch_micros(timestamp_col: str) -> Column:
    return unix_micros(timestamp_col).alias("micros")
