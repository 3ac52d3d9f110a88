"""Message topics backed by Kafka, or by Parquet files when there is no broker.

Both backends return ``schema.MESSAGE_SCHEMA`` rows and publish rows with ``msg_value`` and optional
``msg_key`` and ``headers``, so jobs can use them interchangeably. Delivery is at least once.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum
from typing import NamedTuple, Protocol

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from motionlake.analyses.messages import get_committed_offsets
from motionlake.functions.signal import any_of
from motionlake.functions.times import floor_div
from motionlake.schema import GROUP_COMMIT_SCHEMA, MESSAGE_SCHEMA, READINGS_TOPIC
from motionlake.session import create_inline_df
from motionlake.sources.parquet import read_parquet_stream
from motionlake.storage.location import Location, exact_path

logger = logging.getLogger(__name__)

# Require acks from all replicas, and retry failed sends three times with a one-second backoff.
PRODUCER_SETTINGS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "1000",
}
KAFKA_EARLIEST = -2
KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"
# A partition with more unread messages than this is split across several tasks.
MESSAGES_PER_TASK = 1_000_000
# Bounded batches from message files are built from at least this many offset ranges.
RANGES_PER_BATCH = 16
# Messages published by the same task to the same partition get consecutive offsets.
TASK_KEY = ("partition_id", "task")


class Edge(Enum):
    EARLIEST = "earliest"
    LATEST = "latest"


# Where a consumer without saved offsets starts: earliest or latest, each partition's first message
# at or after a timestamp, or explicit offsets (unlisted partitions start from the earliest).
StartPosition = Edge | datetime | Mapping[int, int]
# Converts rows to messages. Must work row by row, without a shuffle.
Encoder = Callable[[DataFrame], DataFrame]


class FetchBatch(NamedTuple):
    """A bounded batch of a file-backed topic, with the first and last offset per partition."""

    ranges: list[tuple[int, int, int]]
    files: list[str]


class Topic(Protocol):
    spark: SparkSession
    name: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def stream(
        self, start: StartPosition = Edge.EARLIEST, memo: str | None = None
    ) -> DataFrame:
        """Stream messages. ``memo`` is a file that persists the initial offsets across restarts."""

    def publish(self, messages: DataFrame, encoder: Encoder | None = None) -> None:
        """Block until every message is written, and raise on failure.

        If ``encoder`` is given, the input rows are encoded as messages at write time.
        """

    def position(self, group: str) -> dict[int, int]:
        """Return the consumer group's next offset for each partition that has a commit."""

    def commit(self, group: str, offsets: Mapping[int, int]) -> None:
        """Commit the group's next offsets, leaving other partitions unchanged."""

    def active_members(self, group: str) -> list[str]:
        """Return the group's active consumers. While there are any, only they may commit."""


def _get_optional_column(messages: DataFrame, name: str) -> Column:
    value = col(name) if name in messages.columns else lit(None)
    return value.cast(MESSAGE_SCHEMA[name].dataType)


def _to_epoch_ms(instant: datetime) -> int:
    return round(instant.timestamp() * 1000)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a broker. Needs Spark's ``spark-sql-kafka-0-10`` package.

    ``settings`` go to the Kafka clients as they are, without the ``kafka.`` prefix. A stream
    admits ``messages_per_batch`` messages at a time, or all that wait if that is None.
    """

    spark: SparkSession
    servers: str
    name: str = READINGS_TOPIC
    settings: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int | None = None

    def exists(self) -> bool:
        """Check for the topic. False if no broker responds, so jobs on other sources can continue."""
        try:
            with closing(self._admin()) as admin:
                return admin.listTopics().names().get().contains(self.name)
        except Py4JJavaError as error:
            logger.warning("Could not list the topics at %s: %s", self.servers, error)
            return False

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options(Edge.EARLIEST)
        )
        return self.to_messages(reader.load())

    def stream(
        self, start: StartPosition = Edge.EARLIEST, memo: str | None = None
    ) -> DataFrame:
        """Stream messages. The connector checkpoints the initial offsets, so ``memo`` is unused."""
        if isinstance(start, Mapping):
            start = self.still_kept(start, self._earliest())
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        if self.messages_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self.to_messages(reader.load())

    def publish(self, messages: DataFrame, encoder: Encoder | None = None) -> None:
        records = self.to_records(encoder(messages) if encoder else messages)
        records.write.format("kafka").options(**self.write_options()).save()

    def position(self, group: str) -> dict[int, int]:
        with closing(self._admin()) as admin:
            committed = (
                admin.listConsumerGroupOffsets(group)
                .partitionsToOffsetAndMetadata()
                .get()
            )
        topic_commits = [
            (tp, committed[tp]) for tp in committed if tp.topic() == self.name
        ]
        return {
            tp.partition(): commit.offset()
            for tp, commit in topic_commits
            if commit is not None
        }

    def commit(self, group: str, offsets: Mapping[int, int]) -> None:
        """Commit offsets. The broker rejects this while the group has other active members."""
        offset_class = self._class("clients.consumer.OffsetAndMetadata")
        commits = self._by_partition(
            {partition: offset_class(offset) for partition, offset in offsets.items()}
        )
        with closing(self._admin()) as admin:
            admin.alterConsumerGroupOffsets(group, commits).all().get()

    def active_members(self, group: str) -> list[str]:
        with closing(self._admin()) as admin:
            group_ids = {
                listing.groupId() for listing in admin.listConsumerGroups().all().get()
            }
            if group not in group_ids:
                return []
            members = admin.describeConsumerGroups([group]).all().get()[group].members()
        return sorted(member.clientId() for member in members)

    @staticmethod
    def still_kept(
        saved_offsets: Mapping[int, int], earliest: Mapping[int, int]
    ) -> dict[int, int]:
        """Reset expired or missing offsets to earliest. Later data loss still fails the job."""
        return {
            partition: (
                saved_offsets[partition]
                if saved_offsets.get(partition, -1) >= earliest_offset
                else KAFKA_EARLIEST
            )
            for partition, earliest_offset in earliest.items()
        }

    def read_options(self, start: StartPosition) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": self.name,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(_to_epoch_ms(start))
            options["startingOffsetsByTimestampStrategy"] = Edge.LATEST.value
        elif isinstance(start, Edge):
            options["startingOffsets"] = start.value
        else:
            options["startingOffsets"] = json.dumps({self.name: dict(start)})
        return options

    def write_options(self) -> dict[str, str]:
        return {**PRODUCER_SETTINGS, **self._connection(), "topic": self.name}

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        kafka_columns = [
            "topic",
            "partition",
            "offset",
            "key",
            "value",
            "timestamp",
            "timestampType",
        ]
        return (
            records.select(*kafka_columns, "headers")
            .toDF(*MESSAGE_SCHEMA.names)
            .to(MESSAGE_SCHEMA)
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        column_mapping = {"key": "msg_key", "value": "msg_value", "headers": "headers"}
        return messages.select(
            *[
                _get_optional_column(messages, source).alias(target)
                for target, source in column_mapping.items()
            ]
        )

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.settings}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def _class(self, name: str) -> JavaClass:
        java_class = getattr(self.spark._jvm, f"org.apache.kafka.{name}")
        if not isinstance(java_class, JavaClass):
            raise RuntimeError(
                f"Kafka's client is missing; start Spark with {KAFKA_PACKAGE}"
            )
        return java_class

    def _admin(self):
        client_class = self._class("clients.admin.AdminClient")
        return client_class.create({"bootstrap.servers": self.servers, **self.settings})

    def _by_partition(self, values: Mapping[int, object]):
        java_map = getattr(self.spark._jvm, "java.util.HashMap")()
        for partition, value in values.items():
            java_map.put(
                self._class("common.TopicPartition")(self.name, partition), value
            )
        return java_map

    def _earliest(self) -> dict[int, int]:
        with closing(self._admin()) as admin:
            descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            earliest_spec = self._class("clients.admin.OffsetSpec").earliest()
            offset_specs = {
                info.partition(): earliest_spec
                for info in descriptions[self.name].partitions()
            }
            offsets = admin.listOffsets(self._by_partition(offset_specs)).all().get()
        return {tp.partition(): offsets[tp].offset() for tp in offsets}


@dataclass(frozen=True)
class FileTopic:
    """A topic stored in Parquet files, which may also contain other topics' messages.

    Concurrent publishers are not supported. Consumer group commits are stored in the Parquet folder
    ``commit_log``, by default a hidden folder under ``path``. Spark batches whole files, so
    ``messages_per_batch`` applies only to jobs that ``plan`` and ``fetch`` their own batches.
    """

    spark: SparkSession
    path: str
    name: str = READINGS_TOPIC
    partitions: int = 6
    files_per_batch: int | None = None
    commit_log: str | None = None
    messages_per_batch: int | None = None
    # End offsets cached after this instance's last publish, keyed by the file count at that time.
    _known_ends: dict[int, Counter] = field(
        default_factory=dict, init=False, compare=False
    )

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists() and not self.read().isEmpty()

    def read(self) -> DataFrame:
        return self._ours(self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(
        self, start: StartPosition = Edge.EARLIEST, memo: str | None = None
    ) -> DataFrame:
        if self.messages_per_batch is not None:
            raise ValueError(
                "only summaries can limit the messages per batch from message files"
            )
        return self._unread(start, memo).select(*MESSAGE_SCHEMA.names)

    def position_stream(
        self, start: StartPosition = Edge.EARLIEST, memo: str | None = None
    ) -> DataFrame:
        """Like ``stream``, but return only partition, offset and ``file``. Payloads are not read."""
        return self._unread(start, memo).select("partition_id", "msg_offset", "file")

    def plan(self, positions: DataFrame) -> list[FetchBatch]:
        """Split the positions into batches of at most ``messages_per_batch``, in offset order."""
        bucket = floor_div(
            "msg_offset", max(self.messages_per_batch // RANGES_PER_BATCH, 1)
        )
        buckets = positions.groupBy("partition_id", bucket).agg(
            F.min("msg_offset"), F.max("msg_offset"), F.count("*"), collect_set("file")
        )
        batches: list[tuple[dict, set]] = []
        remaining_capacity = 0
        for partition, _, first_offset, last_offset, count, files in sorted(
            buckets.collect()
        ):
            if count > remaining_capacity:
                batches.append(({}, set()))
                remaining_capacity = self.messages_per_batch
            ranges, batch_files = batches[-1]
            ranges[partition] = (
                partition,
                ranges[partition][1] if partition in ranges else first_offset,
                last_offset,
            )
            batch_files.update(files)
            remaining_capacity -= count
        return [
            FetchBatch(list(ranges.values()), sorted(files))
            for ranges, files in batches
        ]

    def fetch(self, batch: FetchBatch) -> DataFrame:
        """Read a batch's messages, opening only its files and pushing down the offset filter."""
        offset_filter = any_of(
            (col("partition_id") == partition)
            & col("msg_offset").between(first_offset, last_offset)
            for partition, first_offset, last_offset in batch.ranges
        )
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            *map(exact_path, batch.files)
        )
        return self._ours(messages).filter(offset_filter)

    def offsets_at(self, start: StartPosition) -> dict[int, int]:
        """Return each partition's starting offset, or its end offset if ``start`` is past the end."""
        if isinstance(start, Mapping):
            return dict(start)
        if isinstance(start, datetime):
            start_filter = unix_millis("msg_time") >= _to_epoch_ms(start)
        else:
            start_filter = lit(start is Edge.EARLIEST)
        start_offset = coalesce(
            F.min(when(start_filter, col("msg_offset"))), F.max("msg_offset") + 1
        )
        return dict(self.read().groupBy("partition_id").agg(start_offset).collect())

    def publish(self, messages: DataFrame, encoder: Encoder | None = None) -> None:
        """Append messages with contiguous offsets, partitioned by key hash, or by task if keyless.

        The first pass counts messages per task and partition to compute base offsets, and the
        second writes them. Only keyed messages are shuffled. With an ``encoder``, the input rows
        are cached between passes instead of the encoded payloads, which Spark's cache
        cannot compress.
        """
        cached_df = messages if encoder else self._drafts(messages)
        cached_by_caller = cached_df.storageLevel != StorageLevel.NONE
        # Both passes need the same partitioning. A cached plan preserves it, even if recomputed.
        cached_df.persist()
        try:
            prepared_df = self._drafts(encoder(cached_df)) if encoder else cached_df
            end_offsets, base_offsets = self._ends(), []
            for partition, task_id, count in sorted(
                prepared_df.groupBy(*TASK_KEY).count().collect()
            ):
                base_offsets.append((partition, task_id, end_offsets[partition]))
                end_offsets[partition] += count
            base_offsets_df = create_inline_df(
                self.spark, base_offsets, "partition_id long, task int, first long"
            )
            prepared_df.join(broadcast(base_offsets_df), list(TASK_KEY)).withColumns(
                {
                    "topic": lit(self.name),
                    "msg_offset": col("first") + col("place"),
                    "msg_time": current_timestamp(),
                    "time_type": lit(0),
                }
            ).select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)
        finally:
            if not cached_by_caller:
                cached_df.unpersist()
        self._known_ends[Location(self.spark, self.path).file_count()] = end_offsets

    def commits(self) -> DataFrame:
        """Return all groups' commits in the format ``consumer_group_lag`` expects."""
        log = Location(self.spark, self._log_path())
        return self.spark.read.schema(GROUP_COMMIT_SCHEMA).parquet(
            *[log.path] * log.exists()
        )

    def position(self, group: str) -> dict[int, int]:
        return get_committed_offsets(self.commits(), group, self.name)

    def commit(self, group: str, offsets: Mapping[int, int]) -> None:
        # Keep commit timestamps strictly increasing, even with clock skew.
        latest_us = (
            self.commits().agg(F.max(unix_micros("committed_at"))).first()[0] or 0
        )
        committed_at = greatest(
            current_timestamp(), timestamp_micros(lit(latest_us + 1))
        )
        rows = [
            (group, self.name, partition, offset)
            for partition, offset in offsets.items()
        ]
        schema = "group_name string, topic string, partition_id long, next_offset long"
        commits = create_inline_df(self.spark, rows, schema).withColumn(
            "committed_at", committed_at
        )
        commits.coalesce(1).write.mode("append").parquet(self._log_path())

    def active_members(self, group: str) -> list[str]:
        """Return an empty list. File topics have no membership; any reader commits to the log."""
        return []

    def _drafts(self, messages: DataFrame) -> DataFrame:
        """Add the ``TASK_KEY`` columns and ``place``, each message's index within that key."""
        key = _get_optional_column(messages, "msg_key")
        task_id = spark_partition_id()
        partition_hash = when(key.isNotNull(), xxhash64(key)).otherwise(task_id)
        prepared_df = messages.select(
            task_id.alias("task"),
            pmod(partition_hash, lit(self.partitions)).alias("partition_id"),
            (monotonically_increasing_id() - shiftleft(task_id.cast("long"), 33)).alias(
                "place"
            ),
            key.alias("msg_key"),
            _get_optional_column(messages, "msg_value").alias("msg_value"),
            _get_optional_column(messages, "headers").alias("headers"),
        )
        if "msg_key" not in messages.columns:
            return prepared_df
        task_window = Window.partitionBy(*TASK_KEY).orderBy("place")
        return prepared_df.withColumn(
            "place", row_number().over(task_window).cast("long") - 1
        )

    def _unread(self, start: StartPosition, memo: str | None) -> DataFrame:
        stream_df = read_parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        messages = self._ours(stream_df).withColumn("file", col("_metadata.file_path"))
        if start is Edge.EARLIEST:
            return messages
        # Small enough to broadcast: one row per topic partition, regardless of message count.
        start_offsets = (
            self._remembered(start, memo) if memo else self.offsets_at(start)
        )
        start_offsets_df = create_inline_df(
            self.spark, list(start_offsets.items()), "partition_id long, _first long"
        )
        joined_df = messages.join(broadcast(start_offsets_df), "partition_id", "left")
        return joined_df.filter(
            col("_first").isNull() | (col("msg_offset") >= col("_first"))
        )

    def _log_path(self) -> str:
        return self.commit_log or f"{self.path}/_commits/log"

    def _ends(self) -> Counter:
        """Return each partition's next offset, scanning only if another writer has added files."""
        folder = Location(self.spark, self.path)
        if not folder.exists():
            return Counter()
        cached_offsets = self._known_ends.pop(folder.file_count(), None)
        self._known_ends.clear()
        return (
            Counter(self.offsets_at(Edge.LATEST))
            if cached_offsets is None
            else cached_offsets
        )

    def _ours(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("topic") == self.name)

    def _remembered(self, start: StartPosition, memo: str) -> dict[int, int]:
        offsets_file = Location(self.spark, memo)
        if not offsets_file.exists():
            offsets_file.create_once(json.dumps(self.offsets_at(start)))
        return {
            int(partition): offset
            for partition, offset in json.loads(offsets_file.read_text()).items()
        }
