"""Test topics and their streaming jobs. Payloads, including malformed ones, are synthetic."""

import json
import logging
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    sort_array,
    spark_partition_id,
)

from motionlake.analyses import messages
from motionlake.plans import SWITCH_OVER, basics, topics, topics_sql
from motionlake.schema import (
    DATA_FILE_GLOB,
    COLUMN_TO_JSON_KEY,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READINGS_TOPIC,
    STAIRS_TOPIC,
)
from motionlake.session import create_inline_df
from motionlake.sources.dataset import Dataset
from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import KAFKA_EARLIEST, Edge, FileTopic, KafkaTopic
from motionlake.storage.tables import AppendTable
from motionlake.streaming import merge_jobs, report_jobs, topic_jobs
from motionlake.streaming.file_sink import FileSink
from motionlake.streaming.job import Job
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.restarts import delete_last_commit, run_interrupted


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"))


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"), files_per_batch=1)


@pytest.fixture
def interrupted(tmp_path, awkward_tables, job):
    rows = awkward_tables["topic_messages"]
    return lambda start: run_interrupted(
        rows, "topic_messages", tmp_path / "topic", job, start
    )


@pytest.fixture
def sent(awkward_tables) -> list[dict]:
    return [
        row
        for row in awkward_tables["topic_messages"]
        if row["topic"] == READINGS_TOPIC
    ]


def decode_message_value(message: dict) -> str | None:
    return (
        None
        if message["msg_value"] is None
        else message["msg_value"].decode(errors="replace")
    )


def placed_text(message: dict) -> tuple:
    return message["partition_id"], message["msg_offset"], decode_message_value(message)


def send(topic: FileTopic, *texts: str) -> None:
    payloads = [(text.encode(),) for text in texts]
    topic.publish(create_inline_df(topic.spark, payloads, "msg_value binary"))


def test_raw_messages_decode_payloads_as_text(spark, awkward_dir, sent):
    raw_df = topics.topic_raw_messages(spark, awkward_dir)
    assert_same_rows(
        to_tuples(raw_df), [(decode_message_value(message),) for message in sent]
    )
    assert_same_rows(
        to_tuples(basics.payload_to_text(spark, awkward_dir)), map(placed_text, sent)
    )


def test_late_subscriber_starts_from_offset_not_timestamp(spark, awkward_dir, sent):
    def is_at_or_after_start_offset(message: dict) -> bool:
        return any(
            other["partition_id"] == message["partition_id"]
            and other["msg_offset"] <= message["msg_offset"]
            and other["msg_time"] >= SWITCH_OVER
            for other in sent
        )

    expected = list(filter(is_at_or_after_start_offset, sent))
    assert any(message["msg_time"] < SWITCH_OVER for message in expected) and len(
        expected
    ) < len(sent)
    consumed_df = topics.topic_subscribe_latest(spark, awkward_dir)
    assert_same_rows(to_tuples(consumed_df), map(placed_text, expected))


def test_restarted_subscriber_does_not_reset_to_latest_offset(topic, job):
    send(topic, "backlog")
    assert topic_jobs.start_raw_messages(topic, job, Edge.LATEST).wait().isEmpty()
    send(topic, "first", "second")
    consumed_df = (
        topic_jobs.start_raw_messages(topic, job, Edge.LATEST).wait().select("json")
    )
    assert sorted(to_tuples(consumed_df)) == [("first",), ("second",)]


def test_streaming_publisher_sends_each_file_once(spark, awkward_dir, topic, job):
    with Dataset(spark, awkward_dir).landing_replay() as replay:
        folder = replay.folder(pattern=DATA_FILE_GLOB, files_per_batch=None)
        for _ in replay.in_two_loads(SWITCH_OVER):
            published_df = topic_jobs.start_publishing(folder, topic, job).wait()
        expected_df = messages.lines_to_payloads(folder.lines())
        assert_same_rows(
            to_tuples(published_df.select("msg_value")), to_tuples(expected_df)
        )


def test_missing_topic_is_skipped_with_warning(topic, job, caplog):
    with caplog.at_level(logging.WARNING):
        assert topic_jobs.start_raw_messages(topic, job) is None
    assert READINGS_TOPIC in caplog.text


def test_published_messages_have_null_keys_and_unique_partition_offsets(topic):
    for _ in range(2):
        send(topic, *["same"] * 20)
    rows = topic.read().collect()
    assert len({(row.partition_id, row.msg_offset) for row in rows}) == len(rows) == 40
    assert {row.msg_key for row in rows} == {None}


def test_messages_with_same_key_go_to_same_partition(spark, topic):
    keyed_df = spark.range(0, 60, 1, 4).selectExpr("binary(string(id % 3)) AS msg_key")
    topic.publish(keyed_df)
    assert topic.read().select("msg_key", "partition_id").distinct().count() == 3
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 60


def test_offsets_are_contiguous_across_publishers(spark, topic):
    keyless_df = spark.range(0, 40, 1, 7).selectExpr("binary(string(id)) AS msg_value")
    for publisher in (topic, topic, replace(topic), topic):
        publisher.publish(keyless_df)
    topic.publish(keyless_df.selectExpr("msg_value AS msg_key"))
    offsets_df = (
        topic.read().groupBy("partition_id").agg(sort_array(collect_list("msg_offset")))
    )
    assert all(
        offsets == list(range(len(offsets))) for _, offsets in offsets_df.collect()
    )
    assert topic.read().count() == 200


def test_restarted_consumer_reads_only_new_offsets(topic, job):
    for texts in (["a", "b", "c"], ["d"]):
        send(topic, *texts)
        running_job = topic_jobs.start_summary(topic, job)
        running_job.wait()
        assert sum(
            batch.numInputRows for batch in running_job.query.recentProgress
        ) == len(texts)


def test_consumer_group_commits_stored_offsets_and_has_zero_lag(
    spark, awkward_dir, job, sent
):
    recorded_topic = Dataset(spark, awkward_dir).topic()
    topic = replace(
        recorded_topic, commit_log=job.path("commits"), messages_per_batch=100
    )
    topic.commit("others", {0: 1})
    first_run = topic_jobs.start_group_summary(topic, job, "ours")
    first_run.wait()
    assert len(topic.commits().filter("group_name = 'ours'").inputFiles()) > 2
    delete_last_commit(job)
    topic = replace(topic, messages_per_batch=30)
    assert topic_jobs.start_group_summary(topic, job, "ours").wait().count() == len(
        sent
    )

    lag_df = messages.compute_consumer_lag(topic.commits(), topic.read()).filter(
        "group_name = 'ours'"
    )
    assert {row.lag_messages for row in lag_df.collect()} == {0}
    assert topic.position("others") == {0: 1}
    second_job = replace(job, home=f"{job.home}-second")
    assert topic_jobs.start_group_summary(topic, second_job, "ours").wait().isEmpty()


def test_bounded_batches_prune_input_files_and_use_multiple_tasks(spark, topic):
    topic.publish(
        spark.range(0, 2_400, 1, 24).selectExpr("binary(string(id)) AS msg_value")
    )
    bounded_topic = replace(topic, messages_per_batch=800)
    positions_df = bounded_topic.read().withColumn("file", col("_metadata.file_path"))
    batches = [
        bounded_topic.fetch(batch_plan)
        for batch_plan in bounded_topic.plan(positions_df)
    ]
    assert [(batch.count(), len(batch.inputFiles())) for batch in batches] == [
        (800, 8)
    ] * 3
    assert (
        len({bytes(row.msg_value) for batch in batches for row in batch.collect()})
        == 2_400
    )
    assert batches[0].select(spark_partition_id()).distinct().count() > 1


def test_publish_computes_and_writes_each_payload_once(spark, topic, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def parquet_spy(writer, path):
        written_paths.append(Path(path))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    payloads_df = spark.range(50).selectExpr("binary(string(id)) AS msg_value")
    topic.publish(payloads_df.mapInArrow(count_rows, payloads_df.schema))
    assert (row_counter.value, written_paths, topic.read().count()) == (
        50,
        [Path(topic.path)],
        50,
    )


def test_publishing_readings_does_not_cache_encoded_payloads(
    spark, recorded_dir, monkeypatch
):
    def get_cache_sizes() -> dict[int, int]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}

    baseline = get_cache_sizes()
    cached_bytes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        cached_bytes.append(
            sum(
                size
                for rdd_id, size in get_cache_sizes().items()
                if rdd_id not in baseline
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    published_df = topics.readings_to_payloads(spark, recorded_dir)
    assert (
        0
        < max(cached_bytes)
        < published_df.agg(F.sum(length("payload"))).first()[0] / 3
    )


@pytest.mark.parametrize("column", ["msg_value", "msg_key"])
def test_publish_with_encoder_assigns_contiguous_offsets_and_keeps_input_cached(
    spark, topic, column
):
    cached_df = spark.range(0, 90, 1, 7).persist()
    for _ in range(2):
        topic.publish(
            cached_df, lambda df: df.selectExpr(f"binary(string(id)) AS {column}")
        )
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
    offsets_df = (
        topic.read().groupBy("partition_id").agg(sort_array(collect_list("msg_offset")))
    )
    assert all(
        offsets == list(range(len(offsets))) for _, offsets in offsets_df.collect()
    )
    assert sorted(int(row[column]) for row in topic.read().collect()) == sorted(
        [*range(90)] * 2
    )


def test_publish_fails_if_destination_is_not_writable(spark, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Exception, match="a file"):
        send(FileTopic(spark, str(tmp_path / "a file" / "topic")), "lost")


def test_published_readings_round_trip(spark, awkward_dir):
    published_df = topics.readings_to_payloads(spark, awkward_dir)
    expected = to_tuples(Dataset(spark, awkward_dir).history())
    assert_same_rows(to_tuples(published_df.select(*READING_SCHEMA.names)), expected)
    assert {row.key_count for row in published_df.collect()} == {10}


def test_readings_are_encoded_as_json_with_all_keys(spark, awkward_dir):
    def parse_reading(text: str) -> tuple:
        values = (
            json.loads(text)[COLUMN_TO_JSON_KEY[name]] for name in READING_SCHEMA.names
        )
        return tuple(float(v) if v in ("NaN", "Infinity") else v for v in values)

    parsed_rows = [
        parse_reading(row.json)
        for row in basics.encode_records(spark, awkward_dir).collect()
    ]
    assert_same_rows(parsed_rows, to_tuples(Dataset(spark, awkward_dir).live()))


@pytest.mark.parametrize(
    ("start", "sql"),
    [
        (topic_jobs.start_summary, topics_sql.TOPIC_TO_SUMMARY),
        (topic_jobs.start_topic_cube, topics_sql.TOPIC_ACTIVITY_CUBE),
    ],
    ids=["summary", "cube"],
)
def test_restarts_do_not_change_results(
    interrupted, topic, job, awkward_dir, start, sql
):
    assert_matches_sql(interrupted(lambda: start(topic, job)), sql, awkward_dir)


def test_each_message_is_decoded_or_quarantined_exactly_once(
    spark, interrupted, topic, job, awkward_dir, sent
):
    readings_df = interrupted(lambda: topic_jobs.start_decoding(topic, job))
    assert_matches_sql(readings_df, topics_sql.TOPIC_TO_READINGS, awkward_dir)
    quarantined_rows = AppendTable(spark, job.path("quarantine")).read().collect()
    positions = [row[:2] for row in readings_df.collect() + quarantined_rows]
    assert sorted(positions) == sorted(placed_text(message)[:2] for message in sent)
    reasons = {
        row.msg_value and bytes(row.msg_value): row.reason for row in quarantined_rows
    }
    assert reasons[None] == "no payload" and reasons[b"\xff\xfe"] == "not UTF-8"
    assert reasons[b"42"] == "not an object" and reasons[b"not json"] == "not JSON"


def test_relayed_duplicates_keep_source_partition_and_offset(
    spark, interrupted, topic, job, tmp_path, awkward_dir
):
    target_topic = FileTopic(spark, str(tmp_path / "stairs"), STAIRS_TOPIC)
    relayed_df = interrupted(
        lambda: topic_jobs.start_stairs_relay(topic, target_topic, job)
    )
    columns = ["source_partition", "source_offset", "topic", "msg_key", "msg_value"]
    deduplicated_df = relayed_df.select(*columns).distinct()
    assert relayed_df.count() > deduplicated_df.count()
    assert_matches_sql(deduplicated_df, topics_sql.STAIRS_TOPIC_RELAY, awkward_dir)


def test_merged_counts_are_independent_of_source_interleaving(
    spark, interrupted, topic, job, awkward_dir
):
    with Dataset(spark, awkward_dir).landing_folder(files_per_batch=3) as folder:
        counts_df = interrupted(
            lambda: merge_jobs.start_merged_counts(folder, topic, job)
        )
    assert_matches_sql(counts_df, topics_sql.MERGED_FEED_COUNTS, awkward_dir)


def test_correction_reassigns_reading_and_retracts_empty_group(
    spark, topic, job, tmp_path
):
    def make_record(arrival_time: int, label: str, time: int = 1) -> str:
        fields = {
            "Device": "d",
            "User": "u",
            "Creation_Time": time,
            "Arrival_Time": arrival_time,
        }
        return json.dumps(fields | {"gt": label})

    def run_report() -> list[tuple]:
        folder = LandingFolder(spark, str(tmp_path / "landing"))
        report_df = report_jobs.start_daily_report(folder, topic, job).wait()
        return to_tuples(report_df.select("gt", "reading_count", "active_seconds"))

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text(f"{make_record(1, 'sit')}\nbroken\n\n")
    send(topic, make_record(1, "sit"), '{"Device": 7, "Creation_Time": 1}')
    assert run_report() == [("sit", 1, 1)]
    delete_last_commit(job)
    send(
        topic,
        make_record(2, "walk"),
        make_record(0, "bike"),
        make_record(1, "walk", time=2),
    )
    assert run_report() == [("walk", 2, 1)]
    deduplicated_rows = sorted(
        to_tuples(report_jobs.get_deduplicated_records(spark, job))
    )
    assert deduplicated_rows == [("d", 1, 2, "walk", "u"), ("d", 2, 1, "walk", "u")]
    reasons_df = FileSink(spark, job).read(report_jobs.QUARANTINE).select("reason")
    assert sorted(to_tuples(reasons_df)) == [
        ("no text Device",),
        ("not a JSON object",),
    ]


def test_daily_report_reads_each_record_once_and_keeps_duplicates_in_quarantine(
    spark, topic, job, tmp_path
):
    # Synthetic data: valid readings with null and empty fields, and duplicated malformed records.
    valid_lines = [
        '{"Device": "", "Creation_Time": 0}',
        '{"Device": "d", "Creation_Time": -1, "gt": ""}',
    ]
    invalid_cases = {
        "broken": ("not a JSON object", 25_000),
        '{"Creation_Time": 0, "gt": "sit"}': ("no text Device", 2),
        '{"Device": 7, "Creation_Time": 0}': ("no text Device", 1),
        '{"Device": "d", "Arrival_Time": 3}': ("no integer Creation_Time", 2),
    }
    invalid_lines = [
        (line, reason)
        for line, (reason, copies) in invalid_cases.items()
        for _ in range(copies)
    ]
    invalid_payloads = [None, b"", b"\xff\xfe", b"\xff\xfe"]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text(
        "\n".join([line for line, _ in invalid_lines] + valid_lines * 2)
    )
    topic_rows = [
        (payload,) for payload in (*invalid_payloads, valid_lines[0].encode())
    ]
    topic.publish(create_inline_df(spark, topic_rows, "msg_value binary"))

    folder = LandingFolder(spark, str(tmp_path / "landing"))
    running_job = report_jobs.start_daily_report(folder, topic, job)
    report_df = running_job.wait().drop("day")
    assert_same_rows(to_tuples(report_df), [(None, None, 1, 1), (None, "", 1, 1)])
    sink = FileSink(spark, job)
    expected_deduplicated = [("", 0, None, None, None, 1), ("d", -1, None, "", None, 1)]
    assert_same_rows(to_tuples(sink.read(report_jobs.WINNERS)), expected_deduplicated)
    expected_quarantined = [
        ("a.json", line.encode(), reason) for line, reason in invalid_lines
    ] + [
        (
            f"{row.topic}/{row.partition_id}/{row.msg_offset}",
            row.msg_value,
            "not a JSON object",
        )
        for row in topic.read().collect()
        if row.msg_value in invalid_payloads
    ]
    assert_same_rows(to_tuples(sink.read(report_jobs.QUARANTINE)), expected_quarantined)
    progress = running_job.query.recentProgress
    assert progress[-1].stateOperators[0].numRowsTotal == len(valid_lines)
    assert sum(batch.numInputRows for batch in progress) == len(
        invalid_lines
    ) + 2 * len(valid_lines) + len(topic_rows)


class TestKafkaTopic:
    """Test Kafka connector options and row schemas without a running broker."""

    @pytest.fixture
    def kafka(self, spark):
        return KafkaTopic(
            spark, "broker.invalid:9092", settings={"security.protocol": "SSL"}
        )

    def test_write_options_enable_acks_all_and_retries(self, kafka):
        assert kafka.write_options() == {
            "kafka.bootstrap.servers": "broker.invalid:9092",
            "kafka.security.protocol": "SSL",
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.retry.backoff.ms": "1000",
            "topic": READINGS_TOPIC,
        }

    @pytest.mark.parametrize(
        ("start", "option", "value"),
        [
            (Edge.EARLIEST, "startingOffsets", "earliest"),
            (Edge.LATEST, "startingOffsets", "latest"),
            ({0: 2**33}, "startingOffsets", '{"activity-data": {"0": 8589934592}}'),
            (datetime(1970, 1, 2, tzinfo=UTC), "startingTimestamp", "86400000"),
        ],
    )
    def test_read_options_set_starting_position(self, kafka, start, option, value):
        options = kafka.read_options(start)
        assert options[option] == value and options["subscribe"] == READINGS_TOPIC

    def test_expired_offsets_reset_to_earliest_without_disabling_fail_on_data_loss(
        self, kafka
    ):
        starting_offsets = kafka.still_kept(
            {0: 5, 1: 70, 9: 1}, earliest={0: 50, 1: 70, 2: 0}
        )
        assert starting_offsets == {0: KAFKA_EARLIEST, 1: 70, 2: KAFKA_EARLIEST}
        assert "failOnDataLoss" not in kafka.read_options(starting_offsets)

    @pytest.fixture
    def admin(self, monkeypatch):
        """Mock the Kafka admin client and stub Kafka classes to return their arguments as tuples."""
        client = MagicMock()
        monkeypatch.setattr(KafkaTopic, "_admin", lambda _: client)
        monkeypatch.setattr(KafkaTopic, "_class", lambda *_: lambda *args: args)
        monkeypatch.setattr(KafkaTopic, "_by_partition", lambda _, values: values)
        return client

    def test_reads_and_commits_group_offsets_for_current_topic(self, kafka, admin):
        def mock_partition(topic: str, partition_id: int) -> MagicMock:
            return MagicMock(topic=lambda: topic, partition=lambda: partition_id)

        offset_metadata = MagicMock(offset=lambda: 2**33)
        committed = {
            mock_partition(kafka.name, 0): offset_metadata,
            mock_partition(kafka.name, 1): None,
        }
        committed[mock_partition("another topic", 2)] = offset_metadata
        admin.listConsumerGroupOffsets("ours").partitionsToOffsetAndMetadata().get = (
            lambda: committed
        )
        assert kafka.position("ours") == {0: 2**33}
        kafka.commit("ours", {0: 7})
        admin.alterConsumerGroupOffsets.assert_called_once_with("ours", {0: (7,)})
        admin.alterConsumerGroupOffsets().all().get.assert_called_once()
        assert admin.close.call_count == 2

    def test_group_with_active_members_is_rejected_at_startup(self, kafka, admin, job):
        group_description = MagicMock(
            members=lambda: [MagicMock(clientId=lambda: "other reader")]
        )
        admin.listConsumerGroups().all().get = lambda: [
            MagicMock(groupId=lambda: "busy")
        ]
        admin.describeConsumerGroups().all().get = lambda: {"busy": group_description}
        assert kafka.active_members("new") == []
        with pytest.raises(RuntimeError, match="stop other reader first"):
            topic_jobs.start_group_summary(kafka, job, "busy")

    def test_missing_connector_error_names_required_package(self, kafka):
        with pytest.raises(RuntimeError, match="spark-sql-kafka"):
            kafka.exists()

    def test_read_options_split_large_partitions_across_tasks(self, kafka):
        assert kafka.read_options(Edge.EARLIEST)["maxRecordsPerPartition"] == "1000000"

    def test_converts_between_kafka_records_and_messages(self, spark):
        records_df = spark.sql(
            """SELECT binary('k') key, binary('v') value, 't' topic, 2 partition, 9L offset,
                      current_timestamp() timestamp, 0 timestampType,
                      array(struct('h' key, binary('1') value)) headers"""
        )
        messages_df = KafkaTopic.to_messages(records_df)
        assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
        assert messages_df.first()[:5] == ("t", 2, 9, b"k", b"v")
        assert KafkaTopic.to_records(messages_df.select("msg_value")).first() == (
            None,
            b"v",
            None,
        )
