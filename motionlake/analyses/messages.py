"""Making messages from files and tables, reading them, and auditing a topic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc_nulls_last,
    expr,
    is_valid_utf8,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    replace,
    sha2,
    shiftright,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from motionlake.functions.json_text import (
    IS_OBJECT,
    explode_fields,
    is_json_value,
    mask_values,
    trim_whitespace,
)
from motionlake.functions.labels import on_stairs
from motionlake.operators.aggregates import count_by, max_row_per_key
from motionlake.operators.codec import (
    decode,
    decode_identified,
    decode_objects,
    encode,
    was_missing,
    was_not_text,
)
from motionlake.schema import READING_JSON_SCHEMA
from motionlake.session import create_inline_df

POSITION_COLUMNS = ("partition_id", "msg_offset")
PARTITION_KEYS = ("topic", "partition_id")
UNKNOWN_USER = "unknown"
# The kinds of JSON value that each type of field is meant to hold, besides null.
EXPECTED_KINDS = {
    LongType(): ("integer",),
    DoubleType(): ("integer", "float"),
    StringType(): ("string",),
}
SOURCE_HEADERS = {"source_partition": "partition_id", "source_offset": "msg_offset"}
# Offsets that differ only in this many low bits are summarised together.
OFFSET_BLOCK_BITS = 14


def lines_to_payloads(lines: DataFrame) -> DataFrame:
    """One ``msg_value`` per line that is a JSON value. The text is passed on as it is, trimmed."""
    text = trim_whitespace("line_text")
    return lines.filter(is_json_value(text)).select(
        text.cast("binary").alias("msg_value")
    )


def reading_payloads(readings: DataFrame) -> DataFrame:
    return readings.select(encode().alias("msg_value"))


def summarise_messages(messages: DataFrame) -> DataFrame:
    """Each message's position, user, activity and device; the last three null if unreadable."""
    decoded = decode(messages, "msg_value", ["user_name", "gt", "device"])
    return decoded.select(
        "topic", *POSITION_COLUMNS, "user_name", col("gt").alias("activity"), "device"
    )


def build_delivery_report(messages: DataFrame) -> DataFrame:
    """Where each record went, and whose it is. Only a missing user is unknown; a null stays."""
    records = decode_objects(messages, "msg_value", ["user_name"])
    user = col("user_name")
    named = when(was_missing("user_name", "msg_value"), UNKNOWN_USER).otherwise(user)
    return records.select(*POSITION_COLUMNS, named.alias("user_name"))


def rejection_reason() -> Column:
    """Why a decoded message holds no reading; null if it does."""
    text = col("msg_value").cast("string")
    return (
        when(col(IS_OBJECT), None)
        .when(text.isNull(), "no payload")
        .when(~is_valid_utf8(text), "not UTF-8")
        .when(is_json_value(text), "not an object")
        .otherwise("not JSON")
    )


def build_stairs_messages(messages: DataFrame) -> DataFrame:
    """The stairs readings, keyed by device. Headers name the message that each one came from."""
    records = decode(messages, "msg_value", ["gt", "device"])
    headers = [
        expr(f"struct('{name}' AS key, binary(string({column})) AS value)")
        for name, column in SOURCE_HEADERS.items()
    ]
    key = when(~was_not_text("device", "msg_value"), col("device").cast("binary"))
    return records.filter(on_stairs() & ~was_not_text("gt", "msg_value")).select(
        key.alias("msg_key"), "msg_value", array(*headers).alias("headers")
    )


def with_source_position(relayed: DataFrame) -> DataFrame:
    """Read the ``SOURCE_HEADERS`` back, by which a consumer can tell a resend."""
    headers = map_from_entries("headers")
    return relayed.withColumns(
        {name: headers[name].cast("string").cast("long") for name in SOURCE_HEADERS}
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Per payload key and kind of value: how often it was sent, when, and if it is expected."""
    outlines = messages.groupBy(
        mask_values(col("msg_value").cast("string")).alias("outline")
    ).agg(
        F.count("*").alias("count"),
        F.min("msg_time").alias("min"),
        F.max("msg_time").alias("max"),
    )
    expected = [
        f"{kind} {field.name}"
        for field in READING_JSON_SCHEMA
        for kind in ("null", *EXPECTED_KINDS[field.dataType])
    ]
    return (
        explode_fields(outlines, "outline")
        .groupBy(
            "field_name", replace("kind", lit("big_"), lit("")).alias("value_type")
        )
        .agg(
            F.sum("count").alias("message_count"),
            F.min("min").alias("first_seen"),
            F.max("max").alias("last_seen"),
        )
        .withColumn(
            "expected", concat_ws(" ", "value_type", "field_name").isin(expected)
        )
    )


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The readings that the files and the topic hold a different number of times.

    ``status`` is unsent, foreign (on the topic only), short or duplicated.
    """
    in_files = decode_identified(lines, "line_text").withColumn("on_topic", lit(False))
    on_topic = decode_identified(messages, "msg_value").withColumn(
        "on_topic", lit(True)
    )
    files = col("file_count")
    topic = col("topic_count")
    status = (
        when(topic == 0, "unsent")
        .when(files == 0, "foreign")
        .when(topic < files, "short")
        .otherwise("duplicated")
    )
    return (
        in_files.unionByName(on_topic)
        .groupBy("device", "creation_time")
        .agg(
            count_if(~col("on_topic")).alias("file_count"),
            count_if("on_topic").alias("topic_count"),
        )
        .filter(files != topic)
        .withColumn("status", status)
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Each partition's offsets, holes, size, repeated payloads and share of its topic."""
    # Payloads are compared by their SHA-256, so that 32 bytes each are shuffled.
    digest = unhex(sha2("msg_value", 256))
    sizes = messages.groupBy(*PARTITION_KEYS, digest.alias("digest")).agg(
        F.count("*").alias("copies"),
        F.sum(octet_length("msg_value")).alias("bytes"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    repeats = when(col("digest").isNotNull(), col("copies") - 1).otherwise(0)
    totals = sizes.groupBy(*PARTITION_KEYS).agg(
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum("copies").alias("message_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
        F.sum(repeats).alias("repeated_payloads"),
    )
    count = col("message_count")
    return totals.join(_count_offset_gaps(messages), list(PARTITION_KEYS)).select(
        *PARTITION_KEYS,
        "first_offset",
        "last_offset",
        "message_count",
        "hole_count",
        (col("last_offset") - col("first_offset") + 1 - count).alias("missing_offsets"),
        "payload_bytes",
        "repeated_payloads",
        (count / F.sum(count).over(Window.partitionBy("topic"))).alias("topic_share"),
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """A stretch of offsets begins at each one that does not directly follow another.

    Both sets, the offsets and their followers, are folded into 64-bit words before the shuffle,
    so no partition is ever sorted.
    """
    marks = messages.select(
        *PARTITION_KEYS, posexplode(expr("array(msg_offset, msg_offset + 1)"))
    )
    bit = expr("shiftleft(1L, int(col & 63))")
    words = marks.groupBy(*PARTITION_KEYS, shiftright("col", 6)).agg(
        bit_or(when(col("pos") == 0, bit).otherwise(0)).alias("offsets"),
        bit_or(when(col("pos") == 1, bit).otherwise(0)).alias("followers"),
    )
    beginnings = bit_count(col("offsets").bitwiseAND(bitwise_not("followers")))
    return words.groupBy(*PARTITION_KEYS).agg(
        (F.sum(beginnings) - 1).alias("hole_count")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: its latest commit, even if an earlier one was higher."""
    latest = max_row_per_key(
        commits, ["group_name", *PARTITION_KEYS], ["committed_at", "next_offset"]
    )
    return latest.drop("committed_at")


def get_committed_offsets(commits: DataFrame, group: str, topic: str) -> dict[int, int]:
    """The next offset of each partition that the group has committed on, to start a stream at."""
    own = commits.filter((col("group_name") == group) & (col("topic") == topic))
    return dict(get_latest_commits(own).select("partition_id", "next_offset").collect())


def compute_consumer_progress(
    messages: DataFrame,
    read: DataFrame,
    before: Mapping[int, int],
    after: Mapping[int, int],
) -> DataFrame:
    """Per partition of a topic: a group's positions around a run, what it read and has left."""
    rows = [(part, before.get(part), offset) for part, offset in after.items()]
    columns = "partition_id long, old_offset long, new_offset long"
    positions = create_inline_df(messages.sparkSession, rows, columns)
    unread = coalesce(col("msg_offset") >= col("new_offset"), lit(True))
    placed = messages.join(broadcast(positions), "partition_id", "left")
    lags = placed.groupBy("partition_id").agg(count_if(unread).alias("lag_after"))
    return (
        positions.join(lags, "partition_id", "full")
        .join(count_by(read, ["partition_id"], "read_count"), "partition_id", "left")
        .fillna(0, ["read_count", "lag_after"])
        .select("partition_id", "old_offset", "read_count", "new_offset", "lag_after")
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How many messages each group has still to read per partition, and how old the oldest is.

    Messages are summed up in blocks of offsets. A group meets single messages only in the block
    that its position falls in, and takes all later blocks from their running total.
    """
    partition = list(PARTITION_KEYS)
    seat = ["group_name", *PARTITION_KEYS]
    messages = messages.withColumn("block", shiftright("msg_offset", OFFSET_BLOCK_BITS))
    blocks = messages.groupBy(*partition, "block").agg(
        F.count("*").alias("count"),
        F.min("msg_time").alias("oldest"),
        F.max("msg_offset").alias("last"),
    )
    positions = get_latest_commits(commits).withColumn(
        "block", shiftright("next_offset", OFFSET_BLOCK_BITS)
    )
    subscriptions = commits.select("group_name", "topic").distinct()
    seats = subscriptions.join(blocks.select(*partition).distinct(), "topic").join(
        positions, seat, "full"
    )

    whole = Window.partitionBy(*partition)
    # Going down the blocks, a seat comes before its own block; one without a commit comes last.
    later = whole.orderBy(
        desc_nulls_last("block"), desc_nulls_last("group_name")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = (
        seats.unionByName(blocks, allowMissingColumns=True)
        .select(
            *seat,
            "next_offset",
            (F.max("last").over(whole) + 1).alias("end_offset"),
            F.sum("count").over(later).alias("count"),
            F.min("oldest").over(later).alias("oldest"),
        )
        .filter(col("group_name").isNotNull())
    )
    inside = (
        messages.join(positions, [*partition, "block"])
        .filter(col("msg_offset") >= col("next_offset"))
        .select(*seat, lit(1).alias("count"), col("msg_time").alias("oldest"))
    )
    return (
        beyond.unionByName(inside, allowMissingColumns=True)
        .groupBy(*seat)
        .agg(
            F.max("next_offset").alias("next_offset"),
            F.max("end_offset").alias("end_offset"),
            coalesce(F.sum("count"), lit(0)).alias("lag_messages"),
            F.min("oldest").alias("oldest_unread"),
        )
    )
