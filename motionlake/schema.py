"""Schemas for sensor readings and the other records exchanged between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps a reading's JSON keys to table column names.
JSON_KEY_TO_COLUMN = {
    "Arrival_Time": "arrival_time",
    "Creation_Time": "creation_time",
    "Device": "device",
    "Index": "reading_index",
    "Model": "model",
    "User": "user_name",
    "gt": "gt",
    "x": "x",
    "y": "y",
    "z": "z",
}
COLUMN_TO_JSON_KEY = {column: key for key, column in JSON_KEY_TO_COLUMN.items()}

# arrival_time is in epoch milliseconds (collector clock); creation_time is in epoch nanoseconds
# (device clock). gt is the activity label; x, y and z are in m/s^2 and include gravity.
READING_SCHEMA = (
    StructType()
    .add("arrival_time", LongType())
    .add("creation_time", LongType())
    .add("device", StringType())
    .add("reading_index", LongType())
    .add("model", StringType())
    .add("user_name", StringType())
    .add("gt", StringType())
    .add("x", DoubleType())
    .add("y", DoubleType())
    .add("z", DoubleType())
)
READING_JSON_SCHEMA = StructType(
    [
        StructField(COLUMN_TO_JSON_KEY[field.name], field.dataType)
        for field in READING_SCHEMA
    ]
)

AXES = ("x", "y", "z")
# Numeric columns that hold timing and sequence metadata rather than measurements.
METADATA_COLUMNS = ("arrival_time", "creation_time", "reading_index")
# Deduplication key: duplicates and resends of a reading share these values.
SAMPLE_KEY = ("device", "creation_time")
# Sort columns for a reading's versions; the version that sorts highest is current.
VERSION_ORDER = ("arrival_time", "gt", "model", "user_name", "reading_index", *AXES)
# Grouping columns shared by baselines and cubes.
ACTIVITY_AND_MODEL = ("gt", "model")

ACTIVITIES = ("walk", "sit", "stand", "bike", "stairsup", "stairsdown")
# Devices send this literal string, not a null value, when no activity is selected.
UNLABELLED = "null"

HEADERS_TYPE = ArrayType(
    StructType().add("key", StringType()).add("value", BinaryType())
)
MESSAGE_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_id", LongType())
    .add("msg_offset", LongType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_time", TimestampType())
    .add("time_type", IntegerType())
    .add("headers", HEADERS_TYPE)
)
GROUP_COMMIT_SCHEMA = (
    StructType()
    .add("group_name", StringType())
    .add("topic", StringType())
    .add("partition_id", LongType())
    .add("next_offset", LongType())
    .add("committed_at", TimestampType())
)

LANDING_LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line_text", StringType())
)
LANDING_FILE_SCHEMA = (
    StructType().add("file_name", StringType()).add("modified_at", TimestampType())
)
COMMIT_MANIFEST_SCHEMA = (
    StructType()
    .add("manifest_name", StringType())
    .add("written_at", TimestampType())
    .add("added_files", ArrayType(StringType()))
    .add("removed_files", ArrayType(StringType()))
)

# Defaults for the topic names, the summary job's consumer group and the landing data file glob.
READINGS_TOPIC = "activity-data"
STAIRS_TOPIC = "stairs-data"
SUMMARY_GROUP = "activity_consumer_group"
DATA_FILE_GLOB = "part-*.json"
