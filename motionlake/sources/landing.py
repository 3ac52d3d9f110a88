"""Batch and streaming readers for the landing folder's JSON Lines files of readings."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StructType

from motionlake.functions.json_text import IS_OBJECT, is_blank
from motionlake.operators.codec import column_names, decode
from motionlake.schema import READING_JSON_SCHEMA
from motionlake.storage.location import Location

# Names that start with '_' or '.' mark in-progress writes and their manifests.
VISIBLE_FILE_GLOB = "[!_.]*"
# By default, Spark skips files a week older than the newest one, such as late-arriving copies.
UNLIMITED_FILE_AGE = "36500d"


def is_visible(name: str) -> bool:
    return fnmatchcase(name, VISIBLE_FILE_GLOB)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path segment, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def load_top_level_files(reader, location: Location, file_format: str) -> DataFrame:
    """Load each top-level file in a folder exactly once, even if names contain special characters.

    Without recursive lookup, a glob character in one file name makes a stream read the other files
    in its batch twice. With it, rows from subfolders must be filtered out.
    """
    df = (
        reader.option("recursiveFileLookup", True)
        .format(file_format)
        .load(location.path)
    )
    path = col("_metadata.file_path")
    slash_count = octet_length(path) - octet_length(replace(path, lit("/")))
    return df.filter(
        slash_count - 2 * path.contains("://").cast("int") <= location.depth + 1
    )


@dataclass(frozen=True)
class LandingFolder:
    """A flat folder of files with one reading per line.

    ``schema`` lists the JSON keys to read and is fixed for a stream's lifetime. ``pattern`` is a
    case-sensitive file name glob. A stream reads ``files_per_batch`` files per micro-batch, oldest
    first, or all pending files if it is None.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: READING_JSON_SCHEMA)
    pattern: str = VISIBLE_FILE_GLOB
    files_per_batch: int | None = 1

    def lines(self) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for every line, including blank lines."""
        return self._lines(self.spark.read)

    def line_stream(self) -> DataFrame:
        return self._lines(self._stream_reader())

    def timed_line_stream(self) -> DataFrame:
        """Stream the lines with their file's modification time as ``landed_at``."""
        return self._lines(self._stream_reader(), self._landed_at().alias("landed_at"))

    def readings(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return ``file_name`` and a reading per non-blank line (all null if not a JSON object)."""
        return self._decode(self.lines(), columns)

    def reading_stream(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Stream the same rows as ``readings``, without ``file_name``."""
        return self._decode(self.line_stream(), columns).drop("file_name")

    @property
    def numeric_columns(self) -> list[str]:
        named_fields = zip(column_names(self.schema), self.schema)
        return [
            name
            for name, json_field in named_fields
            if isinstance(json_field.dataType, NumericType)
        ]

    def file_at(self, uri: str) -> str:
        """Return the file name for a URI listed by Spark."""
        return unquote(uri.rpartition("/")[2])

    def _stream_reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def _landed_at(self) -> Column:
        return col("_metadata.file_modification_time")

    def _lines(self, reader, *extra_columns: Column) -> DataFrame:
        reader = reader.options(pathGlobFilter=self.pattern, lineSep="\n")
        text_df = load_top_level_files(reader, Location(self.spark, self.path), "text")
        file_name = percent_decode(col("_metadata.file_name"))
        return text_df.select(
            file_name.alias("file_name"),
            col("value").alias("line_text"),
            *extra_columns
        )

    def _decode(self, lines: DataFrame, columns: Sequence[str] | None) -> DataFrame:
        non_blank_lines = lines.filter(~is_blank("line_text"))
        return decode(non_blank_lines, "line_text", columns, schema=self.schema).drop(
            "line_text", IS_OBJECT
        )
