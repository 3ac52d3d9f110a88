"""Lossless table import and export through folders of CSV or ORC files."""

import csv
from abc import ABC, abstractmethod
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from motionlake.functions.signal import all_of
from motionlake.schema import READING_SCHEMA
from motionlake.session import create_empty_df, overridden
from motionlake.sources.landing import percent_decode
from motionlake.storage.location import Location, exact_path, read_first_lines
from motionlake.storage.tables import SnapshotTable

# RFC 4180: quotes are escaped by doubling, and whitespace is part of a value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_FIELD = StructField(
    "_damage",
    StructType(
        [
            StructField(name, StringType())
            for name in ("file_name", "raw_text", "reason")
        ]
    ),
)
_RAW_TEXT_COLUMN = "_raw_text"
# Error message fragments from Spark and the ORC library that indicate a failed schema merge.
_SCHEMA_MERGE_ERRORS = (
    "CANNOT_MERGE_",
    "CANNOT_READ_FILE_FOOTER",
    "InvalidProtocolBufferException",
)
_RESERVED_COLUMNS = {_CORRUPT_RECORD_FIELD.name, _RAW_TEXT_COLUMN, "_metadata", "sound"}
# Name prefixes of the hidden files that Spark lists but never reads.
_SUMMARY_FILE_NAMES = ("_metadata", "_common_metadata")
# Each task writes valid and corrupt records concurrently. Spark falls back to sorting at this limit.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}


class LoadResult(NamedTuple):
    """``quarantine`` holds the ``file_name``, ``raw_text`` and ``reason`` of each corrupt record."""

    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class ExchangeFolder(ABC):
    """A folder of files in one format, read recursively. Columns and their order may vary by file.

    A loaded table has the ``schema`` columns, followed by any extra columns found in the files.
    Extra columns with conflicting types are cast to string.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: READING_SCHEMA)

    def deliver(self, df: DataFrame, name: str) -> bool:
        """Atomically write the rows to a new subfolder. Return False if it already exists."""
        folder = Location(self.spark, self.path) / name
        if folder.exists():
            return False
        staging = folder.draft()
        self._write(df, staging.path)
        staging.move_to(folder)
        return True

    def load(self, target: str) -> LoadResult:
        """Parse all files once into a table at ``target``, overwriting any previous load.

        Valid rows go to the ``sound=true`` partition and quarantined records to ``sound=false``.
        """
        records = create_empty_df(
            self.spark, StructType([*self.schema, _CORRUPT_RECORD_FIELD])
        )
        for df in _align_column_types(self._read()):
            records = records.unionByName(df, allowMissingColumns=True)
        table = SnapshotTable(
            self.spark, target, partition_by=["sound"], rebalance=False
        )
        with overridden(self.spark, _UNSORTED_WRITE_CONF):
            table.replace(
                records.withColumn("sound", isnull(_CORRUPT_RECORD_FIELD.name))
            )
        stored_df = table.read()
        quarantine_df = stored_df.filter("NOT sound").select(
            f"{_CORRUPT_RECORD_FIELD.name}.*"
        )
        return LoadResult(
            stored_df.filter("sound").drop("sound", _CORRUPT_RECORD_FIELD.name),
            quarantine_df,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    @abstractmethod
    def _write(self, df: DataFrame, path: str) -> None: ...

    @abstractmethod
    def _read(self) -> list[DataFrame]:
        """Read the records into one DataFrame per set of columns."""


class OrcFolder(ExchangeFolder):
    """A folder of ORC files, whose schemas are read from the footers and merged by Spark tasks.

    A ``schema`` column stored as another type is cast, and the record is corrupt if the cast
    fails. A file with an unreadable footer yields one corrupt record with no raw text.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.orc(path)

    def _read(self) -> list[DataFrame]:
        files = self._reader().schema(self.schema).orc(self.path).inputFiles()
        return self._merged(sorted(files)) if files else []

    def _merged(self, uris: list[str]) -> list[DataFrame]:
        """Read the files, bisecting until schemas merge. Files of one delivery are adjacent."""
        try:
            records = self.spark.read.orc([*map(exact_path, uris)], mergeSchema=True)
            return [self._converted(records)]
        except Py4JJavaError as error:
            if not any(fragment in str(error) for fragment in _SCHEMA_MERGE_ERRORS):
                raise
        if mid := len(uris) // 2:
            return self._merged(uris[:mid]) + self._merged(uris[mid:])
        file_name = percent_decode(lit(uris[0].rpartition("/")[2]))
        corrupt_record = struct(file_name, lit(None), lit("unreadable file")).cast(
            _CORRUPT_RECORD_FIELD.dataType
        )
        return [
            self.spark.range(1).select(corrupt_record.alias(_CORRUPT_RECORD_FIELD.name))
        ]

    def _converted(self, records: DataFrame) -> DataFrame:
        """Cast to the ``schema`` types via string, so fractions are never truncated to integers."""
        expected_types = {
            expected.name.lower(): expected.dataType for expected in self.schema
        }
        cast_columns = {
            actual.name: col(actual.name).cast("string").try_cast(target_type)
            for actual in records.schema
            if (target_type := expected_types.get(actual.name.lower(), actual.dataType))
            != actual.dataType
        }
        if not cast_columns:
            return records
        is_valid = all_of(
            isnull(name) | value.isNotNull() for name, value in cast_columns.items()
        )
        corrupt_record = _build_corrupt_record(
            when(~is_valid, to_json(struct("*"))), lit("mistyped value")
        )
        return records.withColumns(
            {**cast_columns, _CORRUPT_RECORD_FIELD.name: corrupt_record}
        )


class CsvFolder(ExchangeFolder):
    """UTF-8 CSV files with a header. An empty field is null, and ``""`` is the empty string.

    Columns not in ``schema`` are read as strings. A record is corrupt if its field count differs
    from the header's or a value does not match its column's type. Missing or duplicate header names
    make every line of the file corrupt. Quoted fields may span lines, so files are not splittable.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)

    def _read(self) -> list[DataFrame]:
        return [
            self._parse(*file_group)
            for file_group in sorted(self._files_by_header().items())
        ]

    def _files_by_header(self) -> dict[str, list[str]]:
        """Group paths by header, reading only first lines. The result scales with Spark's listing."""
        input_files = self._reader().text(self.path).inputFiles()
        uris = [
            uri
            for uri in input_files
            if not uri.rpartition("/")[2].startswith(_SUMMARY_FILE_NAMES)
        ]
        paths_by_header = defaultdict(list)
        for uri, header in read_first_lines(self.spark, uris).items():
            paths_by_header[header.removeprefix("\N{BYTE ORDER MARK}")].append(
                exact_path(uri)
            )
        return paths_by_header

    def _parse(self, header: str, paths: list[str]) -> DataFrame:
        names = _parse_header(header)
        if not names:
            lines = self.spark.read.text(paths)
            return lines.select(
                _build_corrupt_record("value", lit("unusable header")).alias(
                    _CORRUPT_RECORD_FIELD.name
                )
            )
        expected_types = {
            expected.name.lower(): expected.dataType for expected in self.schema
        }
        fields = [
            StructField(name, expected_types.get(name.lower(), StringType()))
            for name in names
        ]
        records = self.spark.read.options(**_CSV_OPTIONS).csv(
            paths,
            StructType(fields).add(_RAW_TEXT_COLUMN, "string"),
            multiLine=True,
            lineSep=None if header.endswith("\r") else "\n",
            # Empty fields are always null. With the default, quoted empty strings would be too.
            nullValue=uuid4().hex,
            columnNameOfCorruptRecord=_RAW_TEXT_COLUMN,
        )
        unquoted = regexp_replace(_RAW_TEXT_COLUMN, '"[^"]*"', "")
        field_count_matches = regexp_count(unquoted, lit(",")) + 1 == len(names)
        reason = when(field_count_matches, "mistyped value").otherwise(
            "wrong number of fields"
        )
        return records.withColumn(
            _CORRUPT_RECORD_FIELD.name, _build_corrupt_record(_RAW_TEXT_COLUMN, reason)
        ).drop(_RAW_TEXT_COLUMN)


def _align_column_types(dfs: list[DataFrame]) -> list[DataFrame]:
    types_by_column = defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        types_by_column[name.lower()].add(dtype)

    def align_column(name: str) -> Column:
        column = col(f"`{name.replace('`', '``')}`")
        return (
            column.cast("string").alias(name)
            if len(types_by_column[name.lower()]) > 1
            else column
        )

    return [df.select(*map(align_column, df.columns)) for df in dfs]


def _parse_header(header: str) -> list[str]:
    """Return the column names, or ``[]`` if any is empty, unprintable, duplicated or reserved."""
    try:
        names = next(csv.reader([header], strict=True))
    except csv.Error:
        return []
    valid_names = {
        name.lower() for name in names if name and name.isprintable()
    } - _RESERVED_COLUMNS
    return names if len(valid_names) == len(names) else []


def _build_corrupt_record(raw_text: Column | str, reason: Column) -> Column:
    record = struct(percent_decode(col("_metadata.file_name")), raw_text, reason)
    return when(isnotnull(raw_text), record.cast(_CORRUPT_RECORD_FIELD.dataType))


FORMATS = {"csv": CsvFolder, "orc": OrcFolder}
