"""Replay recorded files and messages for backfills and test runs."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from fnmatch import translate
from itertools import batched, groupby
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from motionlake.session import overridden
from motionlake.sources.landing import (
    VISIBLE_FILE_GLOB,
    LandingFolder,
    percent_decode,
    is_visible,
)
from motionlake.storage.location import Location
from motionlake.storage.scratch import create_temp_folder

# Separates the file name from the recorded modification time in a replayed file's folder name.
_FOLDER_MARKER = "~"


@dataclass(frozen=True)
class ReplayedFolder(LandingFolder):
    """A landing folder that stores each file as a folder of part files with a percent-encoded name.

    ``files_per_batch`` counts part files.
    """

    def file_at(self, uri: str) -> str:
        return unquote(unquote(uri.split("/")[-2].rpartition(_FOLDER_MARKER)[0]))

    def _landed_at(self) -> Column:
        return timestamp_micros(
            substring_index(_folder_name(), _FOLDER_MARKER, -1).try_cast("long")
        )

    def _lines(self, reader, *extra_columns: Column) -> DataFrame:
        text_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(self.path)
        file_name = percent_decode(
            percent_decode(regexp_extract(_folder_name(), f"^(.*){_FOLDER_MARKER}", 1))
        )
        lines = text_df.select(
            file_name.alias("file_name"),
            col("value").alias("line_text"),
            *extra_columns,
        )
        if self.pattern == VISIBLE_FILE_GLOB:
            return lines
        anchored_regex = r"\A" + re.sub(r"\\Z$", r"\\z", translate(self.pattern))
        return lines.filter(col("file_name").rlike(anchored_regex))


def _folder_name() -> Column:
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


class _Replay:
    """Base replay. Temp files are removed when the ``with`` block or the application exits."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._root = create_temp_folder(self._spark, "replay")
        self._waiting_area = self._root / "waiting"
        self._landed = (self._root / "landed").make_folder()
        self.path = self._landed.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._root.remove()


class TableReplay(_Replay):
    """Replays a table into the Parquet folder ``path`` as time-ordered loads split at ``cutoffs``.

    Rows with a null time go in the first load. Rows within a load are unordered, so no sort is needed.
    """

    def __init__(self, rows: DataFrame, time: str, cutoffs: Sequence):
        super().__init__(rows)
        self._loads = len(cutoffs) + 1
        load_index = sum(
            (when(col(time) >= cutoff, 1).otherwise(0) for cutoff in cutoffs), lit(0)
        )
        rows.withColumn("load", load_index).write.partitionBy("load").parquet(
            self._waiting_area.path
        )

    def in_loads(self) -> Iterator[int]:
        """Land each load with a single rename and yield its 1-based number."""
        for load_index in range(self._loads):
            if (staged_folder := self._waiting_area / f"load={load_index}").exists():
                staged_folder.move_to(self._landed / str(load_index))
            yield load_index + 1


class LandingReplay(_Replay):
    """Writes recorded lines to a staging area, from which files can be landed incrementally.

    Large files are written in parallel, but each lands with a single rename regardless of its part
    count. Files missing from the listing land last, or are skipped with ``listed_only``. Only file
    names are collected to the driver.
    """

    def __init__(self, lines: DataFrame, listing: DataFrame, listed_only: bool = False):
        super().__init__(lines)
        self._clock_ms = 0
        _write_files(lines, self._waiting_area.path)
        self._written = {
            unquote(folder.name.removeprefix("file_name=")): folder
            for folder in self._waiting_area.glob("file_name=*")
        }
        file_times = listing.select(unix_micros("modified_at"), "file_name").collect()
        self._modified_us = {
            name: modified_us for modified_us, name in sorted(file_times)
        }
        unlisted = (
            []
            if listed_only
            else sorted(self._written.keys() - self._modified_us.keys())
        )
        self.waiting = [*self._modified_us, *unlisted]

    def folder(self, **settings) -> LandingFolder:
        return ReplayedFolder(self._spark, self.path, **settings)

    def modified_before(self, cutoff: datetime) -> list[str]:
        cutoff_us = cutoff.timestamp() * 1_000_000
        return [
            name
            for name in self.waiting
            if self._modified_us.get(name, cutoff_us) < cutoff_us
        ]

    def in_two_loads(self, cutoff: datetime) -> Iterator[int]:
        """Land the files modified before ``cutoff`` and yield 1, then land the rest and yield 2."""
        self.land(self.modified_before(cutoff))
        yield 1
        self.land(self.waiting)
        yield 2

    def in_batches_of(self, batch_size: int) -> Iterator[LandingFolder]:
        """Land all pending files so a stream reads ``batch_size`` of them per batch, oldest first.

        Spark's limit counts part files, so consecutive batches with the same part count land
        together and the folder is yielded with that limit. Drain it before advancing the iterator.
        If every file has a single part, the folder is yielded only once.
        """
        batches = list(batched(filter(is_visible, self.waiting), batch_size))
        limits = [sum(map(self._stamp, batch)) for batch in batches]
        # The last batch may be partial.
        limits[-1:] = [max(limits[-2:], default=batch_size)]
        for limit, group in groupby(
            zip(limits, batches or [()]), key=lambda pair: pair[0]
        ):
            self.land(name for _, batch in group for name in batch)
            yield self.folder(files_per_batch=limit)

    def land(self, names: Iterable[str]) -> None:
        """Move staged files into the landing folder, skipping hidden files, which no job reads."""
        names = list(names)
        for name in filter(is_visible, names):
            folder_name = f"{quote(name, safe='')}{_FOLDER_MARKER}{self._modified_us.get(name, '')}"
            self._pieces_of(name).move_to(self._landed / folder_name)
        landed = set(names)
        self.waiting = [name for name in self.waiting if name not in landed]

    def _pieces_of(self, name: str) -> Location:
        """Return a staged file's folder, creating one empty part file if the file has no lines."""
        if name not in self._written:
            self._written[name] = self._landed.draft()
            (self._written[name] / "part-0").create()
        return self._written[name]

    def _stamp(self, name: str) -> int:
        """Give a file's parts a modification time later than any set so far; return their count."""
        self._clock_ms = max(self._clock_ms + 1, self._modified_us.get(name, 0) // 1000)
        part_files = self._pieces_of(name).glob("part-*")
        for part_file in part_files:
            part_file.set_modified(self._clock_ms)
        return len(part_files)


def _write_files(lines: DataFrame, path: str) -> None:
    """Write each recorded file's lines to its own folder, as one or more part files."""
    rebalanced_df = lines.hint("rebalance", "file_name")
    sorted_df = rebalanced_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line_text"
    )
    # Coalescing small files into one task does not help, since each must be created anyway.
    with overridden(
        lines.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(
            path
        )
