"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def exact_path(uri: str) -> str:
    """Decode a URI listed by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_first_lines(
    spark: SparkSession, uris: Sequence[str], max_workers: int = 16
) -> dict[str, str]:
    """Return the text before each file's first line feed, keyed by URI.

    Files are decompressed and decoded as in Spark's readers. As with a listing, the cost is
    independent of file size. Empty files are skipped.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop = spark._jvm.org.apache.hadoop
    path_cls = hadoop.fs.Path
    text_cls = hadoop.io.Text
    line_reader_cls = hadoop.util.LineReader
    open_decompressed = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(uri: str) -> str | None:
        path, line = path_cls(unquote(uri)), text_cls()
        if not path.getFileSystem(hadoop_conf).getFileStatus(path).getLen():
            return None
        stream = open_decompressed(hadoop_conf, path)
        try:
            line_reader_cls(stream, b"\n").readLine(line)
        finally:
            stream.close()
        return line.toString().removeprefix("\N{BYTE ORDER MARK}")

    with ThreadPoolExecutor(max_workers) as pool:
        first_lines = zip(uris, pool.map(read_first_line, uris))
        return {uri: line for uri, line in first_lines if line is not None}


class Location:
    """A file or directory handle for listing, renaming and accessing small metadata files.

    Use Spark to read and write table data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_java = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._java().getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.path.rpartition("/")[0] or ".")

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._files.makeQualified(self._java()).depth()

    def exists(self) -> bool:
        return self._files.exists(self._java())

    def is_file(self) -> bool:
        return self._files.isFile(self._java())

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._java()).getLen()

    def file_count(self) -> int:
        """Count the entries in this directory, non-recursively."""
        return len(self._files.listStatus(self._java()))

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match the pattern, sorted by path."""
        statuses = self._files.globStatus((self / pattern)._java()) or []
        paths = [statuses[i].getPath().toString() for i in range(len(statuses))]
        return [self._at(path) for path in sorted(paths)]

    def make_folder(self) -> Location:
        self._files.mkdirs(self._java())
        return self

    def read_text(self) -> str:
        stream = self._files.open(self._java())
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a new file. Fail without overwriting if it already exists."""
        stream = self._files.create(self._java(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_once(self, text: str) -> None:
        """Write the file atomically unless it already exists."""
        if not self.exists():
            staging_file = self.draft()
            staging_file.create(text)
            staging_file.move_to(self)

    def draft(self) -> Location:
        """Return a unique hidden sibling path for staging a write to this location."""
        return self.parent / f"_draft-{uuid4().hex}"

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._java(), target._java()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified(self, epoch_ms: int) -> None:
        self._files.setTimes(self._java(), epoch_ms, -1)

    def remove(self) -> None:
        """Delete recursively. Use only on paths the caller created in this run."""
        self._files.delete(self._java(), True)

    def remove_at_exit(self) -> None:
        """Delete on application exit. Use only on paths the caller created in this run."""
        self._files.deleteOnExit(self._java())

    def _at(self, path: str) -> Location:
        location = copy.copy(self)
        location.path = path
        return location

    def _java(self):
        return self._to_java(self.path)
