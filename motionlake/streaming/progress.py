"""Input row count metrics for individual runs of a streaming job."""

import threading
from collections import Counter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

_INPUT_OBSERVATION = "intake"


def observe_row_count(stream_df: DataFrame) -> DataFrame:
    """Add an observed row count metric to each batch's progress report."""
    return stream_df.observe(_INPUT_OBSERVATION, count("*").alias("rows"))


class InputRowCounter(StreamingQueryListener):
    """Context manager that sums the session's ``observe_row_count`` metrics per query run."""

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self._rows: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)

    def rows_read(self, query: StreamingQuery, timeout_seconds: float = 60) -> int:
        """Return a stopped run's row count, after waiting for its asynchronous listener events."""
        with self._news:
            if not self._news.wait_for(
                lambda: query.runId in self._ended, timeout_seconds
            ):
                raise TimeoutError(f"{query.name} has not reported its end")
            return self._rows[query.runId]

    def onQueryStarted(self, event) -> None:
        """Do nothing, since each run's count defaults to zero."""

    def onQueryProgress(self, event) -> None:
        if metrics := event.progress.observedMetrics.get(_INPUT_OBSERVATION):
            with self._news:
                self._rows[str(event.progress.runId)] += metrics["rows"]

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()
