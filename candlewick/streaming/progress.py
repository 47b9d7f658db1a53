"""The progress of a stream over its whole run. A query object itself keeps the latest batches only."""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener


class ProgressLog(StreamingQueryListener):
    """Records what streams report after each micro-batch, as long as its ``with`` block runs."""

    def __init__(self, spark: SparkSession) -> None:
        self._streams = spark.streams
        self._reports = defaultdict(list)
        self._ended = defaultdict(threading.Event)

    def __enter__(self) -> ProgressLog:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._reports[str(event.progress.runId)].append(event.progress)

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, timeout: float = 60) -> list:
        """The reports of a query that has ended. They arrive a little after it, its end last."""
        if not self._ended[str(query.runId)].wait(timeout):
            raise TimeoutError("the reports of the stream are not complete")
        return self._reports[str(query.runId)]
