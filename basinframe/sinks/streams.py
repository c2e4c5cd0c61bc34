"""Checkpointed streaming sinks that resume after a restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basinframe.runtime import (
    PARTITIONS_SETTING,
    empty_table,
    get_parallelism,
    session_settings,
)
from basinframe.sinks.artifacts import Artifacts

_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, int], None]


class StreamOutputs(Artifacts):
    """An output directory for streaming queries, each with its checkpoint next to its table.

    Start queries inside a ``with`` block. Exiting the block waits until they have processed all
    available data or, with a trigger interval such as ``every="10 minutes"``, until they are
    stopped. Queries restarted on the same directory resume from their checkpoints.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, every: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamOutputs:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        running = [] if exc_type else self._queries
        try:
            # Poll round-robin so that a failure in any query stops the others.
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Append a stream to a Parquet table with exactly-once semantics."""
        self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", self.path(name)),
        )

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> None:
        """Call ``handler`` with each micro-batch of new or updated rows and its batch ID.

        Delivery is at-least-once: a restart may replay the last batch with the same rows and ID.
        """
        # Stateful queries are planned without AQE. A union that starts from an empty DataFrame in
        # the job's own session gives the handler regular batch plans.
        empty_df = empty_table(self.spark, stream_df.schema)
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: handler(empty_df.unionByName(batch_df), batch_id)
        )
        self._start(name, writer)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.path(f"{name}_checkpoint"))
        state_store_settings = {PARTITIONS_SETTING: str(get_parallelism(self.spark))}
        with session_settings(self.spark, state_store_settings):
            self._queries.append(writer.trigger(**self._trigger).start())
