"""Long-running streaming jobs that can be stopped and resumed from their checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.runner import final_table, run_to_end, run_until_rows, start_stream


class ResumableStream:
    """A streaming query bound to one checkpoint and one sink folder.

    ``build`` returns the streaming DataFrame; it is called on every start, so a stopped job
    restarts on the same plan and picks up exactly where its checkpoint says it left off:
    batches that were planned but not committed are replayed, and the per-batch sink makes the
    replay idempotent, so no input is lost or counted twice. ``store``, where given, writes the
    batches instead and must be idempotent too.
    """

    def __init__(
        self,
        spark: SparkSession,
        build: Callable[[], DataFrame],
        folder: str,
        mode: str,
        every: str | None = None,
        keys: Sequence[str] | None = None,
        store: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.spark = spark
        self.build = build
        self.folder = folder
        self.mode = mode
        self.every = every
        self.keys = list(keys) if keys else None
        self.store = store
        self.query: StreamingQuery | None = None
        self._schema = None

    @property
    def sink(self) -> str:
        return f"{self.folder}/out"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def start(self) -> StreamingQuery:
        if self.query is not None and self.query.isActive:
            return self.query
        df = self.build()
        self._schema = df.schema
        self.query = start_stream(df, self.sink, self.checkpoint, self.mode, every=self.every, store=self.store)
        return self.query

    def stop(self) -> None:
        """Stop on request; a batch in flight is abandoned and replayed on the next start."""
        if self.query is not None:
            self.query.stop()

    def run_until_caught_up(self) -> None:
        """Process everything available now, then stop."""
        run_to_end(self.start())

    def run_until_rows(self, rows: int) -> None:
        """Run until this start's committed batches have read ``rows`` rows, then stop.

        Without a trigger interval the query ends by itself, after the watermark has moved on.
        """
        if self.every:
            run_until_rows(self.start(), rows)
        else:
            self.start().awaitTermination()

    def result(self) -> DataFrame:
        """The job's current result table, read from the sink."""
        schema = self._schema if self._schema is not None else self.build().schema
        return final_table(self.spark, self.sink, self.mode, schema, self.keys)
