"""Run a streaming DataFrame into a Parquet sink that survives restarts and lost executors.

Each micro-batch is written to its own ``epoch=<id>`` folder, replacing any partial copy a
failed attempt of the same batch left behind, so a batch replayed after a restart from the
checkpoint is written exactly once. The final result of the stream is then read back:

* ``append``: every row of every batch;
* ``update``: for each key, the row from the latest batch that changed it;
* ``complete``: the whole table as of the latest batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException


def epoch_folder(sink: str, epoch_id: int) -> str:
    return f"{sink}/epoch={epoch_id}"


def start_stream(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    mode: str,
    every: str | None = None,
    name: str | None = None,
    store: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``df`` in output ``mode`` writing one Parquet folder per micro-batch.

    ``every`` is a processing-time trigger such as ``'15 seconds'``; without it the query
    processes what is available now, in as many batches as the source allows, and stops.
    ``store`` writes a micro-batch, given its number, in another way; a batch may be handed to it
    again after a restart.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_folder(sink, epoch_id))

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(store or write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def write_stream(
    df: DataFrame,
    mode: str,
    fmt: str = "console",
    every: str | None = None,
    checkpoint: str | None = None,
    name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start ``df`` on a built-in sink (console shows 20 rows per batch; memory needs ``name``)."""
    writer = df.writeStream.outputMode(mode).format(fmt).options(**options)
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a query run for ``seconds`` (or until it ends), then stop it."""
    query.awaitTermination(seconds)
    query.stop()


def run_until_rows(query: StreamingQuery, rows: int, poll_seconds: float = 0.1) -> None:
    """Stop a query once its committed batches have read ``rows`` input rows in this run.

    For feeds whose size is known (a staged replay), this stops right after the last batch
    instead of waiting for the next, empty, trigger. Progress is reported only after a
    batch's sink write and commit, so every counted row is in the sink.
    """
    read: dict[int, int] = {}  # by batch; the query itself only remembers the latest ones
    while query.isActive:
        read.update({p["batchId"]: p["numInputRows"] for p in query.recentProgress})
        if sum(read.values()) >= rows:
            break
        time.sleep(poll_seconds)
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def run_to_end(query: StreamingQuery) -> None:
    """Wait until everything available has been processed and committed, then stop cleanly.

    On a processing-time trigger this returns after the first trigger that finds no new
    data, so it can take up to one trigger interval longer than the last batch.
    """
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def final_table(
    spark: SparkSession, sink: str, mode: str, schema, keys: Sequence[str] | None = None
) -> DataFrame:
    """The stream's final result as a batch DataFrame with ``schema``'s columns."""
    cols = [f.name for f in schema.fields]
    try:
        batches = spark.read.schema(schema).parquet(sink + "/epoch=*")
    except AnalysisException:
        # No batch folder yet: the stream has produced nothing.
        return spark.createDataFrame([], schema)
    batches = batches.withColumn("_epoch", F.regexp_extract(F.input_file_name(), r"epoch=(\d+)", 1).cast("long"))
    if mode == "append":
        return batches.select(*cols)
    if mode == "complete":
        last = batches.agg(F.max("_epoch")).first()[0]
        return batches.where(F.col("_epoch") == last).select(*cols)
    if mode == "update":
        if not keys:
            raise ValueError("update mode needs the result's key columns")
        rest = [c for c in cols if c not in keys]
        latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("_epoch")).alias("_row"))
        return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)
    raise ValueError(f"unknown output mode {mode!r}")
