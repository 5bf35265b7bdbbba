"""Ingesting the log feed: every line parsed and stored once by event date, unreadable ones apart.

The archive is a folder that each micro-batch adds to:

* ``lines/epoch=<batch>/event_date=<date>``: parsed lines, one copy of each text;
* ``replaced/epoch=<batch>``: numbers of stored lines of which the batch brought an earlier copy;
* ``unreadable/epoch=<batch>``: lines without an event time.

Copies of a line name the same event time, so a batch is compared only with stored lines of its
own dates. A batch looks at earlier batches alone and replaces what a failed attempt of itself
left behind; a restart therefore repeats nothing, and batches may come in any order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logfields import log_field
from tessera.functions.times import log_event_time, utc_date
from tessera.plans.logs import LOG_FIELDS_SQL, deliver, load_lines, stream_lines
from tessera.sources.feeds import append_rows
from tessera.streaming.jobs import ResumableStream
from tessera.streaming.runner import epoch_folder
from tessera.workspace import fresh_folder

COLUMNS = ["line_no", "value", "timestamp", "event_date", "level", "component", "hostname", "block_id", "block_size"]
STORED = (
    "line_no long, received_at timestamp, value string, timestamp timestamp, level string, component string, "
    "hostname string, block_id string, block_size long, epoch long, event_date date"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their UTC event time and date and their fields ('' when absent)."""
    timed = lines.select("line_no", "received_at", "value", log_event_time("value").alias("timestamp"))
    return timed.withColumns(
        {
            "event_date": utc_date(F.unix_seconds("timestamp")),
            "level": log_field("value", "log_level"),
            **{name: log_field("value", name) for name in ("component", "hostname", "block_id", "block_size")},
        }
    )


def create_archive(spark: SparkSession, folder: str) -> None:
    """Make the archive's folders, so that it can be read before its first line arrives."""
    spark.createDataFrame([], STORED).write.mode("append").partitionBy("epoch", "event_date").parquet(f"{folder}/lines")
    spark.createDataFrame([], "line_no long, epoch long").write.mode("append").partitionBy("epoch").parquet(f"{folder}/replaced")


def archived_lines(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The archive's lines, as of the start of batch ``before`` if given; filters on ``event_date`` prune folders."""
    lines = spark.read.schema(STORED).parquet(f"{folder}/lines")
    replaced = spark.read.schema("line_no long, epoch long").parquet(f"{folder}/replaced")
    if before is not None:
        lines, replaced = (df.where(F.col("epoch") < before) for df in (lines, replaced))
    return lines.join(replaced.select("line_no"), "line_no", "left_anti")


def store_batch(folder: str, lines: DataFrame, epoch: int) -> None:
    """Add a batch of lines to the archive; of equal texts the one received first stays."""
    spark = lines.sparkSession
    lines.where(log_event_time("value").isNull()).write.mode("overwrite").parquet(epoch_folder(f"{folder}/unreadable", epoch))
    place = F.struct("received_at", "line_no")
    first = (
        lines.where(log_event_time("value").isNotNull())
        .groupBy("value")
        .agg(F.min(place).alias("_place"))
        .select("_place.line_no", "_place.received_at", "value")
    )
    parsed = parse_lines(first).persist()
    dates = [row["event_date"] for row in parsed.select("event_date").distinct().collect()]
    held = archived_lines(spark, folder, epoch).where(F.col("event_date").isin(dates)).select("value", place.alias("_held"))
    fresh = parsed.join(held, "value", "left").where(F.col("_held").isNull() | (place < F.col("_held"))).persist()
    fresh.where("_held IS NOT NULL").select("_held.line_no").write.mode("overwrite").parquet(epoch_folder(f"{folder}/replaced", epoch))
    fresh.drop("_held").write.mode("overwrite").partitionBy("event_date").parquet(epoch_folder(f"{folder}/lines", epoch))
    fresh.unpersist()
    parsed.unpersist()


def logs_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable line once, with its fields, from an archive filled by a stream in order of arrival."""
    folder = fresh_folder(spark, "archive/log_lines")
    create_archive(spark, folder)
    job = ResumableStream(spark, lambda: stream_lines(spark, f"{folder}/feed"), f"{folder}/job", "append", store=partial(store_batch, folder))
    deliver(load_lines(spark, data_dir), job, lambda wave: append_rows(wave, f"{folder}/feed", "log_lines"))
    return archived_lines(spark, folder).select(COLUMNS)


LOGS_ARCHIVE_SQL = f"""
SELECT line_no, value, ts AS timestamp, CAST(ts AS DATE) AS event_date, level, component, hostname, block_id, block_size
FROM ({LOG_FIELDS_SQL}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY received_at, line_no) = 1
"""
