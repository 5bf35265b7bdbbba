"""Storage-node log lines: event times, lateness, windows, per-node rankings, block lifecycles.

The line transforms below are plain DataFrame functions that work the same on a batch table
and on a streaming DataFrame; the ``logs_*`` jobs read the ``log_lines`` table as a stream,
run it to the end through an idempotent Parquet sink under the session's checkpoint folder,
and return the stream's final result. Fields are extracted with JVM regular expressions, so
the per-line work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logfields import log_field
from tessera.functions.times import log_event_time
from tessera.operators.ordering import max_before
from tessera.sources.feeds import BATCH_BYTES, append_lines, append_rows, read_lines, read_table_stream
from tessera.sources.tables import read_table
from tessera.streaming.aggregations import running_total, sliding_count, with_lateness
from tessera.streaming.jobs import ResumableStream
from tessera.streaming.runner import final_table, run_to_end, run_until_rows, start_stream
from tessera.workspace import fresh_folder

LATENESS = "5 seconds"
DATANODE_WINDOW = ("60 seconds", "30 seconds")
HOST_WINDOW = "300 seconds"
REFRESH = "15 seconds"
#: Micro-batches that a stored table is replayed in, where the order of arrival matters: so many at least, and one for each ``WAVE_BYTES``.
WAVES = 4
WAVE_BYTES = 32 << 30


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "log_lines")


# ---------------------------------------------------------------- line transforms (batch or stream)


def timestamped(lines: DataFrame) -> DataFrame:
    """Every line with its UTC event time (NULL when the leading date and time do not read)."""
    return lines.select("line_no", "value", log_event_time("value").alias("timestamp"))


def watermarked(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Timestamped lines with an event-time watermark; without a stateful step nothing is dropped."""
    return timestamped(lines).withWatermark("timestamp", lateness)


def datanode_windows(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """DataNode lines per sliding event-time window, dropping lines behind the watermark.

    The component filter is applied before the watermark, so only matching lines advance it.
    """
    size, slide = DATANODE_WINDOW
    t = with_lateness(
        lines.where(log_field("value", "component").contains("DataNode")).select(
            log_event_time("value").alias("timestamp")
        ),
        "timestamp",
        lateness,
    )
    return sliding_count(t, "timestamp", size, slide, name="datanode_count")


def bytes_by_host(lines: DataFrame) -> DataFrame:
    """Sum of reported block sizes per node address ('' when none); NULL when a node has no sizes."""
    h = lines.select(log_field("value", "hostname").alias("hostname"), log_field("value", "block_size").alias("size"))
    return running_total(h, "hostname", F.sum("size"), "total_bytes")


def info_block_lines(lines: DataFrame) -> DataFrame:
    """INFO lines that name a block, with their node address."""
    return lines.where(
        (log_field("value", "log_level") == "INFO") & (log_field("value", "block_id") != "")
    ).select(log_field("value", "hostname").alias("hostname"))


def info_by_host(lines: DataFrame) -> DataFrame:
    return running_total(info_block_lines(lines), "hostname", F.count(F.lit(1)), "entry_count")


def ranked_hosts(counts: DataFrame, metric: str) -> DataFrame:
    return counts.orderBy(F.col(metric).desc_nulls_last(), F.col("hostname"))


def level_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(log_field("value", "log_level").alias("level")).agg(F.count(F.lit(1)).alias("line_count"))


def component_windows(lines: DataFrame) -> DataFrame:
    """Lines per component and 60 s window sliding by 30 s; no lateness limit."""
    size, slide = DATANODE_WINDOW
    t = lines.select(log_field("value", "component").alias("component"), log_event_time("value").alias("timestamp"))
    return sliding_count(t, "timestamp", size, slide, "component", name="line_count")


def bytes_by_host_windows(lines: DataFrame) -> DataFrame:
    """Lines and reported bytes per node address per five-minute window; no lateness limit."""
    t = lines.select(
        log_field("value", "hostname").alias("hostname"),
        log_field("value", "block_size").alias("size"),
        log_event_time("value").alias("timestamp"),
    ).where(F.col("timestamp").isNotNull())
    return t.groupBy("hostname", F.window("timestamp", HOST_WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("size").alias("total_bytes")
    ).select("hostname", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "total_bytes")


def error_bursts(lines: DataFrame) -> DataFrame:
    """Per node address and five-minute event-time window: lines, WARN or ERROR lines, and their share.

    Lines with no readable time count nowhere; lines naming no node address group under ''.
    """
    t = lines.select(
        log_field("value", "hostname").alias("hostname"),
        log_field("value", "log_level").isin("WARN", "ERROR").alias("problem"),
        log_event_time("value").alias("timestamp"),
    ).where(F.col("timestamp").isNotNull())
    return (
        t.groupBy("hostname", F.window("timestamp", HOST_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("problem"), 1)).alias("problem_lines"))
        .select(
            "hostname",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "problem_lines",
            (F.col("problem_lines") / F.col("lines")).alias("problem_share"),
        )
    )


def distinct_blocks_by_host(lines: DataFrame) -> DataFrame:
    """Estimated distinct block ids per node address (HyperLogLog++, 2% relative error)."""
    t = lines.select(
        log_field("value", "hostname").alias("hostname"), log_field("value", "block_id").alias("block_id")
    ).where(F.col("block_id") != "")
    return t.groupBy("hostname").agg(F.approx_count_distinct("block_id", 0.02).cast("long").alias("blocks"))


def block_lifecycle(lines: DataFrame) -> DataFrame:
    """Per block id: lines, first and last event time, distinct non-empty node addresses.

    Distinct hosts are counted after a (block, host) pre-aggregation, so a block named by a
    huge number of lines is combined map-side.
    """
    t = lines.select(
        log_field("value", "block_id").alias("block_id"),
        log_field("value", "hostname").alias("hostname"),
        log_event_time("value").alias("timestamp"),
    ).where(F.col("block_id") != "")
    per_host = t.groupBy("block_id", "hostname").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_host.groupBy("block_id").agg(
        F.sum("n").alias("lines"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.count(F.when(F.col("hostname") != "", F.lit(1))).alias("hosts"),
    )


def block_failures(lines: DataFrame) -> DataFrame:
    """Per block id named by WARN or ERROR lines: those lines, distinct node addresses, first time.

    Counts are pre-aggregated per (block, node) so a block with many failure lines is
    combined map-side.
    """
    t = lines.where(log_field("value", "log_level").isin("WARN", "ERROR")).select(
        log_field("value", "block_id").alias("block_id"),
        log_field("value", "hostname").alias("hostname"),
        log_event_time("value").alias("timestamp"),
    ).where(F.col("block_id") != "")
    per_host = t.groupBy("block_id", "hostname").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    return per_host.groupBy("block_id").agg(
        F.sum("n").alias("failure_lines"),
        F.count(F.when(F.col("hostname") != "", F.lit(1))).alias("hosts"),
        F.min("first").alias("first_failure"),
    )


def late_lines(lines: DataFrame, allowance_seconds: int = 5) -> DataFrame:
    """Lines more than ``allowance_seconds`` behind the latest event time seen before them.

    Arrival order is ``received_at`` then ``line_no``. The running maximum is computed over
    balanced range slices of that order (see :func:`tessera.operators.ordering.max_before`).
    """
    t = lines.select("line_no", "received_at", log_event_time("value").alias("timestamp"))
    m = max_before(t, "timestamp", ["received_at", "line_no"], "_seen")
    lag = F.unix_seconds(F.col("_seen")) - F.unix_seconds(F.col("timestamp"))
    return m.where(F.col("timestamp").isNotNull() & (lag > allowance_seconds)).select(
        "line_no", "timestamp", lag.alias("lateness_seconds")
    )


# ---------------------------------------------------------------- running a stream to its end


def run_stream(
    spark: SparkSession,
    df: DataFrame,
    kind: str,
    mode: str,
    keys: list[str] | None = None,
    every: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Run a streaming DataFrame to the end of its input and return its final result.

    ``rows``, when the input size is known, lets a processing-time query stop right after
    the batch that reads the last row.
    """
    sink = fresh_folder(spark, f"streams/{kind}")
    query = start_stream(df, f"{sink}/out", f"{sink}/checkpoint", mode, every=every)
    if rows is None:
        run_to_end(query)
    else:
        run_until_rows(query, rows)
    return final_table(spark, f"{sink}/out", mode, df.schema, keys)


# ---------------------------------------------------------------- named jobs


def logs_timestamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its event time, emitted once in append mode."""
    return run_stream(spark, timestamped(stream_lines(spark, data_dir)), "timestamped", "append")


def logs_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamped lines carrying a 5 s watermark; all rows kept."""
    return run_stream(spark, watermarked(stream_lines(spark, data_dir)), "watermarked", "append")


def logs_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose leading date and time do not read, streamed into a quarantine folder."""
    bad = timestamped(stream_lines(spark, data_dir)).where(F.col("timestamp").isNull()).select("line_no", "value")
    return run_stream(spark, bad, "quarantine/log_lines", "append")


def logs_bytes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running block bytes per node, whole table each trigger (complete mode), largest first."""
    df = ranked_hosts(bytes_by_host(stream_lines(spark, data_dir)), "total_bytes")
    return ranked_hosts(run_stream(spark, df, "bytes_by_host", "complete"), "total_bytes")


def logs_info_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running INFO block-line count per node, whole table every 15 s, largest first."""
    df = ranked_hosts(info_by_host(stream_lines(spark, data_dir)), "entry_count")
    rows = load_lines(spark, data_dir).count()
    return ranked_hosts(run_stream(spark, df, "info_by_host", "complete", every=REFRESH, rows=rows), "entry_count")


def logs_info_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nodes with the most INFO block lines, as the live ranked view shows them."""
    df = ranked_hosts(info_by_host(stream_lines(spark, data_dir)), "entry_count").limit(20)
    return ranked_hosts(run_stream(spark, df, "info_top_hosts", "complete"), "entry_count")


def logs_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level over the stream."""
    return run_stream(spark, level_counts(stream_lines(spark, data_dir)), "level_counts", "update", keys=["level"])


def logs_component_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per component and sliding window, late lines included."""
    df = component_windows(stream_lines(spark, data_dir))
    return run_stream(spark, df, "component_windows", "update", keys=["component", "window_start", "window_end"])


def logs_bytes_by_host_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and block bytes per node per five-minute window, late lines included."""
    df = bytes_by_host_windows(stream_lines(spark, data_dir))
    return run_stream(spark, df, "bytes_by_host_windows", "update", keys=["hostname", "window_start", "window_end"])


def logs_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARN and ERROR lines per node per five-minute window, with their share of the node's lines."""
    df = error_bursts(stream_lines(spark, data_dir))
    return run_stream(spark, df, "error_bursts", "update", keys=["hostname", "window_start", "window_end"])


def logs_distinct_blocks_by_host_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct block ids per node over the stream."""
    df = distinct_blocks_by_host(stream_lines(spark, data_dir))
    return run_stream(spark, df, "distinct_blocks", "update", keys=["hostname"])


def logs_block_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block id: lines, first and last seen, node addresses touched."""
    return block_lifecycle(load_lines(spark, data_dir))


def logs_block_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks named by WARN or ERROR lines, with those lines, node addresses and first failure time."""
    return block_failures(load_lines(spark, data_dir))


def logs_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines arriving more than 5 s behind the latest event time already seen."""
    return late_lines(load_lines(spark, data_dir))


# ---------------------------------------------------------------- replay in arrival order


def info_monitor(spark: SparkSession, feed: str, folder: str, every: str | None = REFRESH, files_per_batch: int | None = None) -> ResumableStream:
    """The live INFO-per-node ranking over the text files of log lines that arrive in ``feed``.

    Complete mode re-emits the whole ranked table on every trigger; state and progress live in
    ``folder``'s checkpoint, so the job can be stopped and started again without losing or
    recounting lines. State grows with the number of distinct node addresses.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}

    def build() -> DataFrame:
        return ranked_hosts(info_by_host(read_lines(spark, "text", path=feed, lineSep="\n", **limit)), "entry_count")

    return ResumableStream(spark, build, folder, "complete", every=every)


def arrival_waves(lines: DataFrame, waves: int = WAVES) -> list[DataFrame]:
    """``lines`` cut into at most ``waves`` consecutive stretches of ``received_at``, about equal in rows.

    Lines received at the same moment stay together; those without a time come first.
    """
    at = F.col("received_at")
    shares = [i / waves for i in range(1, waves)]
    found = lines.agg(F.percentile_approx(F.unix_micros(at), shares, 10_000)).first()[0]
    cuts = [F.timestamp_micros(F.lit(c)) for c in sorted(set(found or []))]
    if not cuts:
        return [lines]
    between = [lines.where((at >= low) & (at < high)) for low, high in zip(cuts, cuts[1:])]
    return [lines.where((at < cuts[0]) | at.isNull()), *between, lines.where(at >= cuts[-1])]


def deliver(lines: DataFrame, job: ResumableStream, add: Callable[[DataFrame], int]) -> None:
    """Let a stored table of lines arrive wave by wave through ``add``, each read by ``job`` before the next.

    The job stops once it has read a wave and resumes from its checkpoint for the next one. So
    each wave is a micro-batch of its own, and what it holds decides which later lines are late.
    """
    size = lines.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] or 0
    for wave in arrival_waves(lines, max(WAVES, size // WAVE_BYTES)):
        if rows := add(wave):
            job.run_until_rows(rows)


def logs_datanode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """DataNode lines per 60 s window sliding by 30 s, without lines over 5 s late, in arrival order."""
    folder = fresh_folder(spark, "streams/datanode_windows")
    job = ResumableStream(
        spark,
        lambda: datanode_windows(stream_lines(spark, f"{folder}/feed")),
        f"{folder}/job",
        "update",
        keys=["window_start", "window_end"],
    )
    deliver(load_lines(spark, data_dir), job, lambda wave: append_rows(wave, f"{folder}/feed", "log_lines"))
    return job.result()


def _monitored(spark: SparkSession, data_dir: str, kind: str, every: str | None) -> DataFrame:
    folder = fresh_folder(spark, f"streams/{kind}")
    job = info_monitor(spark, f"{folder}/feed", f"{folder}/job", every=every)
    deliver(load_lines(spark, data_dir), job, lambda wave: append_lines(wave, f"{folder}/feed"))
    return ranked_hosts(job.result(), "entry_count")


def logs_info_by_host_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """INFO-per-node counts when the stream is stopped after some batches and resumed from its checkpoint."""
    return _monitored(spark, data_dir, "info_by_host_resumed", None)


def logs_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring job: a 15 s complete-mode ranking of INFO block lines per node, stopped and resumed."""
    return _monitored(spark, data_dir, "stream_monitor", REFRESH)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Over a view ``log_lines``; the same patterns in RE2. Two-digit years are read as 20xx.

LOG_FIELDS_SQL = r"""
SELECT line_no, received_at, value,
  CASE WHEN regexp_matches(value, '^\d{6}\s\d{6}')
        AND substr(regexp_extract(value, '^\d{6}\s(\d{6})', 1), 5, 2) < '60'
       THEN CAST(try_strptime('20' || regexp_extract(value, '^(\d{6})', 1) || regexp_extract(value, '^\d{6}\s(\d{6})', 1),
                              '%Y%m%d%H%M%S') AS TIMESTAMP) END AS ts,
  regexp_extract(value, '\d+\s+\d+\s+\d+\s+(\w+)', 1) AS level,
  regexp_extract(value, '\s([\w\.$]+):', 1) AS component,
  regexp_extract(value, '(blk_-?\d+)', 1) AS block_id,
  regexp_extract(value, '/([\d\.]+):\d+', 1) AS hostname,
  TRY_CAST(regexp_extract(value, 'size\s+(\d+)', 1) AS BIGINT) AS block_size
FROM log_lines
"""

LOGS_TIMESTAMPED_SQL = f"SELECT line_no, value, ts AS timestamp FROM ({LOG_FIELDS_SQL})"
LOGS_WATERMARKED_SQL = LOGS_TIMESTAMPED_SQL
LOGS_UNPARSED_LINES_SQL = f"SELECT line_no, value FROM ({LOG_FIELDS_SQL}) WHERE ts IS NULL"

SLIDING_WINDOWS_SQL = f"""
SELECT f.*, to_timestamp(epoch(ts) - epoch(ts) % 30 - k * 30) AT TIME ZONE 'UTC' AS window_start
FROM ({LOG_FIELDS_SQL}) f, (SELECT unnest([0, 1]) AS k) w WHERE ts IS NOT NULL
"""

# ``hi`` counts all DataNode lines of a window, ``lo`` only those that no watermark can drop: when they
# arrive, the latest event time before them is less than 5 s past the window's end.
DATANODE_WINDOW_BOUNDS_SQL = f"""
WITH seen AS (
  SELECT ts, max(ts) OVER (ORDER BY received_at, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ({LOG_FIELDS_SQL}) WHERE ts IS NOT NULL AND contains(component, 'DataNode')
), placed AS (
  SELECT latest, epoch(ts) - epoch(ts) % 30 - k * 30 AS start FROM seen, (SELECT unnest([0, 1]) AS k)
)
SELECT to_timestamp(start) AT TIME ZONE 'UTC' AS window_start, count(*) AS hi,
  count(*) FILTER (WHERE latest IS NULL OR start + 60 > epoch(latest) - 5) AS lo
FROM placed GROUP BY start
"""

LOGS_COMPONENT_WINDOWS_SQL = f"""
SELECT component, window_start, window_start + INTERVAL 60 SECOND AS window_end, CAST(count(*) AS BIGINT) AS line_count
FROM ({SLIDING_WINDOWS_SQL}) GROUP BY component, window_start
"""

LOGS_BYTES_BY_HOST_WINDOWS_SQL = f"""
WITH t AS (
  SELECT hostname, block_size, to_timestamp(epoch(ts) - epoch(ts) % 300) AT TIME ZONE 'UTC' AS window_start
  FROM ({LOG_FIELDS_SQL}) WHERE ts IS NOT NULL
)
SELECT hostname, window_start, window_start + INTERVAL 300 SECOND AS window_end,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(block_size) AS BIGINT) AS total_bytes
FROM t GROUP BY hostname, window_start
"""

LOGS_BYTES_BY_HOST_SQL = f"""
SELECT hostname, CAST(sum(block_size) AS BIGINT) AS total_bytes FROM ({LOG_FIELDS_SQL})
GROUP BY hostname ORDER BY total_bytes DESC NULLS LAST, hostname
"""

LOGS_INFO_BY_HOST_SQL = f"""
SELECT hostname, CAST(count(*) AS BIGINT) AS entry_count FROM ({LOG_FIELDS_SQL})
WHERE level = 'INFO' AND block_id <> '' GROUP BY hostname ORDER BY entry_count DESC, hostname
"""

LOGS_INFO_BY_HOST_RESUMED_SQL = LOGS_INFO_BY_HOST_SQL
LOGS_STREAM_MONITOR_SQL = LOGS_INFO_BY_HOST_SQL
LOGS_INFO_TOP_HOSTS_SQL = LOGS_INFO_BY_HOST_SQL + " LIMIT 20"

LOGS_LEVEL_COUNTS_SQL = f"""
SELECT level, CAST(count(*) AS BIGINT) AS line_count FROM ({LOG_FIELDS_SQL}) GROUP BY level
"""

LOGS_BLOCK_LIFECYCLE_SQL = f"""
SELECT block_id, CAST(count(*) AS BIGINT) AS lines, min(ts) AS first_seen, max(ts) AS last_seen,
  CAST(count(DISTINCT CASE WHEN hostname <> '' THEN hostname END) AS BIGINT) AS hosts
FROM ({LOG_FIELDS_SQL}) WHERE block_id <> '' GROUP BY block_id
"""

LOGS_LATE_LINES_SQL = f"""
WITH m AS (
  SELECT line_no, ts, max(ts) OVER (ORDER BY received_at, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({LOG_FIELDS_SQL})
)
SELECT line_no, ts AS timestamp, CAST(epoch(seen) - epoch(ts) AS BIGINT) AS lateness_seconds
FROM m WHERE ts IS NOT NULL AND epoch(seen) - epoch(ts) > 5
"""

LOGS_ERROR_BURSTS_SQL = f"""
WITH t AS (
  SELECT hostname, level IN ('WARN', 'ERROR') AS problem,
    to_timestamp(epoch(ts) - epoch(ts) % 300) AT TIME ZONE 'UTC' AS window_start
  FROM ({LOG_FIELDS_SQL}) WHERE ts IS NOT NULL
)
SELECT hostname, window_start, window_start + INTERVAL 300 SECOND AS window_end, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE problem) AS BIGINT) AS problem_lines,
  count(*) FILTER (WHERE problem) / count(*) AS problem_share
FROM t GROUP BY hostname, window_start
"""

LOGS_BLOCK_FAILURES_SQL = f"""
SELECT block_id, CAST(count(*) AS BIGINT) AS failure_lines,
  CAST(count(DISTINCT CASE WHEN hostname <> '' THEN hostname END) AS BIGINT) AS hosts, min(ts) AS first_failure
FROM ({LOG_FIELDS_SQL}) WHERE level IN ('WARN', 'ERROR') AND block_id <> '' GROUP BY block_id
"""
