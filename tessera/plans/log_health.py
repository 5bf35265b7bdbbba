"""Faults that show only over many log lines: nodes that fall silent, blocks with an unusual history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.logfields import log_field
from tessera.functions.times import log_event_time
from tessera.plans.logs import LOG_FIELDS_SQL, load_lines, run_stream, stream_lines

#: A node is silent when its successive lines are more than this many seconds apart.
SILENCE = 600


def node_activity(lines: DataFrame, silence: int = SILENCE) -> DataFrame:
    """First and last event time of each node address in each stretch of ``silence`` seconds.

    Times within a stretch are less than ``silence`` apart, so silences lie between stretches. The
    counts of a busy node are spread over its stretches and combined before the shuffle. Lines that
    name no node count under ''; those without an event time nowhere.
    """
    timed = lines.select(log_field("value", "hostname").alias("hostname"), log_event_time("value").alias("timestamp")).where(
        "timestamp IS NOT NULL"
    )
    stretch = F.floor(F.unix_seconds("timestamp") / silence)
    return timed.groupBy("hostname", stretch.alias("stretch")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def silences(activity: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Gaps of more than ``silence`` seconds between a node's lines, and from its last line to the latest of all."""
    latest = activity.agg(F.max("last"))
    after = F.lead("first").over(Window.partitionBy("hostname").orderBy("stretch"))
    gaps = activity.withColumn("silent_until", after).where("hostname <> ''").withColumn("_latest", latest.scalar())
    until = F.coalesce("silent_until", "_latest")
    return gaps.select(
        "hostname", F.col("last").alias("silent_from"), "silent_until", (F.unix_seconds(until) - F.unix_seconds("last")).alias("seconds")
    ).where(F.col("seconds") > silence)


def logs_node_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than ten minutes in which a node that had been logging is not heard of."""
    activity = run_stream(spark, node_activity(stream_lines(spark, data_dir)), "node_activity", "update", keys=["hostname", "stretch"])
    return silences(activity)


LOGS_NODE_SILENCES_SQL = f"""
WITH t AS (SELECT * FROM ({LOG_FIELDS_SQL}) WHERE ts IS NOT NULL),
g AS (
  SELECT hostname, ts AS silent_from, lead(ts) OVER (PARTITION BY hostname ORDER BY ts) AS silent_until,
    (SELECT max(ts) FROM t) AS latest
  FROM t WHERE hostname <> ''
)
SELECT hostname, silent_from, silent_until, CAST(epoch(coalesce(silent_until, latest)) - epoch(silent_from) AS BIGINT) AS seconds
FROM g WHERE epoch(coalesce(silent_until, latest)) - epoch(silent_from) > 600
"""


# ---------------------------------------------------------------- blocks with an unusual history


def line_kind(value: Column) -> Column:
    """A line without its particulars: words that hold a digit become ``*``, white space single blanks."""
    masked = F.regexp_replace(value, r"[^ \t\n\r0-9]*+[0-9][^ \t\n\r]*+", "*")
    return F.btrim(F.regexp_replace(masked, r"[ \t\n\r]+", " "), F.lit(" "))


def unusual_blocks(lines: DataFrame) -> DataFrame:
    """Per block id: the kinds of lines that name it, and how many blocks have exactly the same set of kinds.

    A set is compared by its size and two sums of 64-bit hashes, which no order of lines changes, so
    the lines of a block are never gathered in one place.
    """
    named = lines.select(log_field("value", "block_id").alias("block_id"), line_kind(F.col("value")).alias("kind")).where("block_id <> ''")
    hashes = {"one": F.xxhash64("kind"), "two": F.xxhash64(F.lit(1), "kind")}
    sums = [F.sum(h.cast("decimal(28,0)")).alias(name) for name, h in hashes.items()]
    blocks = named.distinct().groupBy("block_id").agg(F.count("*").alias("kinds"), *sums)
    mark = ["kinds", *hashes]
    same = blocks.groupBy(mark).agg(F.count("*").alias("same_blocks"))
    total = blocks.agg(F.count("*")).scalar()
    return blocks.join(same, mark).select("block_id", "kinds", "same_blocks", (F.col("same_blocks") / total).alias("share"))


def logs_unusual_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many blocks share each block's mix of message kinds; the fewer, the more unusual the block."""
    return unusual_blocks(load_lines(spark, data_dir))


LOGS_UNUSUAL_BLOCKS_SQL = f"""
WITH k AS (
  SELECT DISTINCT block_id, trim(regexp_replace(regexp_replace(value, '[^ \\t\\n\\r]*[0-9][^ \\t\\n\\r]*', '*', 'g'), '[ \\t\\n\\r]+', ' ', 'g'), ' ') AS kind
  FROM ({LOG_FIELDS_SQL}) WHERE block_id <> ''
), b AS (SELECT block_id, list(kind ORDER BY kind) AS kinds FROM k GROUP BY block_id)
SELECT block_id, CAST(len(kinds) AS BIGINT) AS kinds, count(*) OVER (PARTITION BY kinds) AS same_blocks,
  count(*) OVER (PARTITION BY kinds) / count(*) OVER () AS share
FROM b
"""
