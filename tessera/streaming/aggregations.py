"""Event-time and keyed running aggregations that work on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lateness(df: DataFrame, ts: str, lateness: str) -> DataFrame:
    """Declare an event-time watermark; it only drops rows ahead of a stateful step."""
    return df.withWatermark(ts, lateness)


def sliding_count(df: DataFrame, ts: str, size: str, slide: str | None = None, *keys: str, name: str = "count") -> DataFrame:
    """Rows per epoch-aligned ``[start, start + size)`` window (sliding by ``slide``) and keys.

    Rows with a NULL time count nowhere. The result has flat ``window_start`` and
    ``window_end`` columns.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, w.alias("_w"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), name)
    )


def running_total(df: DataFrame, key: str, agg: Column, name: str) -> DataFrame:
    """A keyed aggregate since the start of the stream (state never expires)."""
    return df.groupBy(key).agg(agg.alias(name))
