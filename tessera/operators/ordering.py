"""Order-dependent operators that stay distributed.

A running value over one global order (for example "the latest event time seen so far") is
computed in two levels: the table is range-partitioned on the order into balanced slices, each
slice's maximum is combined across slices (a table as small as the number of slices), and
within each slice a windowed running maximum finishes the job. No task ever holds the whole
stream, whatever the order keys' skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage


def max_before(
    df: DataFrame, value: str, order: Sequence[str], name: str, slices: int | None = None
) -> DataFrame:
    """Add ``name``: the largest non-NULL ``value`` among rows strictly earlier in ``order``.

    ``order`` must be a total order (the last key unique). The first row gets NULL.
    ``slices`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()))
    per_slice = staged.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    # Slices are few (one per partition), so one ordered window over them is bounded.
    before_slice = per_slice.withColumn(
        "_prior_max",
        F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_slice", "_prior_max")
    w = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_inner_max", F.max(value).over(w))
    out = within.join(F.broadcast(before_slice), "_slice", "left")
    best = F.greatest(F.col("_inner_max"), F.col("_prior_max"))
    return out.withColumn(name, best).drop("_slice", "_inner_max", "_prior_max")


def numbered(df: DataFrame, order: str, name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: the row's place by ``order``, from 0 without gaps; equal values are placed in any order."""
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(df.repartitionByRange(n, order).withColumn("_slice", F.spark_partition_id()))
    before = F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = staged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size")).select("_slice", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(order)) - 1
    return staged.withColumn("_place", place).join(F.broadcast(starts), "_slice").withColumn(name, F.col("_start") + F.col("_place")).drop("_slice", "_place", "_start")


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, values: Sequence[str]) -> DataFrame:
    """Add the struct ``name``: ``values`` of the row that follows within the same ``keys`` by ``order``.

    The last row of each key gets NULL. Keys must not be NULL; with ``order`` they must tell all rows
    apart. Rows are dealt to tasks by ranges of keys and order together, so the rows of one frequent key are spread too.
    """
    place = [*keys, *order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(df.repartitionByRange(parts, *place).withColumn("_slice", F.spark_partition_id()))
    row = F.struct(F.struct(*place).alias("place"), F.struct(*keys).alias("keys"), F.struct(*values).alias("values"))
    # One row per slice, as few as there are partitions; the struct's first field decides the minimum.
    heads = staged.groupBy("_slice").agg(F.min(row).alias("_row"))
    after = heads.select("_slice", F.lead("_row").over(Window.orderBy("_slice")).alias("_after"))
    within = staged.withColumn("_next", F.lead(row).over(Window.partitionBy("_slice").orderBy(*place)))
    found = within.join(F.broadcast(after), "_slice").withColumn("_next", F.coalesce("_next", "_after"))
    follows = F.when(F.col("_next.keys") == F.struct(*keys), F.col("_next.values"))
    return found.withColumn(name, follows).drop("_slice", "_next", "_after")
