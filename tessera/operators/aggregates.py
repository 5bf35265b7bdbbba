"""Grouping, ranking and summarising operators built on Spark's partial + final aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact number of distinct values of ``col``; NULL counts as one value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def min_over(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], repeated: bool = False) -> DataFrame:
    """One row per key: the ``values`` of the row that sorts first by ``order``, ascending, NULLs last.

    Implemented as ``min`` over a struct, so it is a map-side-combinable aggregate: a key that
    holds a large share of all rows never lands whole in one task. Ties on the whole of
    ``order`` + ``values`` are identical rows, so the choice is deterministic. A minimum of
    structs with text sorts its input; ``repeated`` says that the same keys and values come up
    again and again, so they are first collapsed by hashing and only distinct ones are sorted.
    """
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    rest = [c for c in values if c not in order]
    for c in rest:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    rows = F.lit(1)
    if repeated:
        df, rows = count_by(df, *dict.fromkeys([*keys, *order, *rest]), name="_rows"), F.col("_rows")
    # The optimiser would drop the collapsing step if nothing used its counts.
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"), F.sum(rows).alias("_rows")).where("_rows > 0")
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in values])


def min_support(df: DataFrame, count_col: str, n: int) -> DataFrame:
    """Groups of an aggregate with at least ``n`` rows (a HAVING filter, inclusive)."""
    return df.where(F.col(count_col) >= n)


def order_by_labels(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Sort rows in a given category order; unknown labels and NULL come first."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))
    return df.orderBy(pos)


def share_of_total(df: DataFrame, count_col: str, name: str = "percentage", decimals: int | None = None) -> DataFrame:
    """Each group's count as a percentage of the sum of counts.

    Meant for aggregated tables (one row per group): the total is a window over the whole
    aggregate, which is as small as the number of groups.
    """
    pct = F.col(count_col) * F.lit(100.0) / F.sum(count_col).over(Window.partitionBy())
    if decimals is not None:
        pct = F.round(pct, decimals)
    return df.withColumn(name, pct)


def above_mean(df: DataFrame, col: str, mean_name: str) -> DataFrame:
    """Rows of an aggregated table whose ``col`` is strictly above its mean over all rows."""
    return df.withColumn(mean_name, F.avg(col).over(Window.partitionBy()).cast("double")).where(
        F.col(col) > F.col(mean_name)
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_name: str = "rank"
) -> DataFrame:
    """Up to ``k`` rows per group with a 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial window group limit before the shuffle,
    so each map task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def explode_tags(df: DataFrame, col: str, delimiter: str, allowed: Sequence[str], name: str) -> DataFrame:
    """One row per delimited tag that is in ``allowed`` (exact match); NULL lists give no rows."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return (
        df.withColumn(name, F.explode(F.split(F.col(col), pattern)))
        .where(F.col(name).isin(list(allowed)))
    )


def segment_by_activity(
    df: DataFrame, key: str, threshold: int, above: str, other: str, count_name: str, label_name: str
) -> DataFrame:
    """Rows per ``key`` with a label: ``above`` when the count is more than ``threshold``."""
    counts = count_by(df, key, name=count_name)
    label = F.when(F.col(count_name) > threshold, F.lit(above)).otherwise(F.lit(other))
    return counts.withColumn(label_name, label)


def binned_mean(df: DataFrame, bin_index: Column, width: float, value: str, name: str) -> DataFrame:
    """Mean of ``value`` per equal-width bin; rows with a NULL ``bin_index`` are left out.

    ``bin_index`` is the 0-based bin number; the result has ``bin_lo``, ``bin_hi`` and ``name``.
    """
    b = df.select(bin_index.alias("_bin"), F.col(value)).where(F.col("_bin").isNotNull())
    return (
        b.groupBy("_bin")
        .agg(F.avg(value).alias(name))
        .select(
            (F.col("_bin") * F.lit(float(width))).alias("bin_lo"),
            ((F.col("_bin") + F.lit(1)) * F.lit(float(width))).alias("bin_hi"),
            F.col(name),
        )
        .orderBy("bin_lo")
    )


def summarize(df: DataFrame, cols: Sequence[str], label: str = "summary") -> DataFrame:
    """count, mean, sample stddev, min and max of each column, one row per statistic, as doubles."""
    stats = {
        "count": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    aggs = [fn(F.col(c)).cast("double").alias(f"{s}__{c}") for s, fn in stats.items() for c in cols]
    one = df.agg(*aggs)
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in cols) for s in stats
    )
    names = ", ".join(f"`{c}`" for c in cols)
    return one.selectExpr(f"stack({len(stats)}, {rows}) as (`{label}`, {names})")


def least_squares(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Ordinary least squares ``y = intercept + sum(b_i * x_i)`` over rows with all values present.

    Two distributed passes: means, then centred cross-products. Only the small moment matrix
    reaches the driver, where the normal equations are solved. Returns one row with
    ``intercept``, one column per x named ``b_<x>``, ``r2`` and ``n``.
    """
    cols = [y, *xs]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    means = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means["n"])
    spark = df.sparkSession
    names = ["intercept", *[f"b_{x}" for x in xs], "r2"]
    if n == 0:
        return spark.createDataFrame([(*([None] * len(names)), 0)], ", ".join(f"`{c}` double" for c in names) + ", n long")
    centred = {c: F.col(c) - F.lit(float(means[c])) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centred[a] * centred[b]).alias(f"{a}*{b}"))
    m = data.agg(*prods).first()

    def s(a: str, b: str) -> float:
        key = f"{a}*{b}" if f"{a}*{b}" in m.asDict() else f"{b}*{a}"
        return float(m[key])

    sxx = np.array([[s(a, b) for b in xs] for a in xs])
    sxy = np.array([s(a, y) for a in xs])
    syy = s(y, y)
    coef = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = float(means[y]) - float(sum(c * float(means[x]) for c, x in zip(coef, xs)))
    r2 = float(coef @ sxy / syy) if syy > 0 else None
    row = (intercept, *[float(c) for c in coef], r2, n)
    return spark.createDataFrame([row], ", ".join(f"`{c}` double" for c in names) + ", n long")
