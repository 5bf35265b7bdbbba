"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mix over its share of the corpus. Each
document draws its number of copies from a Poisson distribution with that mean, by inverting
the distribution at a hash of its id and the seed; so the draw needs no state, repeats exactly
after a lost executor, and changes only with the seed. High means are split into several draws with
lower ones, as sums of Poisson numbers are Poisson numbers, too. Copies then go to random places.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Sources whose rates are sent to every executor at most; with more, the join shuffles.
BROADCAST_SOURCES = 10_000
#: Mean of one draw at most; its table has about twice as many steps at most.
DRAW_RATE = 500.0


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to where less than 1e-15 is left."""
    if not rate > 0:
        return np.ones(1)
    top = int(rate + 12 * np.sqrt(rate) + 30)
    log_factorial = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, top + 1)))))
    return np.cumsum(np.exp(np.arange(top + 1) * np.log(rate) - rate - log_factorial))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, source: str = "source") -> DataFrame:
    """``(_source, rate, draws, steps)`` per source of ``docs``; NULL is a source of its own, named by "".

    ``draws`` numbers with the cumulative probabilities ``steps`` add up to a document's copies.

    ``weights`` are relative target shares; sources not named get 0, and without ``weights``
    all sources get the same share. The mix has about ``size`` times as many documents as ``docs``.
    """
    counts = docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.lit(1.0))
    else:
        rows = [(name, float(w)) for name, w in weights.items()]
        named = docs.sparkSession.createDataFrame(rows, "_source string, weight double")
        weighed = counts.join(F.broadcast(named), "_source", "left").fillna(0.0, ["weight"])
    all_n, all_weight = weighed.agg(F.sum("n")).scalar(), weighed.agg(F.sum("weight")).scalar()

    def with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            draws = np.maximum(np.ceil(part["rate"] / DRAW_RATE), 1).astype(int)
            yield part.assign(draws=draws, steps=[poisson_steps(r).tolist() for r in part["rate"] / draws])

    rate = F.coalesce(F.lit(size) * all_n * F.try_divide(F.col("weight"), all_weight) / F.col("n"), F.lit(0.0))
    rated = weighed.select("_source", rate.alias("rate"))
    return rated.mapInPandas(with_steps, "_source string, rate double, draws int, steps array<double>")


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    size: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with each row repeated by its draw, plus a number ``copy`` that tells its copies apart, in random order.

    Rows with equal ids draw equally, those without an id by their text. Copies are numbered from 0 for
    means up to ``DRAW_RATE``, with gaps beyond. A column named ``copy`` is replaced; names starting
    with an underscore are reserved.
    """
    rates = repetition_rates(docs, weights, size, source)
    if rates.select("_source").limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # A hash passes over NULLs, so the text counts only without an id and the draw's number only from the second on.
    known = [F.lit(seed), F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))]
    chance = (F.shiftrightunsigned(F.xxhash64(*known, F.nullif("_draw", F.lit(0))), 11).cast("double") + 0.5) / float(1 << 53)
    drawn = (
        docs.drop("copy")
        .withColumn("_source", F.coalesce(F.col(source), F.lit("")))
        .join(rates, "_source")
        .withColumn("_draw", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)))
        .withColumn("_chance", chance)
        .withColumn("_copies", F.size(F.filter("steps", lambda p: p < F.col("_chance"))))
        .where("_copies > 0")
    )
    # No draw gives more than ``size(steps)`` copies.
    number = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    copies = drawn.withColumn("_number", number).withColumn("copy", F.col("_draw").cast("long") * F.size("steps") + F.col("_number"))
    copies = copies.drop("_source", "rate", "draws", "steps", "_draw", "_chance", "_copies", "_number")
    place = F.xxhash64(F.lit(seed), F.lit("place"), *known[1:], F.col("copy"))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed so that every source has the same share, as many in all as there are now."""
    return mix(read_table(spark, data_dir, "documents"))
