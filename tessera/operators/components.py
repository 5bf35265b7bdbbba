"""Connected components of a link table, in a number of steps that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``small`` moves the neighbours below a node (and the node itself), else those above it.
    The smallest neighbour is aggregated first and joined back, so a node with very many
    links is combined before the shuffle and split by the skew join, not gathered.
    """
    if small:
        seen = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = seen.groupBy("u").agg(F.min("v").alias("m"))
        moved = seen.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        out = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        seen = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = seen.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Alternates two star steps until every node points straight at its smallest member; the
    number of steps grows with the logarithm of the longest chain. Each step is written to
    the shared checkpoint folder, so plans stay short and lost executors cost one step.
    Node values may be of any type that sorts; links with a NULL end and self-links are ignored.
    """
    links = stored(
        links.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        links = stored(_star(_star(links, small=False), small=True))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = tuple(seen)
