"""Property graphs as two DataFrames, and the graph algorithms used on the trip network.

A :class:`Graph` pairs ``vertices(id, ...)`` with ``edges(src, dst, ...)``; it is a directed
multigraph, so parallel edges and self-loops are kept. Iterative algorithms run as a driver
loop of joins and aggregations; each step's state is checkpointed to the session's shared
checkpoint folder so lineage stays short, and only loop conditions and totals (a few numbers)
come back to the driver. Parallel edges are collapsed to weighted pairs before iterating, so
the per-step work grows with the number of distinct pairs, not with the number of trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import min_over
from tessera.operators.components import components
from tessera.workspace import cut_lineage


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


class NoConvergence(RuntimeError):
    """An iterative algorithm did not settle within its step limit."""


def vertices_from(
    df: DataFrame, ends: list[tuple[str, list[str]]], attrs: list[str]
) -> DataFrame:
    """One vertex per non-NULL id seen at any end, with the attributes that sort first.

    ``ends`` lists ``(id_column, [attribute columns])`` per end, attributes in the order of
    ``attrs``. A vertex's candidates are the attribute tuples of every row where it appears;
    it takes the one first by ``attrs`` ascending, NULLs last.
    """
    sides = [
        df.select(F.col(idc).alias("id"), *[F.col(a).alias(n) for a, n in zip(cols, attrs)]).where(
            F.col("id").isNotNull()
        )
        for idc, cols in ends
    ]
    cands = sides[0]
    for s in sides[1:]:
        cands = cands.unionByName(s)
    return min_over(cands, ["id"], attrs, attrs, repeated=True)


def edges_from(df: DataFrame, src: str, dst: str, attrs: dict[str, str]) -> DataFrame:
    """One edge per row with both ends present; ``attrs`` maps output names to input columns."""
    return df.select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), *[F.col(c).alias(n) for n, c in attrs.items()]
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def self_loops(g: Graph) -> DataFrame:
    return g.edges.where(F.col("src") == F.col("dst"))


def triplets(edges: DataFrame, vertices: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges with ``src_*`` and ``dst_*`` copies of the vertex attributes (left joins)."""
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def collapse_edges(edges: DataFrame, weight: Column | None = None, name: str = "weight") -> DataFrame:
    """One edge per ``(src, dst)``: the number of parallel edges, or the sum of ``weight``."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return edges.groupBy("src", "dst").agg(agg.alias(name))


def degrees(g: Graph) -> DataFrame:
    """Per vertex: trips out and in, and distinct areas reached and reached from; zero when none."""
    pairs = collapse_edges(g.edges, name="n")
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_trips"), F.count(F.lit(1)).alias("out_areas")
    )
    inn = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_trips"), F.count(F.lit(1)).alias("in_areas")
    )
    cols = ["out_trips", "in_trips", "out_areas", "in_areas"]
    return (
        g.vertices.select("id")
        .join(out, "id", "left")
        .join(inn, "id", "left")
        .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


class _Steps:
    """Per-step state of an iterative algorithm: cached, with a reliable checkpoint every few steps.

    Cached steps are recomputed from the last checkpoint if an executor is lost, so lineage
    never grows past ``every`` steps; checkpoints go to the shared checkpoint folder.
    """

    def __init__(self, every: int = 4) -> None:
        self.every = every
        self.count = 0
        self.held: list[DataFrame] = []

    def hold(self, df: DataFrame) -> DataFrame:
        self.count += 1
        out = _checkpointed(df) if self.count % self.every == 0 else df.persist()
        self.held.append(out)
        return out

    def release_older(self, keep: int = 2) -> None:
        """Drop cached steps no longer needed (call after the newest step is materialised)."""
        while len(self.held) > keep:
            self.held.pop(0).unpersist()

    def close(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held.clear()


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cached_by(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` and cache it, so loop joins on ``key`` never reshuffle it.

    A cached table keeps its partitioning (a checkpointed one does not); a lost block is
    rebuilt from the table's short lineage.
    """
    out = df.repartition(_partitions(df), key).persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def _links(edges: DataFrame, weight: str | None) -> DataFrame:
    """Transition probabilities ``p(src, dst)`` from (optionally weighted) edges.

    Edges are collapsed per pair first; with ``weight``, NULL and non-positive weights are
    ignored. The table is hash-partitioned by ``src`` and checkpointed once, so iterations
    that keep their vertex state partitioned by ``id`` join it without shuffling it again.
    """
    if weight is None:
        pairs = collapse_edges(edges, name="w")
    else:
        pairs = edges.where(F.col(weight) > 0).groupBy("src", "dst").agg(F.sum(weight).alias("w"))
    out = pairs.groupBy("src").agg(F.sum("w").alias("out_w"))
    p = pairs.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    return _cached_by(p, "src")


def _rescale(ranks: DataFrame, col: str) -> DataFrame:
    """Scale ``col`` so it sums to the number of rows (the vertex count)."""
    tot = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum(col).alias("s")).first()
    if not tot["s"]:
        return ranks
    return ranks.withColumn(col, F.col(col) * F.lit(float(tot["n"]) / float(tot["s"])))


def pagerank_fixed(
    g: Graph, steps: int = 10, reset: float = 0.15, weight: str | None = None, distinct_pairs: bool = False
) -> DataFrame:
    """PageRank for a fixed number of steps: ``r(v) = reset + (1 - reset) * sum r(u) p(u, v)``.

    Starts at ``r = 1``. ``p`` counts parallel edges (or sums ``weight``); with
    ``distinct_pairs`` each ordered pair counts once. Vertices without out-edges pass nothing
    on. The result ``(id, pagerank)`` is scaled to sum to the vertex count.
    """
    edges = g.edges.select("src", "dst").distinct() if distinct_pairs else g.edges
    links = _links(edges, weight)
    ids = _checkpointed(g.vertices.select("id").repartition(_partitions(links), "id"))
    ranks = ids.select("id", F.lit(1.0).alias("r"))
    held = _Steps()
    for _ in range(steps):
        msgs = (
            ranks.join(links, F.col("id") == F.col("src"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("s"))
        )
        ranks = held.hold(
            ids.join(msgs, "id", "left")
            .select("id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("r"))
        )
    final = _checkpointed(ranks)
    held.close()
    links.unpersist()
    return _rescale(final, "r").withColumnRenamed("r", "pagerank")


def pagerank_tolerance(
    g: Graph, tol: float = 0.01, reset: float = 0.15, max_steps: int = 200
) -> DataFrame:
    """PageRank run until no vertex's rank change exceeds ``tol`` (delta propagation).

    Starts at ``r = d = reset``; each step ``d(v) = (1 - reset) * sum over u with d(u) > tol of
    d(u) p(u, v)`` and ``r += d``. Parallel edges each count. Raises :class:`NoConvergence`
    after ``max_steps``. The result ``(id, pagerank)`` is scaled to sum to the vertex count.
    The largest change is looked up at every checkpoint only: once none exceeds ``tol``, further steps change nothing.
    """
    links = _links(g.edges, None)
    held = _Steps()
    state = _checkpointed(
        g.vertices.select("id", F.lit(reset).alias("r"), F.lit(reset).alias("d")).repartition(_partitions(links), "id")
    )
    for step in range(1, max_steps + 1):
        active = state.where(F.col("d") > tol)
        msgs = (
            active.join(links, F.col("id") == F.col("src"))
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(1 - reset) * F.sum(F.col("d") * F.col("p"))).alias("nd"))
        )
        state = held.hold(
            state.join(msgs, "id", "left").select(
                "id",
                (F.col("r") + F.coalesce(F.col("nd"), F.lit(0.0))).alias("r"),
                F.coalesce(F.col("nd"), F.lit(0.0)).alias("d"),
            )
        )
        if step % held.every and step < max_steps:
            continue
        if (state.agg(F.max("d")).first()[0] or 0.0) <= tol:
            final = _checkpointed(state.select("id", "r"))
            held.close()
            links.unpersist()
            return _rescale(final, "r").withColumnRenamed("r", "pagerank")
        held.release_older()
    raise NoConvergence(f"PageRank did not reach tolerance {tol} in {max_steps} steps")


def _union_all(levels: list[DataFrame]) -> DataFrame:
    """A flat union of checkpointed levels (the plan stays one level deep, however many levels)."""
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def hops_to(g: Graph, landmark: int, max_hops: int | None = 10) -> DataFrame:
    """Fewest directed edges from each vertex to ``landmark`` (breadth-first, on reversed edges).

    Returns ``(id, landmark, distance)`` for every vertex other than the landmark that reaches
    it within ``max_hops`` (no limit when None). Only the frontier is joined at each step;
    each depth's new vertices are checkpointed once, and the visited set is their union.
    """
    rev = _cached_by(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "dst")
    levels = [_checkpointed(g.vertices.where(F.col("id") == landmark).select("id", F.lit(0).alias("distance")))]
    frontier = levels[0]
    depth = 0
    while max_hops is None or depth < max_hops:
        depth += 1
        nxt = _checkpointed(
            frontier.join(rev, F.col("id") == F.col("dst"))
            .select(F.col("src").alias("id"))
            .distinct()
            .join(_union_all(levels), "id", "left_anti")
            .select("id", F.lit(depth).alias("distance"))
        )
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    rev.unpersist()
    return _union_all(levels).where(F.col("distance") > 0).select(
        "id", F.lit(landmark).cast("long").alias("landmark"), F.col("distance").cast("int")
    )


def shortest_links(g: Graph, sources: DataFrame, targets: DataFrame, max_hops: int = 10) -> DataFrame:
    """Pairs linking two vertex sets by the fewest directed edges, stopping at the first hit.

    ``sources`` and ``targets`` are one-column DataFrames of vertex ids (column ``id``).
    The search runs backwards from the targets, one depth at a time, carrying
    ``(target, vertex)`` pairs; at the first depth where any source is reached it returns
    ``(src, dst, distance)`` for every source-target pair at that depth, and nothing when no
    pair is linked within ``max_hops``. A vertex in both sets is not paired with itself.
    """
    rev = _cached_by(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "dst")
    src_ids = _checkpointed(sources.select(F.col("id").alias("v")).distinct())
    start = targets.select(F.col("id").alias("t")).distinct().join(
        g.vertices.select(F.col("id").alias("t")), "t", "left_semi"
    )
    levels = [_checkpointed(start.select("t", F.col("t").alias("v")))]
    frontier = levels[0]
    for depth in range(1, max_hops + 1):
        nxt = _checkpointed(
            frontier.join(rev, F.col("v") == F.col("dst"))
            .select("t", F.col("src").alias("v"))
            .distinct()
            .join(_union_all(levels), ["t", "v"], "left_anti")
        )
        if nxt.isEmpty():
            break
        hits = _checkpointed(nxt.join(src_ids, "v").where(F.col("v") != F.col("t")))
        if not hits.isEmpty():
            rev.unpersist()
            return hits.select(F.col("v").alias("src"), F.col("t").alias("dst"), F.lit(depth).alias("distance"))
        levels.append(nxt)
        frontier = nxt
    rev.unpersist()
    spark = g.edges.sparkSession
    return spark.createDataFrame([], "src long, dst long, distance int")


def nearest_to(g: Graph, landmark: int, max_hops: int = 10) -> DataFrame:
    """Only the vertices at the smallest hop distance to ``landmark`` (within ``max_hops``)."""
    target = g.vertices.where(F.col("id") == landmark).select("id")
    others = g.vertices.where(F.col("id") != landmark).select("id")
    links = shortest_links(g, others, target, max_hops)
    return links.select(
        F.col("src").alias("id"), F.col("dst").cast("long").alias("landmark"), F.col("distance").cast("int")
    )


def all_pairs_hops(g: Graph, max_hops: int | None = None) -> DataFrame:
    """Fewest directed edges between every ordered pair of distinct connected vertices.

    A breadth-first search from all sources at once: each step extends only the pairs found
    at the previous depth, and pairs already reached are removed with an anti-join against
    the union of the checkpointed earlier depths. Each pair is written once.
    """
    links = _cached_by(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "src")
    levels = [
        _checkpointed(links.select(F.col("src").alias("s"), F.col("dst").alias("t"), F.lit(1).alias("distance")))
    ]
    frontier = levels[0]
    depth = 1
    while max_hops is None or depth < max_hops:
        depth += 1
        nxt = _checkpointed(
            frontier.join(links, F.col("t") == F.col("src"))
            .select(F.col("s"), F.col("dst").alias("t"))
            .where(F.col("s") != F.col("t"))
            .distinct()
            .join(_union_all(levels).select("s", "t"), ["s", "t"], "left_anti")
            .select("s", "t", F.lit(depth).alias("distance"))
        )
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    links.unpersist()
    return _union_all(levels).select(
        F.col("s").alias("src"), F.col("t").alias("dst"), F.col("distance").cast("int")
    )


def connected_components(g: Graph) -> DataFrame:
    """Weakly connected components: each vertex labelled with the smallest id it is linked to."""
    links = g.edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    found = components(links).withColumnRenamed("node", "id")
    return g.vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
