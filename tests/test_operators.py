import random

from pyspark.sql import functions as F

from tessera.operators.aggregates import min_over, summarize, top_k_per_group
from tessera.operators.ordering import max_before


def test_max_before_matches_brute_force_on_skewed_order(spark):
    # Made-up rows: a third share one arrival time, values include NULLs.
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        arrival = 500 if i % 3 == 0 else rnd.randint(0, 2000)
        value = None if i % 17 == 0 else rnd.randint(0, 10_000)
        rows.append((arrival, i, value))
    df = spark.createDataFrame(rows, "arrival long, seq long, v long")
    got = {r.seq: r.m for r in max_before(df, "v", ["arrival", "seq"], "m", slices=7).collect()}
    best = None
    want = {}
    for arrival, seq, v in sorted(rows):
        want[seq] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_min_over_picks_first_with_nulls_last(spark):
    rows = [(1, None, "z"), (1, 2.0, None), (1, 2.0, "b"), (2, None, None), (3, 5.0, "a"), (3, 5.0, "a")]
    df = spark.createDataFrame(rows, "k long, x double, s string")
    got = {r.k: (r.x, r.s) for r in min_over(df, ["k"], ["x", "s"], ["x", "s"]).collect()}
    assert got == {1: (2.0, "b"), 2: (None, None), 3: (5.0, "a")}


def test_top_k_per_group_ranks(spark):
    rows = [(g, i, float(i % 7)) for g in ("a", "b") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, id long, score double")
    out = top_k_per_group(df, ["g"], 3, [F.col("score").desc(), F.col("id")]).collect()
    got = sorted((r.g, r["rank"], r.id) for r in out)
    assert got == [("a", 1, 6), ("a", 2, 13), ("a", 3, 20), ("b", 1, 6), ("b", 2, 13), ("b", 3, 20)]


def test_summarize_single_row_has_null_stddev(spark):
    df = spark.createDataFrame([(3.0, 1)], "a double, b long")
    got = {r.summary: (r.a, r.b) for r in summarize(df, ["a", "b"]).collect()}
    assert got == {"count": (1.0, 1.0), "mean": (3.0, 1.0), "stddev": (None, None), "min": (3.0, 1.0), "max": (3.0, 1.0)}
