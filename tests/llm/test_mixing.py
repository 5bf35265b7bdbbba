"""Copies drawn against the Poisson distribution and the target shares."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.mixing import mix, poisson_steps


def test_steps_are_cumulative_probabilities():
    steps = poisson_steps(2.5)
    plain = np.cumsum([math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(20)])
    assert np.allclose(steps[:20], plain) and steps[-1] > 1 - 1e-12
    assert len(poisson_steps(0.0)) == 1 and np.isfinite(poisson_steps(5000.0)).all()


def test_sources_reach_their_shares(spark):
    rows = [(i, "big" if i % 10 else "small", "t") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.source: r["count"] for r in mix(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert abs(got["big"] - 10_000) < 500 and abs(got["small"] - 10_000) < 1500
    per_doc = [r["count"] for r in mix(docs, {"small": 1}, size=1.0).groupBy("doc_id").count().collect()]
    assert abs(np.mean(per_doc) - 10) < 0.5 and abs(np.var(per_doc) - 10) < 1.5


def test_odd_rows(spark):
    rows = [(1, None, "a", 9), (1, None, "a", 9), (None, "s", None, 9), (2, "", "", 9)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy int")
    first, again = (sorted(map(str, mix(docs, seed=s, size=3.0).collect())) for s in (4, 4))
    assert first == again
    assert mix(docs, seed=1).columns == ["doc_id", "source", "text", "copy"]
    assert mix(docs.limit(0)).count() == 0


def test_rows_without_id_draw_one_by_one(spark):
    docs = spark.createDataFrame([(None, "s", f"text {i}") for i in range(1000)], "doc_id long, source string, text string")
    counts = [mix(docs, seed=s).count() for s in range(3)]
    assert all(abs(n - 1000) < 150 for n in counts) and len(set(counts)) > 1


def test_one_document_repeated_many_times(spark):
    rows = [(0, "rare", "r")] + [(i, "big", "b") for i in range(1, 100_001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix(docs, {"rare": 1}, size=2.0).agg(F.count("*").alias("n"), F.countDistinct("copy").alias("copies"), F.max("doc_id").alias("last")).first()
    assert abs(got.n - 200_000) < 2500 and got.copies == got.n and got.last == 0


def test_every_document_has_the_copies_of_its_draw(spark):
    docs = spark.createDataFrame([(i, "s", "t") for i in range(300)], "doc_id long, source string, text string")
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64(F.lit(3), "doc_id").alias("h")).collect()}

    def plain(h, rate=2.5):
        chance, copies, term = ((h % 2**64 >> 11) + 0.5) / 2**53, 0, math.exp(-rate)
        total = term
        while total < chance:
            copies += 1
            term *= rate / copies
            total += term
        return copies

    got = {r.doc_id: r["count"] for r in mix(docs, size=2.5, seed=3).groupBy("doc_id").count().collect()}
    assert got == {i: c for i, h in hashes.items() if (c := plain(h))}
