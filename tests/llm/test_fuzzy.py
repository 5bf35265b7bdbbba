"""Likeness of fingerprints of edited and unrelated text."""

import random

from pyspark.sql import functions as F

from tessera.llm.fuzzy import fingerprint, fingerprints, likeness


def test_edits_stay_close_and_other_texts_do_not(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    rows = []
    for i in range(60):
        one = text(rng.choice([300, 3000, 30_000]))
        rows.append((i, fingerprint(one.encode()), fingerprint((one[: len(one) * 3 // 4] + text(len(one) // 4)).encode()), fingerprint(text(len(one)).encode())))
    table = spark.createDataFrame(rows, "i int, own string, edited string, other string")
    got = table.select(likeness(F.col("own"), F.col("edited")).alias("e"), likeness(F.col("own"), F.col("other")).alias("o")).collect()
    assert min(r.e for r in got) > 0.5 and max(r.o for r in got) < 0.3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (3, "é"), (None, "z" * 300_000)], "fingerprint long, text string")
    got = fingerprints(docs.withColumnRenamed("fingerprint", "doc_id")).collect()
    assert got[0].fingerprint == got[1].fingerprint and got[2].fingerprint == got[3].fingerprint
    assert fingerprints(docs, keep=["fingerprint"]).columns == ["fingerprint"]
    assert fingerprints(docs.limit(0), keep=["text"]).count() == 0
