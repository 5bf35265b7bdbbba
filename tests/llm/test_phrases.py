"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        around = Counter()
        for p, c in found.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], c)
        rated = []
        for p, a in found.items():
            if 100 * around[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_documents_against_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    want = plain([(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()])
    got = [tuple(r) for r in phrases.document_collocations(spark, folder).collect()]
    assert sorted(got) == sorted(want) and len(want) > 500


def test_odd_texts_small_slices_and_full_buckets(spark, monkeypatch):
    # Made-up words from a small stock; few buckets, so that rare phrases share them with frequent ones.
    monkeypatch.setattr(phrases, "BUCKET_BITS", 5)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    rng = random.Random(8)
    stock = ["New", "new", "york", "É", "é", "a", "a", "x.y", "b,", "z\n", "\t", "q!", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(stock, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "...", "a " * 3000, "new york city" * 20, "a b a b", texts[0], texts[0]]
    rows = [(rng.choice(["en", "de", None, "und", ""]), t, 1) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, top=40).collect()]
    want = plain([r[:2] for r in rows], top=40)
    assert sorted(got) == sorted(want) and len({r[0] for r in want}) > 1
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_exact_scores_beyond_64_bits(spark):
    row = spark.sql("SELECT 3000000000L AS a, 3000000001L AS l, 4000000000L AS r").withColumn("score", phrases.score()).first()
    assert row.score == 3 * 10**9 * 3 * 10**9 * 10**6 // ((3 * 10**9 + 1) * 4 * 10**9)


def test_rare_phrases_beside_frequent_ones_are_not_spelled(monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BITS", 10)
    words = phrases.words_of(pa.array(["en"]), pa.array([" ".join(f"w{i}" for i in range(4000))]))
    found = []
    for bits in (10, 10 + phrases.FINER_BITS):
        maps = []
        for hashes in phrases.phrase_hashes(words):
            held = np.zeros(1 << bits, bool)
            held[phrases.buckets(hashes[:500], bits)] = True
            maps.append(np.packbits(held))
        found.append([part.num_rows for part in phrases.count_slice(words, maps)][1:])
    assert all(500 <= fine < coarse / 1.5 for coarse, fine in [(found[0][0], found[1][0])]) and found[1][1] >= 499 and found[1][2] >= 498
