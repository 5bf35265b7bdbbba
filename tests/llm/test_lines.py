"""Shared lines against a plain count, over batches of any kind."""

import hashlib
import random
from collections import Counter

import pytest

from tessera.llm import lines

BLANK = " \t\n\x0b\f\r"


def plain(texts, least=10):
    """Lines kept and dropped by counting the documents of each line in one dictionary."""
    lower = str.maketrans(lines.UPPER, lines.UPPER.lower())
    key = lambda line: line.strip(BLANK).translate(lower)
    split = [(t or "").split("\n") for t in texts]
    seen = Counter(k for parts in split for k in {key(p) for p in parts} if k)
    kept = ["\n".join(p for p in parts if seen[key(p)] < least) for parts in split]
    return [(len(parts), sum(seen[key(p)] >= least for p in parts), text) for parts, text in zip(split, kept)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_documents_against_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for r, (n, dropped, text) in zip(rows, plain([r.text for r in rows]))]
    got = [tuple(r) for r in lines.documents_without_common_lines(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and sum(w[2] for w in want) > 0


def test_batches_levels_and_odd_rows(spark, tmp_path):
    rng = random.Random(4)
    pool = ["Shared", " shared\t", "SHARED", "É", "é", "\x0b", "", "x" * 5000, "One\r", "one", *(f"line {i}" for i in range(40))]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "shared", "shared\n" * 20_000, "shared\n", texts[0], texts[0]]
    rows = [(None if i % 7 == 0 else i % 50, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    runs = lines.LineRuns(spark, str(tmp_path))
    parts = [docs.limit(0), *(spark.createDataFrame(rows[i::5], docs.schema) for i in range(5))]
    for part in parts:
        runs.add(part)
    assert sum(level is not None for level in runs.levels) == 2  # six batches
    got = lines.drop_lines(docs, runs.common()).collect()
    assert Counter((r.text, r.n_lines, r.n_dropped, r.kept_text) for r in got) == Counter((t, *p) for t, p in zip(texts, plain(texts)))
    assert lines.drop_lines(docs.limit(0), runs.common()).count() == 0
    runs.close()
    assert runs.common().count() == 0
