"""Removed stretches against a count of all passages, on random text."""

import random
from collections import Counter

from tessera.llm.suffixes import merge_runs, pack_run, unpack_run, without_repeats, Suffix

FIELDS = ["part", "shares", "rests", "sizes", "befores", "before_sizes", "places"]


def test_merge_gives_sorted_suffixes_and_shared_lengths():
    rng = random.Random(2)
    suffixes = [Suffix(bytes(rng.choices(b"ab", k=rng.randint(0, 40))), b"x", i, 0, 0, 0, 0) for i in range(500)]
    runs = [unpack_run(dict(zip(FIELDS, pack_run(0, suffixes[i::7]), strict=True))) for i in range(7)]
    merged = list(merge_runs(runs))
    assert [s.body for _, s in merged] == sorted(s.body for s in suffixes)
    for (_, a), (share, b) in zip(merged, merged[1:]):
        assert a.body[:share] == b.body[:share] and (a.body[share : share + 1] != b.body[share : share + 1] or a.body == b.body)
    assert list(merge_runs([])) == []


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(c for i, c in enumerate(t) if i not in gone))
    return out


def test_removal_equals_plain_count(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(1, 9)))
    passages = ["".join(word() for _ in range(rng.randint(4, 60))) for _ in range(12)]
    texts = ["".join(rng.choice([word(), word(), rng.choice(passages)[rng.randint(0, 20) :]]) for _ in range(rng.randint(0, 25))) for _ in range(150)]
    texts += ["a" * 500, "ab" * 200, texts[0], "", "x" * 40, "x" * 39]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, None, 1), (None, "tail " * 30, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    expected = plain([(t or "").encode() for _, t, _ in rows], 40)
    got = without_repeats(docs, 40).collect()
    key = lambda r: (-1 if r[0] is None else r[0], r[1], r[2])
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got), key=key) == sorted(
        ((i, len((t or "").encode()), e) for (i, t, _), e in zip(rows, expected, strict=True)), key=key
    )
    assert without_repeats(docs.limit(0), 40).count() == 0


def test_large_groups_are_counted_with_the_same_result(spark):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common, rare = some(55), some(70)
    texts = [some(rng.randint(0, 60)) + common + some(rng.randint(0, 60)) for _ in range(60)] + [common * 3, "ab" * 90, "ab" * 90, some(9) + rare, rare + some(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = dict(enumerate(plain([t.encode() for t in texts], 40)))
    for most in (1, 20):
        assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs, 40, merged_rows=most).collect()} == expected
