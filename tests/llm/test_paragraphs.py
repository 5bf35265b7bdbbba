"""Groups of paragraphs against a comparison of all pairs, on invented text."""

import random

import pytest

from tessera.llm import paragraphs
from tessera.llm.paragraphs import (
    bands_for, document_repeats, links_in_bands, repeated_buckets, repeated_paragraphs, repeated_stretches, rows_of, run_table,
)


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.randint(60, 150))] for _ in range(25)]
    docs = []
    for i in range(80):
        lines = []
        for words in rng.sample(base, 2):
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = "edit" + str(rng.random())
            lines.append(" ".join(words))
        docs.append((i, "\n".join([*lines, "a short line"])))
    docs += [(100, None), (101, ""), (None, docs[0][1])]
    places = {(i, n): shingles(line) for i, text in docs for n, line in enumerate((text or "").split("\n")) if len(line.split()) >= 20}
    group = {p: p for p in places}

    def top(p):
        return p if group[p] == p else top(group[p])

    for p, a in places.items():
        for q, b in places.items():
            if p != q and len(a & b) >= 0.8 * len(a | b):
                group[top(p)] = top(q)
    members = {}
    for p in places:
        members.setdefault(top(p), set()).add(p)
    expected = {frozenset(m) for m in members.values() if len(m) > 1}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, paragraph int")
    rows = repeated_paragraphs(table).collect()
    got = {}
    for r in rows:
        got.setdefault((r.first_doc_id, r.first_paragraph), set()).add((r.doc_id, r.paragraph))
    assert {frozenset(m) for m in got.values()} == expected
    assert sum(not r.removed for r in rows) == len(expected)


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.995)
    assert 1 - (1 - 0.8**4) ** bands >= 0.995 > 1 - (1 - 0.8**4) ** (bands - 1)


def test_empty_table(spark):
    assert repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_inside_other_text_are_found(spark, tmp_path):
    rng = random.Random(9)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, short = some(50), some(19)
    edited = [*passage[:25], "changed", *passage[26:]]
    lines = lambda words: "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
    texts = {
        1: " ".join(some(200) + passage + some(150)),
        2: "a line\n" + " ".join(some(90) + passage + some(300)),
        3: lines(some(45) + passage + some(45)),
        4: " ".join(some(120) + edited + some(120)),
        5: " ".join(some(80) + short + some(80)),
        6: " ".join(some(99) + short + some(99)),
        7: None,
    }
    starts = {1: 200, 2: 92, 3: 45, 4: 120}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_repeats(spark, str(tmp_path)).collect()}
    assert rows.keys() == starts.keys()
    for i, r in rows.items():
        assert (r.first_doc_id, r.first_paragraph, r.removed) == (1, 0, i != 1)
        assert starts[i] <= r.start_word <= starts[i] + 4 and starts[i] + 46 <= r.end_word <= starts[i] + 50
    assert rows[2].paragraph == 1 and rows[3].paragraph == rows[3].start_word // 9


def test_stretches_of_an_empty_table(spark):
    assert repeated_stretches(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lines_are_compared_together_and_null_ids_told_apart(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    verse, long = some(70), " ".join(some(30))
    edited = [*verse[:11], "changed", *verse[12:]]  # 61 of 71 shingles in common
    lines = lambda words, width: "\n".join(" ".join(words[i : i + width]) for i in range(0, len(words), width))
    texts = [(5, f"{long}\n{lines(verse, 7)}"), (6, lines(edited, 10)), (None, " ".join(some(40)) + f"\n{long}"), (None, long), (7, lines(some(70), 7)), (8, "few words")]
    rows = repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.paragraph, r.last_line, r.removed) for r in rows)
    assert [f[:3] for f in found] == [(0, 0, 0), (0, 1, 1), (5, 0, 0), (5, 1, 10), (6, 0, 6)]
    assert sum(f[3] for f in found[:2]) == 1 and [f[3] for f in found[2:]] == [True, False, True]


def test_only_runs_that_may_occur_twice_leave_their_task(spark):
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = some(60)
    texts = [(i, " ".join(some(500) + (passage if i < 2 else []) + some(500))) for i in range(20)]
    rows = rows_of(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text")
    runs = run_table(rows, spark.sparkContext.broadcast(repeated_buckets(rows))).collect()
    assert {r._doc for r in runs} == {0, 1} and all(500 <= r["at"] <= 540 for r in runs)


@pytest.mark.parametrize("most", [2000, 40])
def test_a_large_group_gives_few_links_and_loses_none(spark, monkeypatch, most):
    monkeypatch.setattr(paragraphs, "MAX_MEMBERS", most)
    rng = random.Random(7)
    # Made-up sets of hashes: copies of one, each with up to a fifth of its members changed.
    sets = {b"%03d" % i: {*range(100)} - {*rng.sample(range(100), k := rng.randrange(20))} | {*rng.sample(range(100, 400), k)} for i in range(150)}
    top = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if top[a] != top[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = top[a], top[b]
                top = {key: new if t == old else t for key, t in top.items()}
    members = spark.createDataFrame([(5, key, len(sets)) for key in sets] + [(6, b"000", 2), (6, b"149", 2)], "bucket long, _key binary, n long")
    shingles = spark.createDataFrame([(key, sorted(s)) for key, s in sets.items()], "_key binary, _shingles array<long>")
    links = [(bytes(r.a), bytes(r.b)) for r in links_in_bands(members, shingles, 0.8).collect()]
    assert all(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a, b in links)
    found = {key: key for key in sets}
    for a, b in links:
        old, new = found[a], found[b]
        found = {key: new if t == old else t for key, t in found.items()}
    groups = lambda of: {frozenset(k for k in of if of[k] == t) for t in of.values()}
    assert groups(found) == groups(top) and 1 < len(groups(top)) < 120
    assert len(links) <= (len(sets) if most > len(sets) else 8 * len(sets))
