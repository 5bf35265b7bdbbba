"""Fingerprints and groups against a plain computation over all pairs, on invented text."""

import random
import re

import xxhash

from tessera.llm.simhash import fingerprint_links, near_duplicate_groups, text_fingerprint


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", " \n", "One", "one TWO", "a b c d e a b c", "É é x y\x0bz w" * 50):
        assert text_fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, (1 << 63) | 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) for _ in range(5)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {frozenset(r) for r in fingerprint_links(table).collect()}
    near = {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert found == near and len(near) > 100


def test_groups_and_odd_rows(spark):
    rng = random.Random(1)
    long = " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(3000))
    rows = [(7, long, 1), (3, long, 1), (5, long + " end", 1), (9, None, 1), (8, "", 1), (2, "other words here", 1), (2, "other words here", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, None), (2, 2), (2, 2), (3, 3), (5, 3), (7, 3), (8, 8), (9, 8)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
