"""Maps of frequent hashes against a plain count."""

from collections import Counter

import numpy as np
import pytest

from tessera.llm.often import BLOCKS, buckets, frequent_buckets, hash_blocks


@pytest.mark.parametrize("bits", [5, 16])
def test_frequent_buckets_equal_a_plain_count_and_take_few_rows(spark, bits):
    rng = np.random.default_rng(3)
    stock = rng.integers(1 << 63, size=20_000, dtype=np.uint64) * np.uint64(2)
    often = np.repeat(stock[:40], 3)
    parts = [(kind, np.concatenate((rng.permutation(stock)[:9_000], often[kind:]))) for kind in (1, 2, 1, 1)]

    def run(batches):
        for batch in batches:
            for n in batch.column("id").to_pylist():
                yield hash_blocks(*parts[n], 7, bits)

    blocks = spark.range(len(parts)).mapInArrow(run, BLOCKS)
    found = frequent_buckets(blocks, 7, bits)
    for kind in (1, 2):
        counts = Counter(h for k, hashes in parts if k == kind for h in hashes.tolist())
        want = np.zeros(1 << bits, bool)
        want[buckets(np.array([h for h, n in counts.items() if n >= 7], np.uint64), bits)] = True
        assert (found.get(kind, np.zeros(1 << bits, bool)) == want).all() and want.any() == (kind == 1)
    assert blocks.count() <= 1024 * len(parts)  # not one for each of the 36,000 hashes


def test_no_hashes(spark):
    assert hash_blocks(1, np.zeros(0, np.uint64), 10, 24).num_rows == 0
    assert frequent_buckets(spark.createDataFrame([], BLOCKS), 10, 24) == {}
