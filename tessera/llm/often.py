"""Which hashes occur often, told by maps of bits.

Tasks pack the hashes of their texts into blocks, one for each range of values. Spark then stores
and groups a few blocks, not a row for every hash, and what comes back has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCKS = "kind int, range int, hashes binary"
#: Hashes with the same leading bits share a block; a task merges one thousandth of all hashes at a time.
RANGE_BITS = 10
#: Further bits of a hash that a block keeps, in three bytes.
REST_BITS = 24


def hash_blocks(kind: int, hashes: np.ndarray, least: int, bits: int) -> pa.RecordBatch:
    """``hashes`` as rows of ``BLOCKS``, of equal ones at most ``least``. Their first 34 bits count."""
    ranges = min(RANGE_BITS, bits)
    short = np.sort(hashes >> np.uint64(64 - REST_BITS - ranges))
    more = np.zeros(len(short), bool)
    more[least:] = short[least:] == short[:-least]
    short = short[~more]
    edges = np.searchsorted(short, np.arange((1 << ranges) + 1, dtype=np.uint64) << np.uint64(REST_BITS))
    some = np.flatnonzero(np.diff(edges))
    offsets = pa.py_buffer((3 * np.append(edges[some], len(short))).astype(np.int32))
    rest = np.ascontiguousarray(short.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    packed = pa.Array.from_buffers(pa.binary(), len(some), [None, offsets, pa.py_buffer(rest)])
    return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(some), kind, np.int32)), "range": pa.array(some.astype(np.int32)), "hashes": packed})


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def marked(packed: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which ``hashes`` are in marked buckets of a map packed to bits."""
    place = buckets(hashes, bits)
    return (packed[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_buckets(blocks: DataFrame, least: int, bits: int) -> dict[int, np.ndarray]:
    """For each kind, which of the ``2**bits`` buckets hold a hash that occurs at least ``least`` times."""
    return dict(frequent_maps(blocks, least, bits))


def frequent_maps(blocks: DataFrame, least: int, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The kinds and maps of ``frequent_buckets``, one at a time, for maps that take much memory.

    A table of blocks bucketed by ``range`` is read without a shuffle.
    """
    within = bits - min(RANGE_BITS, bits)

    def merge(group: pa.Table) -> pa.Table:
        kinds, maps = pc.unique(group.column("kind")), []
        for kind in kinds:
            packed = b"".join(group.filter(pc.equal(group.column("kind"), kind)).column("hashes").to_pylist())
            hashes = np.zeros((len(packed) // 3, 4), np.uint8)
            hashes[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
            hashes = np.sort(hashes.view("<u4").ravel())
            last = hashes[least - 1 :]
            held = np.zeros(1 << within, bool)
            held[last[last == hashes[: len(last)]].astype(np.int64) >> (REST_BITS - within)] = True
            maps.append(np.packbits(held).tobytes())
        return pa.table({"kind": kinds, "range": group.column("range").slice(0, len(kinds)), "bits": pa.array(maps, pa.binary())})

    rows = blocks.groupBy("range").applyInArrow(merge, "kind int, range int, bits binary").collect()
    for kind, maps in groupby(sorted(rows, key=lambda row: row["kind"]), lambda row: row["kind"]):
        found = np.zeros(1 << bits, bool)
        for row in maps:
            held = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=1 << within).astype(bool)
            found[row["range"] << within : (row["range"] + 1) << within] = held
        yield kind, found
