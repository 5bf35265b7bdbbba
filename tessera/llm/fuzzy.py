"""Context-triggered piecewise fingerprints: texts that share long parts get similar ones.

A hash rolls over every seven bytes of the text, and a chunk ends wherever it hits a value
that depends on the block size, so an edit moves only the chunks around it. Each chunk gives
one letter. A fingerprint is ``block:letters:letters of twice the block``; two are compared by
edit distance where their block sizes are equal or one is twice the other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts

WINDOW = 7
SMALLEST_BLOCK = 3
#: A text is cut into about this many chunks; the block size halves until it has at least half.
CHUNKS = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
ODD, MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def rolling_hashes(data: bytes) -> np.ndarray:
    """For each byte, a 32-bit hash of it and the six before it."""
    octets = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    rolled, power = octets.copy(), np.uint32(1)
    for back in range(1, min(WINDOW, len(octets))):
        power = np.uint32(int(power) * int(ODD) & 0xFFFFFFFF)
        rolled[back:] += octets[:-back] * power
    rolled *= MIX
    return rolled ^ (rolled >> np.uint32(15))


def letters(hashes: np.ndarray, block: int) -> str:
    """One letter per chunk; a chunk ends where its last hash is ``block - 1`` modulo ``block``."""
    if not len(hashes):
        return ""
    ends = np.flatnonzero(hashes % np.uint32(block) == np.uint32(block - 1)) + 1
    starts = np.concatenate(([0], ends[ends < len(hashes)]))
    return LETTERS[(np.add.reduceat(hashes, starts, dtype=np.uint32) * MIX) >> np.uint32(26)].tobytes().decode()


def fingerprint(data: bytes) -> str:
    hashes = rolling_hashes(data)
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    while len(signature := letters(hashes, block)) < CHUNKS // 2 and block > SMALLEST_BLOCK:
        block //= 2
    return f"{block}:{signature}:{letters(hashes, 2 * block)}"


def fingerprints(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), name: str = "fingerprint") -> DataFrame:
    """Columns ``keep`` plus the fingerprint of each whole text as ``name``; NULL counts as empty."""

    def make():
        return lambda texts: [pa.array([fingerprint(t) for t in texts.cast(pa.binary()).to_pylist()], pa.string())]

    return map_texts(docs, text, keep, [T.StructField(name, T.StringType())], make)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 where their block sizes are too far apart."""
    (block_a, one_a, two_a), (block_b, one_b, two_b) = ([F.split(c, ":")[i] for i in range(3)] for c in (a, b))

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    size_a, size_b = block_a.cast("long"), block_b.cast("long")
    return (
        F.when(a == b, F.lit(1.0))
        .when(size_a == size_b, F.greatest(alike(one_a, one_b), alike(two_a, two_b)))
        .when(size_a == 2 * size_b, alike(one_a, two_b))
        .when(size_b == 2 * size_a, alike(two_a, one_b))
        .otherwise(F.lit(0.0))
    )
