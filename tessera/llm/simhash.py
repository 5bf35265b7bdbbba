"""SimHash near-duplicates: word-shingle fingerprints linked by multi-index Hamming search.

A document's fingerprint holds, for each of 64 bits, the majority over the hashes of its
word shingles; near copies differ in few bits. Two fingerprints within ``max_bits`` differ by
at most ``max_bits // 2`` bits in one of their halves, so each fingerprint looks up the small
Hamming ball around both halves in tables keyed by half and full distances are checked on
what it meets. Documents with equal fingerprints are collapsed first.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts
from tessera.operators.components import components
from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

HASH_SEED = 42
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 18


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of UTF-8 text: ASCII letters lower-cased, words split at ASCII white space.

    A text of fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at : at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def make():
        def work(texts: pa.Array):
            prints = np.fromiter((text_fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts))
            return [pa.array(prints.view(np.int64))]

        return work

    return map_texts(docs, text, [doc_id], [T.StructField("fingerprint", T.LongType())], make)


def _ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` ones, the empty one first."""
    return [sum(1 << i for i in ones) for r in range(radius + 1) for ones in combinations(range(bits), r)]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)`` node pairs of ``prints(node, fingerprint)``, all different, within ``max_bits`` bits."""
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = F.explode(F.array(F.struct(F.lit(0).alias("half"), low.alias("key")), F.struct(F.lit(1).alias("half"), high.alias("key"))))
    table = prints.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), halves.alias("h")).select("b", "fb", "h.*")
    masks = F.array([F.lit(m).cast("long") for m in _ball(32, max_bits // 2)])
    probes = table.select(F.col("b").alias("a"), F.col("fb").alias("fa"), "half", F.explode(F.transform(masks, lambda m: F.col("key").bitwiseXOR(m))).alias("key"))
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return probes.join(table, ["half", "key"]).where(near & (F.col("fa") < F.col("fb"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ
    in at most ``max_bits`` bits; a document without near copies is its own group. NULL text
    counts as empty, and texts without words share fingerprint 0 and are linked like others.
    Repeated rows each get a row; a row with a NULL id takes part but names no group.
    """
    prints = cut_lineage(fingerprints(docs, shingle, doc_id, text).withColumnRenamed(doc_id, "_id"))
    nodes = prints.groupBy("fingerprint").agg(F.min("_id").alias("node"))
    groups = components(fingerprint_links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("_id").alias(doc_id), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
