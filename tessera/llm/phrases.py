"""Phrases whose words belong together, found by dynamic itemset counting.

The documents are split into shards, which are scanned one after the other, round and round. Words are
counted from the start. A longer phrase becomes active as soon as both its subphrases, the one
without its last and the one without its first word, have been found often enough; it is then
counted for one full round, and scans count phrases of all lengths side by side.

These scans count hashes. What they hand on is the step in which each of a fixed number of hash buckets
came to hold a frequent phrase. A last scan spells the phrases in such buckets and counts them exactly, so a
rare phrase in the bucket of a frequent one costs some counting and changes no result. That scan has a map of
smaller buckets, as the share of rare phrases that it counts grows with the number of frequent ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import slices
from tessera.llm.often import BLOCKS, buckets, frequent_maps, hash_blocks, marked
from tessera.operators.aggregates import top_k_per_group
from tessera.sources.tables import read_table
from tessera.workspace import fresh_folder, stored

SHARDS = 2
MIN_COUNT = 10
LONGEST = 3
#: Phrases returned for each language, and the share (in percent) of a phrase's places inside a longer one that makes it redundant.
TOP, INSIDE = 2000, 50
BUCKET_BITS = 24
#: Each bucket is cut into 2**3 for the last scan, whose map has one bit for each instead of a step.
FINER_BITS = 3
#: Text whose phrases are combined before they leave a task.
SLICE_BYTES = 3 << 20
#: Tasks that add up the hashes of a round.
MERGE_TASKS = 64
NEVER = 255

#: For each byte: 0 within words, 1 between words, 2 between pieces.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


# ---------------------------------------------------------------- words and hashes


class Words(NamedTuple):
    """The words of some texts in order: their bytes, and for each word its place, piece and language."""

    raw: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    names: pa.Array


def words_of(langs: pa.Array, texts: pa.Array) -> Words:
    parts = texts.cast(pa.binary()).to_pylist()
    raw = LOWER[np.frombuffer(b"\n".join(parts), np.uint8)]
    kinds = KINDS[raw]
    inside = np.concatenate(([False], kinds == 0, [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    doc = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
    names = langs.dictionary_encode()
    return Words(raw, inside[1:-1], starts, ends, piece, names.indices.to_numpy()[doc], names.dictionary)


def powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def phrase_hashes(words: Words) -> Iterator[np.ndarray]:
    """For one word, two words and so on: hashes of the phrases from each word on."""
    up, down = powers(BASE, len(words.raw) + 1), powers(BASE_INVERSE, len(words.raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.raw * up[:-1])))
    # A text's hash is the sum of its bytes times powers of the base, so hashes of longer phrases follow from shorter ones.
    single, size = (sums[words.ends] - sums[words.starts]) * down[words.starts], up[words.ends - words.starts]
    salt = np.array([xxhash.xxh64_intdigest(name) for name in words.names.to_pylist()], np.uint64)[words.lang]
    hashes, power = single, size
    for width in range(1, LONGEST + 1):
        mixed = (hashes ^ (hashes >> np.uint64(29)) ^ salt[: len(hashes)]) * BASE
        mixed = (mixed ^ (mixed >> np.uint64(32))) * BASE
        yield mixed
        if width < LONGEST:
            hashes = hashes[:-1] + power[:-1] * (np.uint64(32) + BASE * single[width:])
            power = power[:-1] * BASE * size[width:]


def phrases_from(words: Words, step: int, since: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases' hashes, and the steps they are active from.

    ``since[k]`` has the step in which each bucket came to hold a frequent phrase of ``k + 1`` words.
    """
    active = np.zeros(len(words.starts), np.uint8)
    for width, hashes in enumerate(phrase_hashes(words), 1):
        yield hashes, active
        if width < LONGEST:
            ready = since[width - 1][buckets(hashes, len(since[0]).bit_length() - 1)]
            ready[active > step] = NEVER
            active = np.maximum(ready[:-1], ready[1:])
            active[words.piece[:-width] != words.piece[width:]] = NEVER


# ---------------------------------------------------------------- scans


def scan_shard(docs: DataFrame, step: int, shards: int, since: Broadcast, min_count: int) -> DataFrame:
    """Hashes of all phrases that step ``step`` has to count in one shard of ``docs(lang, text)``."""
    room, bits = SLICE_BYTES, BUCKET_BITS + FINER_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", room):
            words = words_of(part.column("lang"), part.column("text"))
            for width, (hashes, active) in enumerate(phrases_from(words, step, since.value) if len(words.starts) else (), 1):
                yield hash_blocks(width, hashes[(active <= step) & (active > step - shards)], min_count, bits)

    return docs.select("lang", "text").mapInArrow(run, BLOCKS)


def count_slice(words: Words, frequent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` of the phrases in frequent buckets, and of all words together as an empty phrase."""
    totals = np.bincount(words.lang, minlength=len(words.names))
    yield pa.RecordBatch.from_pydict({"lang": words.names, "phrase": pa.array([""] * len(totals)), "n": totals})
    if not len(words.starts):
        return
    offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts))).astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.raw[words.inside])).dictionary_encode()
    word = spelled.indices.to_numpy().astype(np.int64)
    shorter = words.lang.astype(np.int64)  # numbers of the phrases without their last word
    counted = np.ones(len(word) + 1, bool)
    for width, hashes in enumerate(phrase_hashes(words), 1):
        # Both phrases that are one word shorter must be counted too, and all words be of one piece.
        counted = counted[:-1] & counted[1:] & (words.piece[: len(hashes)] == words.piece[width - 1 :])
        counted &= marked(frequent[width - 1], hashes, (8 * len(frequent[0])).bit_length() - 1)
        at = np.flatnonzero(counted)
        ids, unique = pd.factorize(shorter[at] * len(spelled.dictionary) + word[at + width - 1])
        place = np.zeros(len(unique), np.int64)
        place[ids] = at
        phrase = [spelled.dictionary.take(pa.array(word[place + n])) for n in range(width)]
        columns = {"lang": words.names.take(pa.array(words.lang[place])), "phrase": pc.binary_join_element_wise(*phrase, " ")}
        yield pa.RecordBatch.from_pydict({**columns, "n": np.bincount(ids, minlength=len(unique))})
        shorter = np.zeros(len(word), np.int64)
        shorter[at] = ids


def count_phrases(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Exact counts ``(lang, phrase, n)`` of all phrases in frequent buckets."""
    room = SLICE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", room):
            yield from count_slice(words_of(part.column("lang"), part.column("text")), frequent.value)

    return docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def words_in(phrase: str) -> Column:
    return F.length(phrase) - F.length(F.translate(phrase, " ", "")) + 1


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Words of each language ``(lang, n)``, and all phrases found at least ``min_count`` times ``(lang, phrase, n)``.

    ``docs`` has the columns ``lang``, ``text`` and ``shard``, a number below ``shards``.
    """
    spark = docs.sparkSession
    folder, table = fresh_folder(spark, "phrases"), f"phrases_{uuid.uuid4().hex}"
    since = [np.full(1 << BUCKET_BITS, NEVER, np.uint8) for _ in range(LONGEST)]
    finer = [np.zeros(1 << BUCKET_BITS + FINER_BITS - 3, np.uint8) for _ in range(LONGEST)]
    step, end = 0, shards
    while step < end:
        known = spark.sparkContext.broadcast(since)
        scan = scan_shard(docs.where(F.col("shard") == step % shards), step, shards, known, min_count)
        writer = scan.withColumn("step", F.lit(step)).write.mode("append").partitionBy("step")
        writer.bucketBy(MERGE_TASKS, "range").option("path", f"{folder}/hashes").saveAsTable(table)
        known.destroy()
        step += 1
        last_round = spark.table(table).where(F.col("step") >= step - shards).drop("step")
        for width, frequent in frequent_maps(last_round, min_count, BUCKET_BITS + FINER_BITS):
            finer[width - 1] |= np.packbits(frequent)
            new = frequent.reshape(-1, 1 << FINER_BITS).any(axis=1) & (since[width - 1] == NEVER)
            since[width - 1][new] = step
            if width < LONGEST and new.any():
                end = step + shards
    spark.sql(f"DROP TABLE {table}")  # its files stay
    known = spark.sparkContext.broadcast(finer)
    counts = stored(count_phrases(docs, known).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    known.destroy()
    return counts.where("phrase = '' AND n > 0").select("lang", "n"), counts.where("phrase <> ''")


# ---------------------------------------------------------------- scores


def score() -> Column:
    """a * a / (l * r) in whole millionths, exact for counts of up to 15 digits."""
    wide = "CAST({} AS DECIMAL(15,0))".format
    return F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", shard: Column | None = None, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two and three words in each language whose parts are found together most of the time.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest joint, ``n`` all words of the language;
    ``score`` is a * a / (l * r) in millionths. A phrase is left out if at least ``INSIDE`` percent of its
    places lie inside one longer frequent phrase. NULL and empty texts have no words, NULL languages count as ``und``.

    Rows with equal values of ``shard`` are scanned together, by default those with equal texts. For a table
    in many files, ``_metadata.file_path`` lets a scan read only its own files.
    """
    place = F.pmod(F.xxhash64(F.col(text) if shard is None else shard), F.lit(SHARDS))
    sizes, frequent = phrase_counts(docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"), place.alias("shard")), min_count)
    found = frequent.withColumn("words", words_in("phrase")).where("words > 1").withColumnRenamed("n", "a")
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns(
        {"_left": F.expr("substring_index(phrase, ' ', k)"), "_right": F.expr("substring_index(phrase, ' ', k - words)")}
    )
    scored = cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]).withColumn("score", score())
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    both = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    around = found.where("words > 2").select("lang", F.explode(both).alias("phrase"), F.col("a").alias("longer"))
    held = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = weakest.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < INSIDE * F.col("a")))
    listed = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(listed, ["lang"], top, [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"), shard=F.col("_metadata.file_path"))
