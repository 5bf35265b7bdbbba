"""Near-duplicate paragraphs and passages across documents.

Whole paragraphs are compared by MinHash banding, exact Jaccard and components. Passages
inside longer text, or spread over short lines, are found by the runs of words they share.

Equal paragraphs are collapsed first. Each distinct one gets MinHash values over its five-word
shingles, cut into bands; paragraphs that agree on a band are candidates. Tasks search the members of
a band outwards from one to the next, and return one link for each member they reach, not one for each
pair that is alike. Removals are decided per connected component: its first paragraph stays.

For passages a document is one sequence of words. Of every few runs of ``MIN_WORDS`` words in a
row the one with the smallest hash is looked up in all documents. The choice depends on the
words alone, so two copies of a passage choose the same runs, whatever stands around them. A map of
hash buckets, made first, keeps most runs that occur once from leaving their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import slices
from tessera.llm.often import BLOCKS, frequent_buckets, hash_blocks, marked
from tessera.operators.components import components
from tessera.sources.tables import read_table
from tessera.workspace import stored

#: Shorter paragraphs are left alone: headings, greetings and licence lines repeat by nature.
MIN_WORDS = 20
SIMILARITY = 0.8
#: Share of pairs at the threshold that banding must find.
RECALL = 0.995
ROWS_PER_BAND = 4
#: Members of a band that are searched together; those of a larger band are split, and each two parts searched.
MAX_MEMBERS = 2000
#: Members of small bands that share a task's group.
GROUP_ROWS = 20_000
#: One of so many neighbouring runs of words is looked up: any 24 words in a row hold one.
RUNS_PER_CHOICE = 5
#: Words between repeated runs that still belong to the passage: a changed word and the runs not chosen beside it.
MAX_GAP = 2 * (RUNS_PER_CHOICE - 1) + 1
#: Size of the map that tells which runs may occur twice: 2**27 bits.
RUN_BITS = 27


def bands_for(similarity: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """Bands of ``rows`` MinHash values needed to find pairs of ``similarity`` with ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def hashed_words(lines: list[list[bytes]]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word) for line in lines for word in line), np.uint64, sum(map(len, lines)))


def five_word_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each word on; the last four start no such shingle."""
    out = np.zeros(max(len(words) - 4, 0), np.uint64)
    for n in range(5 if len(out) else 0):
        out = (out ^ (out >> np.uint64(31)) ^ words[n : n + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(32))


def paragraphs(text: bytes) -> Iterator[tuple[int, int, list[bytes]]]:
    """First line, last line and words of each paragraph of at least ``MIN_WORDS`` words.

    A line of that many words is a paragraph; the shorter lines between two such lines are one together.
    """
    first, short = 0, []
    number = -1
    for number, line in enumerate(text.split(b"\n")):
        words = line.split()
        if len(words) < MIN_WORDS:
            short += words
            continue
        if len(short) >= MIN_WORDS:
            yield first, number - 1, short
        yield number, number, words
        first, short = number + 1, []
    if len(short) >= MIN_WORDS:
        yield first, number, short


def band_values(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int) -> np.ndarray:
    """One number per band of MinHash values, for each range of ``shingles``."""
    rng = np.random.default_rng(1)
    odd = rng.integers(1 << 62, size=bands * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.zeros((len(starts), bands), np.uint64)
    ranges = np.column_stack((starts, ends)).ravel()
    values = np.zeros(len(shingles) + 1, np.uint64)  # one more, as the last range may end there
    for n, factor in enumerate(odd):
        np.multiply(shingles, factor, out=values[:-1])
        least = np.minimum.reduceat(values, ranges)[::2]
        band = n // ROWS_PER_BAND
        found[:, band] = (found[:, band] ^ (least >> np.uint64(7)) ^ np.uint64(band)) * np.uint64(0x9E3779B97F4A7C15)
    return found


def lists_of(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(values.view(np.int64)))


def paragraph_table(texts: DataFrame, bands: int = 0) -> DataFrame:
    """``(_row, _line, _last, _key, ...)`` of the paragraphs of ``texts(_row, _text)``; equal ones share ``_key``.

    The last column is ``bands``, their MinHash bands, or without a number of bands ``_shingles``,
    the distinct hashes of their five-word shingles.
    """
    names = ["_row", "_line", "_last", "_key", "bands" if bands else "_shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            texts = zip(part.column("_row").to_pylist(), part.column("_text").to_pylist(), strict=True)
            found = [(row, *paragraph) for row, text in texts for paragraph in paragraphs(text)]
            if not found:
                continue
            rows, first, last, words = zip(*found, strict=True)
            ends = np.cumsum([len(w) for w in words])
            starts = np.concatenate(([0], ends[:-1]))
            shingles = five_word_hashes(hashed_words(words))
            if bands:
                lists = lists_of(band_values(shingles, starts, ends - 4, bands).ravel(), np.full(len(rows), bands))
            else:
                own = [np.unique(shingles[s : e - 4]) for s, e in zip(starts, ends, strict=True)]
                lists = lists_of(np.concatenate(own), np.array([len(o) for o in own]))
            keys = pa.array([xxhash.xxh3_128_digest(b" ".join(w)) for w in words], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()), keys, lists], names)

    return texts.mapInArrow(run, f"_row long, _line int, _last int, _key binary, {names[-1]} array<long>")


def rows_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(_row, _doc, _text)``: a hash of id and text, the id, and the lower-cased text in UTF-8."""
    lower = F.encode(F.lower(F.coalesce(text, F.lit(""))), "UTF-8")
    return docs.select(F.xxhash64(doc_id, text).alias("_row"), F.col(doc_id).alias("_doc"), lower.alias("_text"))


def spanning_links(bands: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Rows and the rows linked to them, just enough to connect all that are alike within a band.

    Rows with the same number in ``bands`` stand together; ``shingles`` holds ``sizes`` distinct hashes of each.
    """
    _, shingles = np.unique(shingles, return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    wanted = np.zeros(len(shingles), np.int32)
    edges = np.flatnonzero(np.diff(bands, prepend=bands[0] - 1, append=bands[-1] + 1))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        within, places = shingles[starts[first] : ends[last - 1]], starts[first:last] - starts[first]
        apart = np.ones(last - first, bool)
        while apart.any():
            reached = [int(apart.argmax())]
            apart[reached] = False
            for row in reached:
                if not apart.any():
                    break
                own = shingles[starts[first + row] : ends[first + row]]
                wanted[own] = 1
                common = np.add.reduceat(wanted[within], places)
                wanted[own] = 0
                found = np.flatnonzero(apart & (common / (sizes[first:last] + len(own) - common) >= similarity))
                if len(found):
                    yield first + row, first + found
                    apart[found] = False
                    reached.extend(found.tolist())


def links_in_bands(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all paragraphs alike within a band, from ``members(bucket, _key, n)``, ``n`` to a band."""
    parts = F.ceil(2 * F.col("n") / MAX_MEMBERS)
    split = members.withColumn("parts", F.when(F.col("n") > MAX_MEMBERS, parts).otherwise(1)).withColumn("part", F.expr("pmod(xxhash64(_key), parts)"))
    pairs = split.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("parts = 1 OR part <> other")
    placed = pairs.select("_key", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("band"))
    groups = members.count() // GROUP_ROWS + 1

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("band").combine_chunks()
        keys, lists = group.column("_key"), group.column("_shingles")
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        found = list(spanning_links(group.column("band").to_numpy(), sizes, pc.list_flatten(lists).to_numpy(), similarity))
        a = np.repeat([row for row, _ in found], [len(rows) for _, rows in found]).astype(np.int64)
        b = np.concatenate([np.zeros(0, np.int64), *(rows for _, rows in found)])
        return pa.table({"a": keys.take(pa.array(a)), "b": keys.take(pa.array(b))})

    rows = placed.join(shingles, "_key").select(F.pmod("band", F.lit(groups)).alias("group"), "band", "_key", "_shingles")
    return rows.groupBy("group").applyInArrow(search, "a binary, b binary")


def repeated_paragraphs(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, paragraph, last_line, first_doc_id, first_paragraph, removed)`` of every paragraph with a near copy.

    Paragraphs are numbered by their first line, from 0. All but the first of each group, by document and
    line, are ``removed``; NULL ids come first, and documents with equal ids are told apart by their texts.
    Rows with the same id and text are one document: all of them are reported, with the same verdict.
    Texts that are NULL, empty or under ``MIN_WORDS`` words give no rows.
    """
    rows = rows_of(docs, doc_id, text)
    texts = rows.select("_row", "_text")
    placed = stored(paragraph_table(texts, bands_for(similarity, recall)))
    banded = placed.select("_key", "bands").distinct().select("_key", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket"))
    # Only candidates are compared; the others' shingles never leave their task while the list of candidates is small.
    wanted = paragraph_table(texts).select("_key", "_shingles").join(stored(members.select("_key").distinct()), "_key", "left_semi")
    shingles = wanted.groupBy("_key").agg(F.first("_shingles").alias("_shingles"))
    links = links_in_bands(members, shingles, similarity)
    groups = components(links)
    grouped = placed.join(groups.select(F.col("node").alias("_key"), "component"), "_key", "left").select(
        "_row", "_line", "_last", F.coalesce("component", "_key").alias("component")
    )
    again = grouped.join(grouped.groupBy("component").agg(F.count("*").alias("n")).where("n > 1"), "component", "left_semi")
    named = again.join(rows.select("_row", "_doc").distinct(), "_row").select("component", "_last", F.struct("_doc", "_row", "_line").alias("place"))
    firsts = named.groupBy("component").agg(F.min("place").alias("first"))
    return named.join(firsts, "component").select(
        F.col("place._doc").alias(doc_id),
        F.col("place._line").alias("paragraph"),
        F.col("_last").alias("last_line"),
        F.col("first._doc").alias(f"first_{doc_id}"),
        F.col("first._line").alias("first_paragraph"),
        (F.col("place") != F.col("first")).alias("removed"),
    )


def chosen_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``MIN_WORDS`` words to look up, from the hashes of all words."""
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def wider(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
        count = min(len(left), len(right) - apart)
        mixed = (left[:count] ^ (left[:count] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right[apart : apart + count]
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    runs, width = words, 1
    for bit in f"{MIN_WORDS:b}"[1:]:
        runs, width = wider(runs, runs, width), 2 * width
        if bit == "1":
            runs, width = wider(runs, words, width), width + 1
    near = np.lib.stride_tricks.sliding_window_view(runs, min(RUNS_PER_CHOICE, len(runs)))
    at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return at, runs[at]


def repeated_buckets(texts: DataFrame) -> np.ndarray:
    """Bits of the hash buckets that hold a run chosen twice or more in ``texts(_text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            runs = [chosen_runs(hashed_words([data.split()]))[1] for data in part.column("_text").to_pylist()]
            yield hash_blocks(0, np.concatenate(runs), 2, RUN_BITS)

    found = frequent_buckets(texts.select("_text").mapInArrow(run, BLOCKS), 2, RUN_BITS)
    return np.packbits(found.get(0, np.zeros(1 << RUN_BITS, bool)))


def run_table(texts: DataFrame, repeated: Broadcast) -> DataFrame:
    """``(_row, _doc, run, at, line)`` of the chosen runs of ``texts(_row, _doc, _text)`` in repeated buckets: hash, first word and its line."""
    names = ["_row", "_doc", "run", "at", "line"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            columns: list[list[np.ndarray]] = [[] for _ in range(4)]
            for number, data in enumerate(part.column("_text").to_pylist()):
                lines = [line.split() for line in data.split(b"\n")]
                at, runs = chosen_runs(hashed_words(lines))
                again = marked(repeated.value, runs, RUN_BITS)
                at, runs = at[again], runs[again]
                line = np.searchsorted(np.cumsum([len(line) for line in lines]), at, side="right")
                for column, values in zip(columns, (np.full(len(at), number), runs.view(np.int64), at, line), strict=True):
                    column.append(values)
            number, *rest = (pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, (np.int64, np.int64, np.int32, np.int32), strict=True))
            yield pa.RecordBatch.from_arrays([part.column("_row").take(number), part.column("_doc").take(number), *rest], names)

    kind = texts.schema["_doc"].dataType.simpleString()
    return texts.select("_row", "_doc", "_text").mapInArrow(run, f"_row long, _doc {kind}, run long, at int, line int")


def repeated_stretches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, paragraph, first_doc_id, first_paragraph, removed, start_word, end_word)`` of repeated passages.

    Every passage of 24 words or more that occurs twice is found, wherever its lines begin and
    end, and so is every passage of 50 words with one of them changed; nothing under
    ``MIN_WORDS`` words is reported. Words are numbered from 0 over the whole document, and up to 4 at
    either end of a passage may be missing from the stretch. The first occurrence, by document
    and word, is not ``removed``; a stretch of which only a part occurred before is cut there.
    """
    rows = rows_of(docs, doc_id, text)
    repeated = rows.sparkSession.sparkContext.broadcast(repeated_buckets(rows))
    runs = stored(run_table(rows, repeated))
    repeated.destroy()
    again = runs.select("run", "_row", F.struct("_doc", "_row", "at", "line").alias("place"))
    firsts = again.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = again.join(firsts, "run").select("place.*", "first", (F.col("place") != F.col("first")).alias("removed"))
    order = Window.partitionBy("_row").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(order) > MIN_WORDS + MAX_GAP, F.lit(False))
    turned = F.coalesce(F.col("removed") != F.lag("removed").over(order), F.lit(False))
    numbered = marked.withColumn("_cut", (apart | turned).cast("int")).withColumn("_piece", F.sum("_cut").over(order))
    pieces = numbered.groupBy("_row", "_piece").agg(F.min(F.struct("at", "line", "_doc", "first", "removed")).alias("p"), F.max("at").alias("_last"))
    return pieces.select(
        F.col("p._doc").alias(doc_id),
        F.col("p.line").alias("paragraph"),
        F.col("p.first._doc").alias(f"first_{doc_id}"),
        F.col("p.first.line").alias("first_paragraph"),
        F.col("p.removed").alias("removed"),
        F.col("p.at").alias("start_word"),
        (F.col("_last") + MIN_WORDS).alias("end_word"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs and passages that occur in nearly the same words more than once, over all documents.

    Rows of whole paragraphs have no ``start_word`` and ``end_word``. A passage may lie in
    paragraphs that are reported too.
    """
    docs = read_table(spark, data_dir, "documents")
    return repeated_paragraphs(docs).unionByName(repeated_stretches(docs), allowMissingColumns=True)
