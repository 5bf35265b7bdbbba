"""Repeated passages by a distributed merge sort of text suffixes.

Any passage of ``length`` bytes that occurs twice has the same anchor in both places: the
position with the smallest hash among its first half. So only suffixes at anchors are sorted,
and of those only the ones whose first half-length bytes occur elsewhere. Tasks write them as
sorted runs, each suffix as the length of the prefix it shares with the one before plus the
rest. Runs whose suffixes begin alike meet in one task and are merged by a loser tree that
remembers shared prefix lengths and never compares those bytes again. In the merged order,
passages that agree after the anchor are neighbours, and a hash of what stands before it
settles which passages are equal.

A beginning with very many suffixes would not fit into one task. Its passages are counted by
hash instead: suffixes with the same surroundings are taken together first, and counts are
added up before and after the shuffle, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import slices
from tessera.sources.tables import read_table

LENGTH = 400
#: Bytes of suffixes that a task sorts at once; more make further runs.
RUN_BYTES = 16 << 20
#: Tasks' worth of merging per shuffle partition.
PARTS_PER_PARTITION = 4
#: Merged suffixes compared at once, cut only where two neighbours begin differently.
BLOCK_ROWS = 50_000
#: Suffixes with the same first half-length that are merged at most; passages of larger groups are counted.
MERGED_ROWS = 50_000

_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and last start of the passages that each one stands for."""
    starts, width = len(data) - length + 1, length // 2
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    count = starts + width - 1
    grams = np.ndarray((count,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    keys = ((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) & ~_LOW | np.arange(count, dtype=np.uint64)
    blocks = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
    blocks[:count] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & _LOW
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first].astype(np.int64), first, np.append(first[1:], starts) - 1


def _rows(docs: DataFrame, text: str) -> DataFrame:
    """Texts with a two-part name that repeated and NULL ids share only if the texts are equal."""
    return docs.withColumn("_text", F.encode(F.coalesce(text, F.lit("")), "UTF-8")).withColumn("_hash", F.xxhash64("_text"))


def anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """``(_id, _hash, at, first, last, head)``: every anchor, with the hash of the half-length that follows."""
    names = ["_id", "_hash", "at", "first", "last", "head"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            columns: list[list[np.ndarray]] = [[] for _ in names]
            for own, text_hash, data in zip(*(part.column(c).to_pylist() for c in ("_id", "_hash", "_text")), strict=True):
                at, first, last = anchors(data, length)
                heads = np.array([xxhash.xxh64_intdigest(data[p : p + length // 2]) for p in at.tolist()], np.uint64).view(np.int64)
                for column, values in zip(columns, (np.full(len(at), own), np.full(len(at), text_hash), at, first, last, heads), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], names)

    return texts.select("_id", "_hash", "_text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


class Suffix(NamedTuple):
    """A suffix at an anchor, what stands before it, and where it is."""

    body: bytes
    before: bytes
    own: int
    text_hash: int
    at: int
    first: int
    last: int


def shared(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two texts known to agree up to ``start``."""
    end = min(len(a), len(b))
    while start < end:
        stop = min(start + 32, end)
        if a[start:stop] != b[start:stop]:
            while a[start] == b[start]:
                start += 1
            return start
        start = stop
    return end


_RUN = "part int, shares binary, rests binary, sizes binary, befores binary, before_sizes binary, places binary"


def pack_run(part: int, run: list[Suffix]) -> tuple:
    """A sorted run, front-coded: each suffix as its prefix shared with the one before and the rest."""
    run.sort()
    shares = [0, *(shared(a.body, b.body, 0) for a, b in zip(run, run[1:]))]
    rests = [s.body[n:] for s, n in zip(run, shares, strict=True)]
    return (
        part,
        np.array(shares, np.int32).tobytes(),
        b"".join(rests),
        np.array([len(r) for r in rests], np.int32).tobytes(),
        b"".join(s.before for s in run),
        np.array([len(s.before) for s in run], np.int32).tobytes(),
        np.array([s[2:] for s in run], np.int64).tobytes(),
    )


def unpack_run(row: dict) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a packed run in order, each with the length of the prefix it shares with the last."""
    places = np.frombuffer(row["places"], np.int64).reshape(-1, 5).tolist()
    body, at, before_at = b"", 0, 0
    sizes = (np.frombuffer(row[c], np.int32).tolist() for c in ("shares", "sizes", "before_sizes"))
    for share, size, before, place in zip(*sizes, places, strict=True):
        body = body[:share] + row["rests"][at : at + size]
        yield share, Suffix(body, row["befores"][before_at : before_at + before], *place)
        at, before_at = at + size, before_at + before


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs, giving each suffix with the length of the prefix it shares with the last one.

    A loser tree. Every run's next suffix waits with the length it shares with the one that
    beat it; the longer share wins unseen, and equal shares are compared from there on.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    current: list[Suffix | None] = [None] * count
    share = [-1] * count  # -1: the run is used up

    def step(run: int) -> None:
        share[run], current[run] = next(runs[run], (-1, None)) if run < len(runs) else (-1, None)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share is from now on with the winner."""
        if share[a] != share[b]:
            return (a, b) if share[a] > share[b] else (b, a)
        if share[a] < 0:
            return a, b
        x, y = current[a].body, current[b].body
        same = shared(x, y, share[a])
        won, lost = (a, b) if x[same:] <= y[same:] else (b, a)
        share[lost] = same
        return won, lost

    losers, winners = [0] * count, [0] * (2 * count)
    for run in range(count):
        step(run)
        winners[count + run] = run
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while current[best] is not None:
        yield share[best], current[best]
        step(best)
        node = (count + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_passages(merged: list[tuple[int, Suffix]], length: int) -> np.ndarray:
    """``(own, text_hash, start, end)`` rows: the bytes of passages that occur twice in ``merged``.

    A passage starts some bytes before its anchor. Those with the same distance are equal if
    their suffixes share the rest of the passage and the bytes before the anchors are equal.
    """
    share = np.array([n for n, _ in merged])
    place = np.array([s[2:] for _, s in merged], np.int64)
    nearest, farthest = place[:, 2] - place[:, 4], place[:, 2] - place[:, 3]
    before = np.zeros((len(merged), int(farthest.max()) + 1), np.uint8)
    for row, (_, s) in zip(before, merged, strict=True):
        row[1 : len(s.before) + 1] = np.frombuffer(s.before, np.uint8)[::-1]
    hashes = np.zeros(len(merged), np.uint64)
    low, high = np.full(len(merged), length), np.full(len(merged), -1)
    for back in range(before.shape[1]):
        hashes = (hashes ^ before[:, back]) * np.uint64(0x100000001B3)
        hashes ^= hashes >> np.uint64(31)
        rows = np.flatnonzero((nearest <= back) & (back <= farthest))
        group = np.cumsum(share < length - back).astype(np.uint64)
        keys = hashes[rows] ^ (group[rows] * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = rows[order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]] if len(rows) > 1 else rows[:0]
        low[twice] = np.minimum(low[twice], back)
        high[twice] = back
    found = high >= 0
    return np.column_stack((place[:, :2], place[:, 2] - high, place[:, 2] - low + length))[found]


def counted_passages(found: DataFrame, length: int) -> DataFrame:
    """``(_id, _hash, start, end)`` like ``repeats``, of the ``crowded`` anchors of ``found``, by counting passages."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], dict[int, tuple]]]:
        for part in slices(batches, "_text"):
            places, contexts = [], {}
            for row in part.to_pylist():
                data = row["_text"]
                for a in row["anchors"]:
                    at, first, last = a["at"], a["first"], a["last"]
                    window = data[first : at + length]
                    context = xxhash.xxh3_64_intdigest(b"%d %d " % (at - first, at - last) + window) - (1 << 63)
                    places.append({"_id": row["_id"], "_hash": row["_hash"], "at": at, "context": context})
                    seen = contexts[context][-1] if context in contexts else 0
                    contexts[context] = (a["head"], window, at - first, last - first + 1, seen + 1)
            yield places, contexts

    def to_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("_id", "_hash", "at", "context")])
        for places, _ in surroundings(batches):
            yield pa.RecordBatch.from_pylist(places, schema)

    def to_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["head", "passage", "context", "back", "n"]
        for _, contexts in surroundings(batches):
            for context, (head, window, before, starts, n) in contexts.items():
                hashes = np.array([xxhash.xxh3_64_intdigest(window[i : i + length]) for i in range(starts)], np.uint64).view(np.int64)
                same = [np.full(starts, v, np.int64) for v in (head, context, n)]
                columns = [same[0], hashes, same[1], before - np.arange(starts), same[2]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    found = found.withColumn("anchors", F.filter("anchors", lambda a: a["crowded"])).where(F.size("anchors") > 0)
    passages = found.mapInArrow(to_passages, "head long, passage long, context long, back long, n long")
    twice = passages.groupBy("head", "passage").agg(F.sum("n").alias("n")).where("n > 1").select("head", "passage")
    # The first and the last repeated passage around an anchor overlap, so they cover all between them.
    reach = passages.join(twice, ["head", "passage"], "left_semi").groupBy("context").agg(F.min("back").alias("low"), F.max("back").alias("high"))
    places = found.mapInArrow(to_places, "_id long, _hash long, at long, context long")
    return places.join(reach, "context").select("_id", "_hash", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))


def repeats(texts: DataFrame, length: int = LENGTH, merged_rows: int = MERGED_ROWS) -> DataFrame:
    """``(_id, _hash, start, end)``: stretches of passages of ``length`` bytes that start anywhere else too."""
    table = anchor_table(texts, length)
    heads = table.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head", (F.col("n") > merged_rows).alias("crowded"))
    wanted = table.join(heads, "head").groupBy("_id", "_hash").agg(F.collect_set(F.struct("at", "first", "last", "head", "crowded")).alias("anchors"))
    parts = PARTS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [name.split()[0] for name in _RUN.split(", ")]

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[Suffix]] = {}
        held = 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(fields, pack_run(k, run), strict=True)) for k, run in runs.items()], schema)

        schema = pa.schema([("part", pa.int32()), *((f, pa.binary()) for f in fields[1:])])
        for part in slices(batches, "_text"):
            for row in part.to_pylist():
                data = row["_text"]
                for a in row["anchors"]:
                    if a["crowded"]:
                        continue
                    at, first = a["at"], a["first"]
                    suffix = Suffix(data[at : at + length], data[first:at], row["_id"], row["_hash"], at, first, a["last"])
                    runs.setdefault(a["head"] % parts, []).append(suffix)
                    held += length + at - first + 300
                    if held > RUN_BYTES * 4:
                        yield packed()
                        runs, held = {}, 0
        if runs:
            yield packed()

    def merged_parts(table: pa.Table) -> pa.Table:
        found, block = [], []
        for share, suffix in merge_runs([unpack_run(row) for row in table.to_pylist()]):
            if len(block) >= BLOCK_ROWS and share < length // 2:
                found.append(repeated_passages(block, length))
                block = []
            block.append((share, suffix))
        found.append(repeated_passages(block, length))
        return pa.table(dict(zip(["_id", "_hash", "start", "end"], np.concatenate(found).T.copy(), strict=True)))

    # All columns of ``texts`` stay in, so that a later join on the same keys reuses this shuffle of the texts.
    found = texts.join(wanted, ["_id", "_hash"]).select(*texts.columns, "anchors")
    merged = found.mapInArrow(to_runs, _RUN).groupBy("part").applyInArrow(merged_parts, "_id long, _hash long, start long, end long")
    return merged.unionByName(counted_passages(found, length))


def without_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", merged_rows: int = MERGED_ROWS) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` of every row: the removed stretches and the bytes left.

    Removed is each byte of a UTF-8 text covered by a passage of ``length`` bytes that also
    starts somewhere else, in the same text or another; first occurrences go too. NULL text
    counts as empty, and a repeated row is another occurrence of its text.
    """
    texts = _rows(docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(doc_id).alias("_id"), F.col(text).alias("_in")), "_in").select("_doc", "_id", "_hash", "_text")
    found = repeats(texts, length, merged_rows).groupBy("_id", "_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in slices(batches, "_text"):
            spans, kept = [], []
            for data, stretches in zip(part.column("_text").to_pylist(), part.column("found").to_pylist(), strict=True):
                own: list[dict] = []
                for s in stretches or []:
                    if own and s["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], s["end"])
                    else:
                        own.append(dict(s))
                edges = [0, *(e for s in own for e in (s["start"], s["end"])), len(data)]
                spans.append(own)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pa.array([len(t) for t in part.column("_text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("_doc"), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], [doc_id, "n_bytes", "spans", "kept"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return texts.join(found, ["_id", "_hash"], "left").select("_doc", "_text", "found").mapInArrow(
        cut, f"{doc_id} {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from and left of every document once repeated 400-byte passages go."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
