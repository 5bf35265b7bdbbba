"""Best products of a factor model for each user, leaving out those the user has already.

Users are dealt to blocks, and each block meets all products, longest factors first. No product
can score more than the lengths of both factors multiplied, so a user is compared with further products only
while these could still enter the user's list; the result is the same as if all pairs had been scored.
A task group holds the factors and known products of one block of users and reads the products in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Users in a block, and users and products scored at once, so that scores stay in a core's cache; the first time there are fewer products.
USERS = 1 << 15
ROWS = 1 << 8
STEP = 1 << 11
FIRST = 1 << 6
TINY = 1e-15
LEAST = np.finfo(np.float32).min
#: Room for rounding when a bound is compared with a score.
SLACK = 1.0001


class Lists:
    """The ``k`` best products so far of each user of a block; equal scores go to the smaller product."""

    def __init__(self, users: np.ndarray, factors: np.ndarray, owners: np.ndarray, known: np.ndarray, k: int):
        order = np.argsort(users)
        self.users, self.factors, self.k = users[order], factors[order], k
        self.lengths = np.sqrt((self.factors**2).sum(1)) * SLACK
        self.scores = np.full((len(users), k), -np.inf, np.float32)
        self.products = np.full((len(users), k), -1, np.int64)
        place = np.minimum(np.searchsorted(self.users, owners), len(users) - 1)
        there = self.users[place] == owners
        order = np.argsort(known[there], kind="stable")
        self.known, self.owners = known[there][order], place[there][order]

    def offer(self, products: np.ndarray, factors: np.ndarray) -> None:
        """Score ``products``, whose factors get no longer from one to the next."""
        able = np.flatnonzero(self.lengths * np.sqrt((factors[0] ** 2).sum()) >= self.scores[:, -1])
        if not len(able):
            return
        first = np.searchsorted(self.known, products, "left")
        n = np.searchsorted(self.known, products, "right") - first
        column = np.repeat(np.arange(len(products)), n)
        owner = self.owners[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(owner, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, len(able), ROWS):
            some = able[start : start + ROWS]
            scores = self.factors[some] @ factors.T
            near = slice(np.searchsorted(owner, some[0], "left"), np.searchsorted(owner, some[-1], "right"))
            row = np.searchsorted(some, owner[near])
            there = some[row] == owner[near]
            scores[row[there], column[near][there]] = -np.inf
            row, at = np.divmod(np.flatnonzero(scores >= np.maximum(self.scores[some, -1], LEAST)[:, None]), len(products))
            self.merge(some[row], products[at], scores[row, at])

    def merge(self, rows: np.ndarray, products: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(rows)
        row = np.concatenate([np.repeat(changed, self.k), rows])
        product = np.concatenate([self.products[changed].ravel(), products])
        score = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((product, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.scores[row[best], rank[best]] = score[order][best]
        self.products[row[best], rank[best]] = product[order][best]

    def table(self) -> pa.RecordBatch:
        row, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_pydict(
            {"user": self.users[row], "item": self.products[row, rank], "rank": (rank + 1).astype("i4"), "score": self.scores[row, rank].astype("f8")}
        )


def vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Factors as a matrix; values too small to show in a score become 0, as processors multiply them very slowly."""
    flat = rows["factors"].flatten().to_numpy()
    return np.where(np.abs(flat) < TINY, np.float32(0), flat).reshape(rows.num_rows, -1)


def lists_of_block(k: int):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, factors, owners, known, lists, offers = [], [], [], [], None, 0
        for batch in batches:
            own = batch.filter(batch["user"].is_valid())
            if own.num_rows:
                users.append(own["user"].to_numpy())
                factors.append(vectors(own))
                owners.append(np.repeat(users[-1], own["known"].value_lengths().to_numpy()))
                known.append(own["known"].flatten().to_numpy())
            offered = batch.filter(batch["item"].is_valid())
            if offered.num_rows and users:
                lists = lists or Lists(*map(np.concatenate, (users, factors, owners, known)), k)
                products, theirs = offered["item"].to_numpy(), vectors(offered)
                start = 0
                while start < len(products):
                    # The first few products fill the lists, so that most of the later ones are left out at once.
                    stop = start + min(STEP, offers + FIRST)
                    lists.offer(products[start:stop], theirs[start:stop])
                    offers, start = offers + stop - start, stop
        if lists:
            yield lists.table()

    return run


def best_unknown(users: DataFrame, products: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``(user, item, rank, score)``: the ``k`` products with the highest scores that are not in ``known(user, item)``.

    ``users`` and ``products`` are ``(id, features)`` as a fitted ALS model has them; a score is the product of both features.
    """
    # Some blocks more than memory asks for, so that few users keep several tasks busy too.
    blocks = users.count() // USERS + 8
    # Known products travel as one list for each user: many short rows would take longer than the scores.
    theirs = known.groupBy(F.col("user").cast("long").alias("user")).agg(F.collect_set(F.col("item").cast("long")).alias("known"))
    own = users.select(F.col("id").cast("long").alias("user"), F.col("features").alias("factors")).join(theirs, "user", "left").select(
        F.pmod(F.xxhash64("user"), F.lit(blocks)).cast("int").alias("block"), F.lit(None).cast("double").alias("length"),
        "user", F.lit(None).cast("long").alias("item"), "factors", F.coalesce("known", F.array().cast("array<long>")).alias("known"),
    )
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    offered = products.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), length.alias("length"),
        F.lit(None).cast("long").alias("user"), F.col("id").cast("long").alias("item"), F.col("features").alias("factors"), F.array().cast("array<long>").alias("known"),
    )
    # Users come first, then products from long to short.
    rows = own.unionByName(offered).repartition(2 * blocks, "block").sortWithinPartitions("block", F.col("length").desc_nulls_first(), "item")
    return rows.groupBy("block").applyInArrow(lists_of_block(k), "user long, item long, rank int, score double")
