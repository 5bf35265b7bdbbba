"""Titles liked by the same people: cosine similarity of titles over all users.

The titles are cut into blocks, and the scores of a block are packed into a few long rows, each with
the scores of many users. One task group compares two blocks and multiplies only the scores that a
user gave on both sides, so its work grows with the ratings that titles share and not with users
times titles. A group needs memory for the products of two blocks of titles and for one pack of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import min_support, top_k_per_group
from tessera.operators.ordering import numbered
from tessera.plans.ratings import MIN_RATINGS, load_movies, load_ratings, per_title
from tessera.workspace import stored

#: Titles in a block, users in a pack of scores, and products added up at once.
BLOCK = 4096
USERS = 1 << 17
PRODUCTS = 1 << 20
#: Similarities are ranked after rounding to this many decimals.
DECIMALS = 6


def title_scores(ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Each user's mean valid rating of each catalogued title that has at least ``min_ratings`` rows."""
    titles = min_support(per_title(ratings), "n", min_ratings).join(movies, "movieId", "left_semi").select("movieId")
    valid = ratings.where("rating IS NOT NULL AND NOT isnan(rating)").groupBy("userId", "movieId").agg(F.avg("rating").alias("score"))
    return valid.where("score <> 0").join(titles, "movieId")


def pack(scores: pa.Table) -> pa.Table:
    """One row for all ``scores`` of a group: lists of users in order, of places in the block, and of scores."""
    ordered = scores.sort_by("userId")
    whole = {name: pa.array([ordered[name].combine_chunks().to_numpy()]) for name in ("userId", "place", "score")}
    return pa.table({"block": scores["block"][:1], "slice": scores["slice"][:1]} | whole)


def add_products(products: np.ndarray, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> None:
    """Add to ``products`` what each user's scores in ``left`` give with the same user's in ``right``.

    Both sides are arrays of users, places and scores, ordered by user.
    """
    first = np.searchsorted(right[0], left[0], "left")
    shared = np.searchsorted(right[0], left[0], "right") - first
    rows = np.argsort(left[1], kind="stable")
    rows = rows[shared[rows] > 0]
    ends, width = np.cumsum(shared[rows]), products.shape[1]
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + PRODUCTS, "right")), start + 1)
        some, n = rows[start:stop], shared[rows[start:stop]]
        partner = np.repeat(first[some] - (ends[start:stop] - n - done), n) + np.arange(ends[stop - 1] - done)
        low, high = left[1][some[0]], left[1][some[-1]] + 1
        cell = np.repeat((left[1][some] - low).astype("i8") * width, n) + right[1][partner]
        sums = np.bincount(cell, np.repeat(left[2][some], n) * right[2][partner], (high - low) * width)
        products[low:high] += sums.reshape(-1, width)
        start = stop


def alike(cosines: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Places and values of the ``k`` largest cosines in each row, with all that rounding could make equal."""
    rank = max(cosines.shape[1] - k, 0)
    least = np.partition(cosines, rank, axis=1)[:, rank] - 10.0**-DECIMALS
    rows, columns = np.nonzero((cosines > 0) & (cosines >= least[:, None]))
    return rows, columns, cosines[rows, columns]


def compare_blocks(blocks: int, width: int, k: int):
    """Cosines of the titles of two blocks from their packs, ordered by slice and block; scores are shares of a title's length."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = (block.as_py() for block in key)
        products, before = np.zeros((width, width)), None
        for batch in batches:
            for row in range(batch.num_rows):
                block, part = batch["block"][row].as_py(), batch["slice"][row].as_py()
                scores = tuple(batch[name][row].values.to_numpy() for name in ("userId", "place", "score"))
                if one == other:
                    add_products(products, scores, scores)
                elif block == one:
                    before = part, scores
                elif before and before[0] == part:
                    add_products(products, before[1], scores)
        if one == other:
            np.fill_diagonal(products, 0)
        for a, b, cosines in [(one, other, products), (other, one, products.T)][: 1 + (one != other)]:
            for top in range(0, width, 256):
                rows, columns, values = alike(cosines[top : top + 256], k)
                yield pa.RecordBatch.from_pydict({"title": (rows + top) * blocks + a, "other": columns * blocks + b, "similarity": values})

    return run


def similar_titles(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Up to ``k`` titles most similar to each title, by cosine of all users' mean ratings."""
    scores = stored(title_scores(ratings, movies, min_ratings))
    lengths = scores.groupBy("movieId").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"))
    titles = stored(numbered(lengths, "movieId", "number"))
    count, slices = titles.count(), scores.select("userId").distinct().count() // USERS + 1
    blocks = count // BLOCK + 1
    # Titles are dealt to the blocks in turn, as neighbouring ids are often popular together.
    block, place = (F.col("number") % blocks).cast("int"), F.floor(F.col("number") / blocks).cast("int")
    placed = scores.join(titles, "movieId").select(
        block.alias("block"), F.pmod(F.xxhash64("userId"), F.lit(slices)).cast("int").alias("slice"), "userId", place.alias("place"), (F.col("score") / F.col("length")).alias("score")
    )
    packs = placed.groupBy("block", "slice").applyInArrow(pack, "block int, slice int, userId array<long>, place array<int>, score array<double>")
    dealt = packs.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), *packs.columns
    )
    # Little data can mean much work here, so every pair of blocks may have a task of its own.
    ordered = dealt.repartition(2 * blocks * blocks, "left", "right").sortWithinPartitions("left", "right", "slice", "block")
    near = ordered.groupBy("left", "right").applyInArrow(compare_blocks(blocks, count // blocks + 1, k), "title long, other long, similarity double")
    # Numbers follow the ids, so they break ties in the same way.
    best = top_k_per_group(near, ["title"], k, [F.round("similarity", DECIMALS).desc(), F.col("other")])
    named = best.join(titles.select(F.col("number").alias("title"), "movieId"), "title").join(
        titles.select(F.col("number").alias("other"), F.col("movieId").alias("similar_movieId")), "other"
    )
    catalogue = movies.select(F.col("movieId").alias("similar_movieId"), F.col("title").alias("similar_title"))
    return named.drop("title").join(catalogue, "similar_movieId").select("movieId", F.col("rank").cast("int").alias("rank"), "similar_movieId", "similar_title", "similarity")


def ratings_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title with at least 100 ratings, the ten titles most alike in who rated them and how."""
    return similar_titles(load_ratings(spark, data_dir), load_movies(spark, data_dir))


RATINGS_SIMILAR_TITLES_SQL = """
WITH titles AS (
  SELECT movieId FROM ratings WHERE movieId IN (SELECT movieId FROM movies) GROUP BY movieId HAVING count(*) >= 100
), s AS (
  SELECT userId, movieId, avg(rating) AS score FROM ratings
  WHERE movieId IN (SELECT movieId FROM titles) AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY userId, movieId
), size AS (SELECT movieId, sqrt(sum(score * score)) AS size FROM s GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS other, sum(a.score * b.score) AS product
  FROM s a JOIN s b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY a.movieId, b.movieId
), ranked AS (
  SELECT p.movieId, other, product / (x.size * y.size) AS similarity,
    row_number() OVER (PARTITION BY p.movieId ORDER BY round(product / (x.size * y.size), 6) DESC, other) AS rank
  FROM pairs p JOIN size x ON x.movieId = p.movieId JOIN size y ON y.movieId = other WHERE product > 0
)
SELECT r.movieId, CAST(rank AS INTEGER) AS rank, other AS similar_movieId, title AS similar_title, similarity
FROM ranked r JOIN movies m ON m.movieId = other WHERE rank <= 10
"""
