"""Movie ratings: bands, seasonality, genres, best titles, rater segments, recommendations.

Ratings are ``(userId, movieId, rating, timestamp)`` with epoch-second timestamps read in UTC
through day numbers, so results never depend on the session time zone. Counts include
repeated rows. Per-title work is aggregated before any join with the title catalogue, so a
title holding a large share of all ratings is combined map-side and never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import band
from tessera.functions.times import utc_date
from tessera.operators.aggregates import (
    count_by,
    distinct_count,
    explode_tags,
    min_support,
    segment_by_activity,
    share_of_total,
    top_k,
    top_k_per_group,
)
from tessera.operators.ordering import numbered
from tessera.operators.recommend import best_unknown
from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

# The 18 standard genre names, in catalogue order; other tags are ignored.
STANDARD_GENRES = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller",
    "War", "Western",
]
MIN_RATINGS = 100
FREQUENT_ABOVE = 50


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


# ---------------------------------------------------------------- column helpers


def rating_band(rating: str = "rating") -> Column:
    """Low 0.5-2.5, Medium 3.0-4.5, High above 4.5, Unknown for everything else and NULL."""
    r = F.col(rating)
    return band([(r.between(0.5, 2.5), "Low"), (r.between(3.0, 4.5), "Medium"), (r > 4.5, "High")], "Unknown")


def utc_year(ts: str = "timestamp") -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: str = "timestamp") -> Column:
    return F.month(utc_date(ts)).cast("int")


def half_of_year(month: Column) -> Column:
    return F.when(month.between(1, 6), F.lit("Early Year")).otherwise(F.lit("Late Year"))


def rounded_mean(col: str = "avg") -> Column:
    """Mean rounded to 2 decimals, halves away from zero (Spark rounds the decimal form)."""
    return F.round(F.col(col), 2)


# ---------------------------------------------------------------- table-level steps


def by_band(ratings: DataFrame) -> DataFrame:
    return count_by(ratings.select(rating_band().alias("rating_group")), "rating_group", name="rating_count").orderBy(
        F.col("rating_count").desc()
    )


def half_years(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        "userId", "movieId", "rating", "timestamp", utc_year().alias("year"), utc_month().alias("month")
    ).withColumn("time_of_year", half_of_year(F.col("month")))


def by_half_year(ratings: DataFrame) -> DataFrame:
    lab = ratings.select(half_of_year(utc_month()).alias("time_of_year"))
    return count_by(lab, "time_of_year", name="rating_count").orderBy("time_of_year")


def by_year(ratings: DataFrame) -> DataFrame:
    counts = count_by(ratings.select(utc_year().alias("year")), "year", name="rating_count")
    return share_of_total(counts, "rating_count").orderBy(F.col("year").asc_nulls_first())


def per_title(ratings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Per title (and extra keys): all rows, non-NULL ratings and their sum."""
    return ratings.groupBy("movieId", *extra_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("total"),
    )


def genre_rows(per_title_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-title aggregates joined to the catalogue and exploded to one row per standard genre."""
    joined = per_title_df.join(movies.select("movieId", "genres"), "movieId")
    return explode_tags(joined, "genres", "|", STANDARD_GENRES, "genre")


def by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    g = genre_rows(per_title(ratings), movies)
    return g.groupBy("genre").agg(F.sum("n").alias("rating_count")).orderBy(F.col("rating_count").desc())


def user_counts(ratings: DataFrame) -> DataFrame:
    return segment_by_activity(
        ratings, "userId", FREQUENT_ABOVE, "Frequent Rater", "Infrequent Rater", "rating_count", "user_category"
    )


def user_segments(ratings: DataFrame) -> DataFrame:
    return count_by(user_counts(ratings), "user_category", name="user_count")


def title_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated title: title (NULL when not catalogued), number of rows and mean of non-NULL ratings."""
    t = per_title(ratings)
    return t.join(movies.select("movieId", "title"), "movieId", "left").select(
        "movieId",
        "title",
        F.col("n").alias("num_ratings"),
        (F.col("total") / F.col("n_rated")).alias("avg_rating"),
    )


def qualified_titles(ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Catalogued titles with at least ``min_ratings`` rows and their rounded mean."""
    t = min_support(per_title(ratings), "n", min_ratings)
    return t.join(movies.select("movieId", "title", "genres"), "movieId").select(
        "movieId",
        "title",
        "genres",
        F.round(F.col("total") / F.col("n_rated"), 2).alias("average_rating"),
        F.col("n").alias("num_ratings"),
    )


def title_order() -> list[Column]:
    """Best rounded mean first (NULL last), then more ratings, then smaller id."""
    return [F.col("average_rating").desc_nulls_last(), F.col("num_ratings").desc(), F.col("movieId").asc()]


# ---------------------------------------------------------------- named jobs


def ratings_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raters (exact)."""
    return distinct_count(load_ratings(spark, data_dir), "userId", "unique_users")


def ratings_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raters, estimated with HyperLogLog++ at 1% relative error."""
    r = load_ratings(spark, data_dir)
    return r.agg(F.approx_count_distinct("userId", 0.01).cast("long").alias("unique_users"))


def ratings_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its UTC calendar date, by date."""
    r = load_ratings(spark, data_dir)
    # Tie-breaking keys let the range partitioner split a date that holds many ratings.
    return r.withColumn("rating_date", utc_date("timestamp")).orderBy(
        F.col("rating_date").asc_nulls_first(), "timestamp", "movieId", "userId"
    )


def ratings_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per band, largest first."""
    return by_band(load_ratings(spark, data_dir))


def ratings_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per band with its percentage of all rows, one decimal."""
    return share_of_total(by_band(load_ratings(spark, data_dir)), "rating_count", decimals=1).orderBy(
        F.col("rating_count").desc()
    )


def ratings_half_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with UTC year, month and half of the year."""
    return half_years(load_ratings(spark, data_dir))


def ratings_by_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in the first and second half of the year."""
    return by_half_year(load_ratings(spark, data_dir))


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per standard genre, largest first."""
    return by_genre(load_ratings(spark, data_dir), load_movies(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC year and share of all ratings."""
    return by_year(load_ratings(spark, data_dir))


def ratings_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated catalogued titles with at least 100 ratings."""
    q = qualified_titles(load_ratings(spark, data_dir), load_movies(spark, data_dir))
    return top_k(q.select("movieId", "title", "average_rating", "num_ratings"), 10, title_order())


def ratings_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active raters with their segment."""
    return top_k(user_counts(load_ratings(spark, data_dir)), 10, [F.col("rating_count").desc(), F.col("userId")])


def ratings_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per activity segment."""
    return user_segments(load_ratings(spark, data_dir))


def ratings_band_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC year and band."""
    r = load_ratings(spark, data_dir).select(utc_year().alias("year"), rating_band().alias("rating_group"))
    return count_by(r, "year", "rating_group", name="rating_count")


def ratings_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC calendar month."""
    r = load_ratings(spark, data_dir).select(utc_year().alias("year"), utc_month().alias("month"))
    return count_by(r, "year", "month", name="rating_count").orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def ratings_genre_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per standard genre and UTC year."""
    r = load_ratings(spark, data_dir)
    g = genre_rows(per_title(r, utc_year().alias("year")), load_movies(spark, data_dir))
    return g.groupBy("genre", "year").agg(F.sum("n").alias("rating_count"))


def ratings_genre_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean non-NULL rating per standard genre."""
    g = genre_rows(per_title(load_ratings(spark, data_dir)), load_movies(spark, data_dir))
    return g.groupBy("genre").agg(
        F.sum("n").alias("rating_count"), (F.sum("total") / F.sum("n_rated")).alias("mean_rating")
    )


def ratings_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean rating of every rated title, catalogued or not."""
    return title_stats(load_ratings(spark, data_dir), load_movies(spark, data_dir))


def ratings_top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard genre, the ten best-rated titles with at least 100 ratings."""
    q = qualified_titles(load_ratings(spark, data_dir), load_movies(spark, data_dir))
    once = q.withColumn("genres", F.array_join(F.array_distinct(F.split("genres", r"\|")), "|"))
    g = explode_tags(once, "genres", "|", STANDARD_GENRES, "genre")
    ranked = top_k_per_group(g, ["genre"], 10, title_order())
    return ranked.select(
        "genre", F.col("rank").cast("int"), "movieId", "title", "average_rating", "num_ratings"
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rater's most-rated standard genre (ties by genre name) and its share of the rater's genre counts.

    Ratings are first counted per (user, title), so a user's repeated ratings of one title
    cross the catalogue join as one row; the per-user pick is a ``min`` over a struct, a
    map-side-combinable aggregate.
    """
    per_pair = ratings.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))
    g = genre_rows(per_pair, movies).groupBy("userId", "genre").agg(F.sum("n").alias("genre_ratings"))
    best = g.groupBy("userId").agg(
        F.min(F.struct((-F.col("genre_ratings")).alias("neg"), F.col("genre").alias("genre"))).alias("b"),
        F.sum("genre_ratings").alias("all_genre_ratings"),
    )
    return best.select(
        "userId",
        F.col("b.genre").alias("top_genre"),
        (-F.col("b.neg")).alias("genre_ratings"),
        ((-F.col("b.neg")) / F.col("all_genre_ratings")).alias("share"),
    )


def ratings_user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's most-rated standard genre and its share of the rater's genre counts."""
    return user_genre_affinity(load_ratings(spark, data_dir), load_movies(spark, data_dir))


def training_matrix(ratings: DataFrame) -> DataFrame:
    """Each user's mean valid rating (0.5 to 5.0) per title, with 32-bit ids as ALS requires."""
    return (
        ratings.where(F.col("rating").between(0.5, 5.0))
        .groupBy("userId", "movieId")
        .agg(F.avg("rating").alias("rating"))
        .select(F.col("userId").cast("int"), F.col("movieId").cast("int"), "rating")
    )


def fit_ratings_model(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7):
    """Alternating-least-squares factorisation of the rating matrix (Spark ML)."""
    from pyspark.ml.recommendation import ALS

    return ALS(
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=True,
        coldStartStrategy="drop",
        checkpointInterval=5,
        seed=seed,
    ).fit(training_matrix(ratings))


def recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, **model_args) -> DataFrame:
    """Top-``k`` titles that a user has not rated yet, by predicted rating, with ``rank`` and ``score``.

    The model is trained on each user's mean valid rating per title, so repeated and
    off-scale rows do not distort it; users without a valid rating get no suggestions. Ids of
    any size are numbered from 0 for the model, which takes 32 bits.
    """
    users = numbered(ratings.select("userId").distinct(), "userId", "user")
    titles = numbered(ratings.select("movieId").distinct(), "movieId", "item")
    rows = cut_lineage(
        ratings.join(users, "userId").join(titles, "movieId").select(F.col("user").alias("userId"), F.col("item").alias("movieId"), "rating")
    )
    if training_matrix(rows).isEmpty():  # nothing to learn from
        return ratings.sparkSession.createDataFrame([], "userId long, rank int, movieId long, title string, score double")
    model = fit_ratings_model(rows, **model_args)
    rated = rows.select(F.col("userId").alias("user"), F.col("movieId").alias("item"))
    named = best_unknown(model.userFactors, model.itemFactors, rated, k)
    return (
        named.join(users, "user")
        .join(titles, "item")
        .join(movies.select("movieId", "title"), "movieId", "left")
        .select("userId", "rank", "movieId", "title", "score")
    )


def ratings_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten title suggestions per user from a low-rank model of the rating matrix."""
    return recommendations(load_ratings(spark, data_dir), load_movies(spark, data_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Over views ``ratings`` and ``movies``. UTC dates come from day numbers, so no zone applies.

RATINGS_LABELLED_SQL = """
SELECT *,
  CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year,
  CAST(month(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS month,
  DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS rating_date,
  CASE WHEN rating BETWEEN 0.5 AND 2.5 THEN 'Low' WHEN rating BETWEEN 3.0 AND 4.5 THEN 'Medium'
       WHEN rating > 4.5 THEN 'High' ELSE 'Unknown' END AS rating_group
FROM ratings
"""

GENRE_ROWS_SQL = """
SELECT r.*, g.genre FROM ratings r JOIN movies m USING (movieId),
  LATERAL (SELECT unnest(string_split(m.genres, '|')) AS genre) g
WHERE g.genre IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
  'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller',
  'War', 'Western')
"""

RATINGS_DISTINCT_USERS_SQL = "SELECT CAST(count(*) AS BIGINT) AS unique_users FROM (SELECT DISTINCT userId FROM ratings)"

RATINGS_DATED_SQL = f"""
SELECT userId, movieId, rating, "timestamp", rating_date FROM ({RATINGS_LABELLED_SQL}) ORDER BY rating_date NULLS FIRST
"""

RATINGS_BY_BAND_SQL = f"""
SELECT rating_group, CAST(count(*) AS BIGINT) AS rating_count FROM ({RATINGS_LABELLED_SQL})
GROUP BY rating_group ORDER BY rating_count DESC
"""

RATINGS_BAND_SHARE_SQL = f"""
SELECT rating_group, rating_count,
  CAST((2000 * rating_count + total) // (2 * total) AS DOUBLE) / 10 AS percentage
FROM ({RATINGS_BY_BAND_SQL}), (SELECT count(*) AS total FROM ratings)
ORDER BY rating_count DESC
"""

RATINGS_HALF_YEARS_SQL = f"""
SELECT userId, movieId, rating, "timestamp", year, month,
  CASE WHEN month BETWEEN 1 AND 6 THEN 'Early Year' ELSE 'Late Year' END AS time_of_year
FROM ({RATINGS_LABELLED_SQL})
"""

RATINGS_BY_HALF_YEAR_SQL = f"""
SELECT time_of_year, CAST(count(*) AS BIGINT) AS rating_count FROM ({RATINGS_HALF_YEARS_SQL})
GROUP BY time_of_year ORDER BY time_of_year
"""

RATINGS_BY_GENRE_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS rating_count FROM ({GENRE_ROWS_SQL})
GROUP BY genre ORDER BY rating_count DESC
"""

RATINGS_BY_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS rating_count,
  count(*) * 100.0 / (SELECT count(*) FROM ratings) AS percentage
FROM ({RATINGS_LABELLED_SQL}) GROUP BY year ORDER BY year NULLS FIRST
"""

TITLE_STATS_SQL = """
SELECT movieId, CAST(count(*) AS BIGINT) AS num_ratings, count(rating) AS n_rated,
  CAST(round(sum(rating) * 4) AS BIGINT) AS quarter_sum
FROM ratings GROUP BY movieId
"""

QUALIFIED_TITLES_SQL = f"""
SELECT t.movieId, m.title, m.genres,
  CASE WHEN n_rated > 0 THEN CAST((50 * quarter_sum + n_rated) // (2 * n_rated) AS DOUBLE) / 100 END
    AS average_rating,
  num_ratings
FROM ({TITLE_STATS_SQL}) t JOIN movies m USING (movieId)
WHERE num_ratings >= 100
"""

RATINGS_TOP_TITLES_SQL = f"""
SELECT movieId, title, average_rating, num_ratings FROM ({QUALIFIED_TITLES_SQL})
ORDER BY average_rating DESC NULLS LAST, num_ratings DESC, movieId LIMIT 10
"""

USER_COUNTS_SQL = """
SELECT userId, CAST(count(*) AS BIGINT) AS rating_count,
  CASE WHEN count(*) > 50 THEN 'Frequent Rater' ELSE 'Infrequent Rater' END AS user_category
FROM ratings GROUP BY userId
"""

RATINGS_TOP_USERS_SQL = f"SELECT * FROM ({USER_COUNTS_SQL}) ORDER BY rating_count DESC, userId LIMIT 10"

RATINGS_USER_SEGMENTS_SQL = f"""
SELECT user_category, CAST(count(*) AS BIGINT) AS user_count FROM ({USER_COUNTS_SQL}) GROUP BY user_category
"""

RATINGS_BAND_BY_YEAR_SQL = f"""
SELECT year, rating_group, CAST(count(*) AS BIGINT) AS rating_count FROM ({RATINGS_LABELLED_SQL})
GROUP BY year, rating_group
"""

RATINGS_MONTHLY_COUNTS_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS rating_count FROM ({RATINGS_LABELLED_SQL})
GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST
"""

RATINGS_GENRE_BY_YEAR_SQL = f"""
SELECT genre, CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS rating_count
FROM ({GENRE_ROWS_SQL}) GROUP BY ALL
"""

RATINGS_GENRE_MEAN_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS rating_count, avg(rating) AS mean_rating
FROM ({GENRE_ROWS_SQL}) GROUP BY genre
"""

RATINGS_MOVIE_STATS_SQL = """
SELECT r.movieId, m.title, CAST(count(*) AS BIGINT) AS num_ratings, avg(r.rating) AS avg_rating
FROM ratings r LEFT JOIN movies m USING (movieId) GROUP BY r.movieId, m.title
"""

RATINGS_TOP_TITLES_PER_GENRE_SQL = f"""
WITH q AS ({QUALIFIED_TITLES_SQL}),
g AS (
  SELECT q.*, t.genre FROM q, LATERAL (SELECT unnest(list_distinct(string_split(q.genres, '|'))) AS genre) t
  WHERE t.genre IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
    'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller',
    'War', 'Western')
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre
    ORDER BY average_rating DESC NULLS LAST, num_ratings DESC, movieId) AS INTEGER) AS rank FROM g
)
SELECT genre, rank, movieId, title, average_rating, num_ratings FROM r WHERE rank <= 10
"""

RATINGS_USER_GENRE_AFFINITY_SQL = f"""
WITH g AS (SELECT userId, genre, count(*) AS c FROM ({GENRE_ROWS_SQL}) GROUP BY userId, genre),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY c DESC, genre) AS k,
        sum(c) OVER (PARTITION BY userId) AS total FROM g)
SELECT userId, genre AS top_genre, CAST(c AS BIGINT) AS genre_ratings, c / total AS share FROM r WHERE k = 1
"""
