import pytest
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tests.oracle import assert_same, run_sql

CASES = [
    (R.ratings_distinct_users, R.RATINGS_DISTINCT_USERS_SQL),
    (R.ratings_dated, R.RATINGS_DATED_SQL),
    (R.ratings_by_band, R.RATINGS_BY_BAND_SQL),
    (R.ratings_band_share, R.RATINGS_BAND_SHARE_SQL),
    (R.ratings_half_years, R.RATINGS_HALF_YEARS_SQL),
    (R.ratings_by_half_year, R.RATINGS_BY_HALF_YEAR_SQL),
    (R.ratings_by_genre, R.RATINGS_BY_GENRE_SQL),
    (R.ratings_by_year, R.RATINGS_BY_YEAR_SQL),
    (R.ratings_top_titles, R.RATINGS_TOP_TITLES_SQL),
    (R.ratings_top_users, R.RATINGS_TOP_USERS_SQL),
    (R.ratings_user_segments, R.RATINGS_USER_SEGMENTS_SQL),
    (R.ratings_band_by_year, R.RATINGS_BAND_BY_YEAR_SQL),
    (R.ratings_monthly_counts, R.RATINGS_MONTHLY_COUNTS_SQL),
    (R.ratings_genre_by_year, R.RATINGS_GENRE_BY_YEAR_SQL),
    (R.ratings_genre_mean, R.RATINGS_GENRE_MEAN_SQL),
    (R.ratings_movie_stats, R.RATINGS_MOVIE_STATS_SQL),
    (R.ratings_top_titles_per_genre, R.RATINGS_TOP_TITLES_PER_GENRE_SQL),
    (R.ratings_user_genre_affinity, R.RATINGS_USER_GENRE_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder))


def test_approx_users_within_bound(spark, sf001):
    exact = R.ratings_distinct_users(spark, sf001).first()[0]
    got = R.ratings_distinct_users_approx(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.02 * exact


def test_hand_made_bands_and_seasons(spark):
    rows = [(1, 1, r, 1593561599) for r in [0.0, 0.5, 2.5, 2.75, 3.0, 4.5, 5.0, None]]
    rows += [(2, 1, 4.0, 1593561600), (3, 1, 4.0, None)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    labels = [r.rating_group for r in df.select(R.rating_band().alias("rating_group")).collect()]
    assert labels[:8] == ["Unknown", "Low", "Low", "Unknown", "Medium", "Medium", "High", "Unknown"]
    halves = [r.time_of_year for r in R.half_years(df).collect()]
    assert halves[0] == "Early Year" and halves[8] == "Late Year" and halves[9] == "Late Year"


def test_genre_pieces_count_exactly(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (1, 2, 4.0, 0), (1, 3, 4.0, 0), (1, 4, 4.0, 0), (1, 9, 4.0, 0)],
        "userId long, movieId long, rating double, timestamp long",
    )
    movies = spark.createDataFrame(
        [(1, "a", "Drama|IMAX"), (2, "b", "(no genres listed)"), (3, "c", None), (4, "d", "drama|Drama ")],
        "movieId long, title string, genres string",
    )
    out = R.by_genre(ratings, movies).collect()
    assert [(r.genre, r.rating_count) for r in out] == [("Drama", 1)]


def test_rounded_mean_ranks_by_count_on_ties(spark):
    # 4.004 from 250 ratings and 3.996 from 500 both round to 4.0; the larger count ranks first.
    rows = [(u, 1, 4.0, 0) for u in range(249)] + [(999, 1, 5.0, 0)]
    rows[0] = (0, 1, 3.0, 0)
    rows += [(u, 2, 4.0, 0) for u in range(498)] + [(1000, 2, 2.0, 0), (1001, 2, 4.0, 0)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(1, "one", "Drama"), (2, "two", "Drama")], "movieId long, title string, genres string")
    q = R.qualified_titles(ratings, movies).orderBy(*R.title_order()).collect()
    assert [r.movieId for r in q] == [2, 1]
    assert {r.average_rating for r in q} == {4.0}


def test_segments_threshold(spark):
    rows = [(1, m, 3.0, 0) for m in range(50)] + [(2, m, 3.0, 0) for m in range(51)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    got = {r.userId: r.user_category for r in R.user_counts(df).collect()}
    assert got == {1: "Infrequent Rater", 2: "Frequent Rater"}


def test_model_beats_mean_on_held_out_low_rank_rows(spark):
    # Made-up ratings from two taste groups, so a low-rank model has signal to find.
    import random

    rnd = random.Random(5)
    rows = []
    for u in range(120):
        taste = u % 2
        for m in range(40):
            if rnd.random() < 0.5:
                base = 4.5 if (m % 2) == taste else 1.5
                rows.append((u, m, min(5.0, max(0.5, base + rnd.choice([-0.5, 0.0, 0.5]))), 0))
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    model = R.fit_ratings_model(train, rank=4, max_iter=10, reg=0.05)
    pred = model.transform(R.training_matrix(test))
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2))).first()[0]
    assert rmse < 0.5 * base


def test_recommendations_are_ten_unrated_titles_each(spark, sf001):
    recs = R.ratings_recommendations(spark, sf001).toPandas()
    ratings = R.load_ratings(spark, sf001).toPandas()
    users = set(ratings[ratings["rating"].between(0.5, 5.0)]["userId"])
    assert set(recs["userId"]) == users
    assert (recs.groupby("userId")["rank"].agg(lambda r: sorted(r) == list(range(1, 11)))).all()
    assert not set(zip(recs["userId"], recs["movieId"])) & set(zip(ratings["userId"], ratings["movieId"]))


def test_recommendations_for_large_ids_and_heavy_raters(spark):
    # Made-up ratings: user 0 has rated all titles but one, the others only a few; all ids exceed 32 bits.
    big = 1 << 40
    rows = [(big, big + m, 4.0, 0) for m in range(30) if m != 17]
    rows += [(big + u, big + m, float(1 + (u + m) % 5), 0) for u in range(1, 9) for m in range(u, u + 20, 2)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(big + m, f"title {m}", "Drama") for m in range(30)], "movieId long, title string, genres string")
    got = R.recommendations(ratings, movies, k=5, rank=2, max_iter=3).toPandas()
    assert got[got["userId"] == big]["title"].tolist() == ["title 17"]
    assert set(got[got["userId"] != big].groupby("userId").size()) == {5}
    assert R.recommendations(ratings.where("rating > 9"), movies).count() == 0
