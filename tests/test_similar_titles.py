import random

import numpy as np
import pytest

from tessera.plans import similar_titles as S
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(S.ratings_similar_titles(spark, folder), run_sql(S.RATINGS_SIMILAR_TITLES_SQL, folder))


def test_several_blocks_and_a_user_who_rated_everything(spark, tmp_path, monkeypatch):
    # Made-up ratings; tiny blocks make many groups, each with more users than are multiplied at once.
    monkeypatch.setattr(S, "BLOCK", 5)
    monkeypatch.setattr(S, "USERS", 7)
    rng = random.Random(1)
    rows = [(0, m, rng.choice([1.0, 3.5, None, float("nan")]), 0) for m in range(23) for _ in range(60)]
    rows += [(rng.randrange(1, 40), rng.randrange(22), rng.randrange(1, 11) / 2, 0) for _ in range(2000)]
    spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(m, f"title {m}", "Drama") for m in range(22)], "movieId long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    tables = {t: f"'{tmp_path}/{t}.parquet/*.parquet'" for t in ("ratings", "movies")}
    sql = f"WITH ratings AS (FROM {tables['ratings']}), movies AS (FROM {tables['movies']}) SELECT * FROM ({S.RATINGS_SIMILAR_TITLES_SQL})"
    import duckdb

    want = duckdb.connect().execute(sql).fetchdf()
    assert len(want) == 220
    assert_same(S.ratings_similar_titles(spark, str(tmp_path)), want)


def test_no_title_with_enough_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 0)], "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(1, "a", "Drama")], "movieId long, title string, genres string")
    assert S.similar_titles(ratings, movies).count() == 0
    assert S.similar_titles(ratings, movies, min_ratings=1).count() == 0


def test_only_scores_of_shared_users_are_multiplied(monkeypatch):
    monkeypatch.setattr(S, "PRODUCTS", 3)
    rng = np.random.default_rng(1)
    dense = rng.integers(0, 10, (2, 40, 6)) * (rng.random((2, 40, 6)) < 0.2) / 2
    sides = [(*(at.astype("i8") for at in np.nonzero(side)), side[np.nonzero(side)]) for side in dense]
    products = np.zeros((6, 6))
    S.add_products(products, *sides)
    assert np.allclose(products, dense[0].T @ dense[1])
    # Users on one side only add nothing.
    users = np.arange(2_000_000)
    S.add_products(products, (users, users % 6, users + 1.0), (users + len(users), users % 6, users + 1.0))
    assert np.allclose(products, dense[0].T @ dense[1])
