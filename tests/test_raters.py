import calendar

import pytest

from tessera.plans import raters as R
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(R.ratings_cohort_retention(spark, folder), run_sql(R.RATINGS_COHORT_RETENTION_SQL, folder))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_is_close_to_the_baseline_or_better(spark, request, which):
    folder = request.getfixturevalue(which)
    got = R.ratings_model_report(spark, folder)
    assert_same(got.drop("model_rmse"), run_sql(R.RATINGS_BASELINE_SQL, folder))
    row = got.first()
    assert row.model_rmse <= 1.02 * row.baseline_rmse


RATING = "userId long, movieId long, rating double, timestamp long"


def in_year(year):
    return calendar.timegm((year, 6, 1, 0, 0, 0))


def test_model_learns_leanings_and_predicts_for_newcomers(spark, tmp_path):
    # Made-up ratings: title 1 is liked, title 2 is not, user 9 rates a star less; title 3 and user 8 are new in 2021.
    rows = [(u, m, {1: 4.5, 2: 2.5}[m] - (u == 9), in_year(2020)) for u in range(10) for m in (1, 2) for _ in range(20)]
    rows += [(1, 1, 4.5, in_year(2021)), (9, 2, 1.5, in_year(2021)), (8, 3, 3.5, in_year(2021)), (77, 1, 4.5, in_year(2021)), (1, 1, None, in_year(2022))]
    row = R.model_report(spark.createDataFrame(rows, RATING), str(tmp_path)).first()
    assert (row.test_year, row.n_train, row.n_test) == (2021, 400, 4)
    assert row.model_rmse < 0.5 * row.baseline_rmse
    again = R.LeaningModel.load(spark, f"{tmp_path}/model").predict(spark.createDataFrame([(77, 78, 0.0, 0)], RATING)).first()
    assert again.prediction == pytest.approx(3.4)


def test_without_earlier_years_or_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, 1, 4.0, 0), (1, 1, float("nan"), 10**9)], RATING)
    assert tuple(R.model_report(one, f"{tmp_path}/one").first()) == (1970, 0, 1, None, None)
    assert R.model_report(one.limit(0), f"{tmp_path}/none").count() == 0
