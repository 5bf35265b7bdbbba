import pytest
from pyspark.sql import functions as F

from tessera.plans import fares as FR
from tests.oracle import assert_same, run_sql

CASES = [
    (FR.fares_clean, FR.FARES_CLEAN_SQL, 1e-9),
    (FR.fares_summary, FR.FARES_SUMMARY_SQL, 1e-9),
    (FR.fares_by_miles, FR.FARES_BY_MILES_SQL, 1e-9),
    (FR.fares_by_seconds, FR.FARES_BY_SECONDS_SQL, 1e-9),
    (FR.fares_by_hour, FR.FARES_BY_HOUR_SQL, 1e-9),
    (FR.fares_by_miles_bin, FR.FARES_BY_MILES_BIN_SQL, 1e-9),
    (FR.fares_by_duration_bin, FR.FARES_BY_DURATION_BIN_SQL, 1e-9),
    (FR.fares_by_area_hour, FR.FARES_BY_AREA_HOUR_SQL, 1e-9),
    (FR.fares_linear_fit, FR.FARES_LINEAR_FIT_SQL, 1e-6),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql, rel):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder), rel=rel)


def test_quantiles_are_actual_values_of_near_rank(spark, sf001):
    clean = run_sql(FR.CLEAN_FARES_SQL, sf001)
    n = len(clean)
    got = FR.fares_quantiles_approx(spark, sf001).orderBy("quantile").collect()
    assert [r.quantile for r in got] == FR.QUANTILES
    for r in got:
        for c in FR.MEASURES:
            values = sorted(clean[c].astype(float))
            v = r[c]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = r.quantile * n
            assert v in set(values)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_bins_at_edges(spark):
    rows = [(10.0, m, 60, "01/02/2024 10:00:00 AM") for m in [-1.0, 0.0, 9.99, 10.0, 100.0]]
    rows += [(20.0, 1.0, s, "01/02/2024 10:00:00 AM") for s in [899, 900, 7200]]
    df = spark.createDataFrame(rows, "fare double, trip_miles double, trip_seconds long, trip_start_timestamp string")
    clean = FR.clean_fares(df)
    m = clean.where(F.col("trip_miles").isin(-1.0, 0.0, 9.99, 10.0, 100.0) & (F.col("trip_seconds") == 60))
    bins = m.select(F.when((F.col("trip_miles") >= 0) & (F.col("trip_miles") < 100), F.floor(F.col("trip_miles") / 10)).alias("b"))
    assert [r.b for r in bins.collect()] == [None, 0, 0, 1, None]


def test_fit_recovers_exact_line(spark):
    rows = [(3.0 + 2.0 * m + 0.01 * s, float(m), s, "01/02/2024 10:00:00 AM") for m in range(1, 8) for s in (60, 300, 900)]
    df = spark.createDataFrame(rows, "fare double, trip_miles double, trip_seconds long, trip_start_timestamp string")
    from tessera.operators.aggregates import least_squares

    fit = least_squares(FR.clean_fares(df), "fare", ["trip_miles", "trip_seconds"]).first()
    assert abs(fit.intercept - 3.0) < 1e-9 and abs(fit.b_trip_miles - 2.0) < 1e-9
    assert abs(fit.b_trip_seconds - 0.01) < 1e-12 and abs(fit.r2 - 1.0) < 1e-12 and fit.n == 21
