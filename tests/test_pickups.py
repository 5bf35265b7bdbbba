import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import pickups as P
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_next_pickups_match_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(P.trips_next_pickups(spark, folder), run_sql(P.TRIPS_NEXT_PICKUPS_SQL, folder))


TRIP = "taxi_id string, trip_start_timestamp string, trip_end_timestamp string, trip_id string, pickup_community_area long, dropoff_community_area long"


def test_order_within_a_taxi(spark):
    # Made-up trips: equal starts, an unreadable end, a NULL area between two moves, a copy and an unreadable start.
    at = lambda h: f"01/02/2024 {h:02d}:00:00 AM"
    rows = [
        ("a", at(1), None, "t1", 5, 6), ("a", at(1), at(2), "t2", 1, 2), ("a", at(1), at(2), "t3", 3, None), ("a", at(3), at(4), "t4", 7, 8),
        ("a", at(3), at(4), "t4", 7, 8), ("a", "soon", at(4), "t5", 9, 9), (None, at(1), at(2), "t6", 1, 1), ("b", at(1), at(2), "t7", 2, 2),
    ]
    got = {(r.from_area, r.to_area): (r.moves, r.share) for r in P.next_pickups(spark.createDataFrame(rows, TRIP)).collect()}
    assert got == {(2, 3): (1, 1.0), (6, 7): (1, 1.0)}


def test_forecast_is_close_to_the_baseline_or_better(spark, sf001):
    want = run_sql(P.HOUR_OF_DAY_FORECAST_SQL, sf001)
    got = P.trips_demand_forecast(spark, sf001).toPandas()
    keys = ["pickup_community_area", "hour_start"]
    both = got.merge(want, on=keys, suffixes=("", "_baseline"))
    assert len(both) == len(got) == len(want) and (both["trips"] == both["trips_baseline"]).all()
    error = lambda c: ((both[c] - both["trips"]) ** 2).mean() ** 0.5
    assert (got["forecast"] >= 0).all() and error("forecast") <= 1.02 * error("forecast_baseline")


def test_forecast_follows_weekdays_and_ignores_later_trips(spark):
    # Made-up counts: ten weeks with 12 trips at nine on Mondays, none on other days, and a burst in the week to predict.
    monday = dt.datetime(2024, 1, 1, 9)
    rows = [(7, monday + dt.timedelta(weeks=w), 12) for w in range(10)] + [(7, monday + dt.timedelta(weeks=10), 10**6), (8, monday + dt.timedelta(weeks=11), 1)]
    hourly = spark.createDataFrame(rows, "pickup_community_area long, hour_start timestamp_ntz, trips long")
    got = {(r.pickup_community_area, r.hour_start): r.forecast for r in P.forecast_week(hourly, F.lit(dt.date(2024, 3, 11))).collect()}
    assert len(got) == 2 * 168
    days, weeks = 70, 10
    assert got[7, dt.datetime(2024, 3, 11, 9)] == pytest.approx((120 + P.SHRINKAGE * 120 / days) / (weeks + P.SHRINKAGE))
    assert got[7, dt.datetime(2024, 3, 12, 9)] == pytest.approx(P.SHRINKAGE * 120 / days / (weeks + P.SHRINKAGE))
    assert got[8, dt.datetime(2024, 3, 11, 9)] == 0
    assert {r.forecast for r in P.forecast_week(hourly, F.lit(dt.date(2024, 1, 1))).collect()} == {0.0}


def test_no_trips(spark, tmp_path):
    spark.createDataFrame([], TRIP).write.parquet(f"{tmp_path}/trips.parquet")
    assert P.trips_demand_forecast(spark, str(tmp_path)).count() == 0
    assert P.trips_next_pickups(spark, str(tmp_path)).count() == 0
