import datetime as dt

import pytest

from tessera.plans import posts as P
from tests.oracle import assert_same, run_sql

CASES = [
    (P.posts_count, P.POSTS_COUNT_SQL),
    (P.posts_utc, P.POSTS_UTC_SQL),
    (P.posts_on_weekdays, P.POSTS_ON_WEEKDAYS_SQL),
    (P.posts_geo_grid, P.POSTS_GEO_GRID_SQL),
    (P.posts_day_parts, P.POSTS_DAY_PARTS_SQL),
    (P.posts_by_day_part, P.POSTS_BY_DAY_PART_SQL),
    (P.posts_by_weekday, P.POSTS_BY_WEEKDAY_SQL),
    (P.posts_busy_weekdays, P.POSTS_BUSY_WEEKDAYS_SQL),
    (P.posts_top_locations, P.POSTS_TOP_LOCATIONS_SQL),
    (P.posts_weekday_day_part, P.POSTS_WEEKDAY_DAY_PART_SQL),
    (P.posts_hourly_profile, P.POSTS_HOURLY_PROFILE_SQL),
    (P.posts_daily_counts, P.POSTS_DAILY_COUNTS_SQL),
    (P.posts_cells_by_day_part, P.POSTS_CELLS_BY_DAY_PART_SQL),
    (P.posts_quarantine, P.POSTS_QUARANTINE_SQL),
    (P.posts_hot_cells_by_hour, P.POSTS_HOT_CELLS_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder))


def test_approx_cells_within_bound(spark, sf001):
    exact = run_sql(
        f"SELECT count(DISTINCT (lon_r, lat_r)) AS c FROM ({P.USABLE_POSTS_SQL}) "
        "WHERE lon_r IS NOT NULL AND lat_r IS NOT NULL",
        sf001,
    )["c"][0]
    got = P.posts_distinct_cells_approx(spark, sf001).first()["cells"]
    assert abs(got - exact) <= 0.05 * exact


def test_hand_made_rows(spark):
    # Made-up posts covering zone shifts, day boundaries and dirty zones.
    rows = [
        (1, "-87.65", "41.85", "20130111230000", "-6"),
        (2, "-74.04", "40.71", "20130114065959", "-5"),
        (3, "-74.01", "40.74", "20130114070000", " -05 "),
        (4, "-118.2", "34.1", "20130114090000", "-8"),
        (5, "-118.2", "34.1", "20130114140000", "-8.5"),
        (6, "-118.2", "34.1", "bad", "-8"),
        (7, "-118.2", "34.1", "20130114140000", "x"),
        (8, "-118.2", "34.1", "20130230140000", "+1"),
    ]
    df = spark.createDataFrame(rows, "post_id long, longitude string, latitude string, timestamp string, timezone string")
    out = {r.post_id: r for r in P.labelled_posts(df).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 8]
    assert (out[1].hour_of_day, out[1].weekday, out[1].time_period) == (5, "Saturday", "Morning")
    assert (out[2].hour_of_day, out[2].time_period) == (11, "Morning")
    assert (out[3].hour_of_day, out[3].time_period) == (12, "Afternoon")
    assert out[4].time_period == "Evening"
    assert out[5].time_period == "Night" and out[5].hour_of_day == 22
    assert out[6].hour_of_day is None and out[6].weekday is None and out[6].time_period == "Night"
    assert out[8].hour_of_day is None
    u = {r.post_id: r for r in P.utc_posts(df).collect()}
    assert u[1].utc_time == dt.datetime(2013, 1, 12, 5, 0) and u[1].tweet_date == dt.date(2013, 1, 12)
    cells = {(r.longitude_rounded, r.latitude_rounded) for r in P.gridded(df).collect()}
    assert (-87.7, 41.9) in cells and (-74.0, 40.7) in cells


def test_session_zone_does_not_matter(spark, sf001):
    before = sorted(P.posts_daily_counts(spark, sf001).collect(), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = sorted(P.posts_daily_counts(spark, sf001).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
