"""Results that are promised in an order come in it; ties may fall either way."""

import pytest

from tessera.plans import fares, logs, posts, ratings

ORDERED = [
    (posts.posts_on_weekdays, ["tweet_date"]),
    (posts.posts_by_weekday, ["day_index"]),
    (posts.posts_daily_counts, ["tweet_date"]),
    (posts.posts_geo_grid, ["-count"]),
    (posts.posts_hourly_profile, ["hour_of_day"]),
    (ratings.ratings_dated, ["rating_date"]),
    (ratings.ratings_by_band, ["-rating_count"]),
    (ratings.ratings_by_genre, ["-rating_count"]),
    (ratings.ratings_by_half_year, ["time_of_year"]),
    (ratings.ratings_by_year, ["year"]),
    (ratings.ratings_monthly_counts, ["year", "month"]),
    (fares.fares_by_duration_bin, ["bin_lo"]),
    (fares.fares_by_hour, ["HourOfDay"]),
    (fares.fares_by_miles, ["trip_miles"]),
    (fares.fares_by_miles_bin, ["bin_lo"]),
    (fares.fares_by_seconds, ["trip_seconds"]),
    (logs.logs_bytes_by_host, ["-total_bytes", "hostname"]),
    (logs.logs_info_by_host, ["-entry_count", "hostname"]),
    (logs.logs_stream_monitor, ["-entry_count", "hostname"]),
]


@pytest.mark.parametrize("job,keys", ORDERED, ids=[job.__name__ for job, _ in ORDERED])
def test_rows_come_in_order(spark, sf001, job, keys):
    names = [k.lstrip("-") for k in keys]
    rows = [tuple(r) for r in job(spark, sf001).select(*names).collect()]
    wanted = rows
    for place, key in reversed(list(enumerate(keys))):  # NULL counts as the smallest value
        wanted = sorted(wanted, key=lambda r: (r[place] is not None, r[place]), reverse=key.startswith("-"))
    assert len(rows) > 1
    assert rows == wanted
