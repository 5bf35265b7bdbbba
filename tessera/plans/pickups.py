"""Where and when taxis will be wanted: moves from one trip to the next, and a forecast per area and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import parse_wall_clock
from tessera.operators.ordering import with_next
from tessera.plans.trips import START_PATTERN, START_SHAPE, load_trips
from tessera.workspace import cut_lineage, fresh_folder

#: An hour of one weekday counts as if this many more weeks had shown the area's mean at that hour of any day.
SHRINKAGE = 6.0


def wall_clock(column: str) -> Column:
    return parse_wall_clock(column, START_PATTERN, START_SHAPE)


# ---------------------------------------------------------------- next pickups


def next_pickups(trips: DataFrame) -> DataFrame:
    """Moves from each drop-off area to the area where the same taxi's next trip starts, with their share.

    A taxi's trips are ordered by start, end (unreadable ones last) and id; rows sharing an id are copies.
    """
    rides = trips.select(
        "taxi_id",
        wall_clock("trip_start_timestamp").alias("start"),
        wall_clock("trip_end_timestamp").alias("end"),
        "trip_id",
        F.col("pickup_community_area").cast("long").alias("to_area"),
        F.col("dropoff_community_area").cast("long").alias("from_area"),
    ).where("taxi_id IS NOT NULL AND start IS NOT NULL")
    placed = rides.distinct().withColumn("endless", F.col("end").isNull())
    moves = with_next(placed, ["taxi_id"], ["start", "endless", "end", "trip_id"], "next", ["to_area"])
    counts = (
        moves.select("from_area", F.col("next.to_area").alias("to_area"))
        .where("from_area IS NOT NULL AND to_area IS NOT NULL")
        .groupBy("from_area", "to_area")
        .agg(F.count("*").alias("moves"))
    )
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_area")))


def trips_next_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drop-off area, where the same taxi picks up its next passengers."""
    return next_pickups(load_trips(spark, data_dir))


# ---------------------------------------------------------------- demand forecast


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips per pickup area and hour in which they start; areas without a trip in an hour have no row."""
    started = trips.select(F.col("pickup_community_area").cast("long").alias("pickup_community_area"), F.date_trunc("hour", wall_clock("trip_start_timestamp")).cast("timestamp_ntz").alias("hour_start"))
    return started.where("pickup_community_area IS NOT NULL AND hour_start IS NOT NULL").groupBy("pickup_community_area", "hour_start").agg(F.count("*").alias("trips"))


def forecast_week(hourly: DataFrame, first_day: Column) -> DataFrame:
    """Trips expected in each area of ``hourly`` and each of the 168 hours from the date ``first_day`` on.

    Only earlier trips are used. An area's mean for an hour of a weekday is drawn towards its mean for
    that hour over all days, the more so the fewer weeks there are; without earlier dates it is 0.
    """
    day = F.to_date("hour_start")
    past = hourly.where(day < first_day)
    known = past.agg(F.min(day).alias("since"))
    daily = past.groupBy("pickup_community_area", F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")).agg(F.sum("trips").alias("seen"))
    any_day = daily.groupBy("pickup_community_area", "hour").agg(F.sum("seen").alias("seen_any_day"))
    hours = hourly.select("pickup_community_area").distinct().withColumn("hour_start", F.explode(F.transform(F.sequence(F.lit(0), F.lit(167)), lambda h: F.timestamp_add("HOUR", h, first_day.cast("timestamp_ntz")))))
    wanted = hours.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start"), "since": known.scalar()})
    both = wanted.join(daily, ["pickup_community_area", "weekday", "hour"], "left").join(any_day, ["pickup_community_area", "hour"], "left")
    days = F.date_diff(first_day, F.col("since"))
    # Dates of the weekday among the last ``days`` dates before ``first_day``.
    weeks = F.floor((days + F.pmod(F.weekday("hour_start") - F.weekday(first_day), F.lit(7))) / 7)
    mean = F.coalesce(F.try_divide("seen_any_day", days), F.lit(0.0))
    expected = (F.coalesce("seen", F.lit(0)) + SHRINKAGE * mean) / (F.coalesce(weeks, F.lit(0)) + SHRINKAGE)
    return both.select("pickup_community_area", "hour_start", expected.alias("forecast"))


def trips_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and forecast per pickup area and hour of the last known week; the week ahead is written to a folder."""
    hourly = cut_lineage(hourly_pickups(load_trips(spark, data_dir)))
    latest = hourly.agg(F.max(F.to_date("hour_start"))).first()[0]
    ahead = F.date_add(F.lit(latest).cast("date"), 1)
    forecast_week(hourly, ahead).write.parquet(fresh_folder(spark, "forecasts/pickups"))
    tested = forecast_week(hourly, F.date_sub(ahead, 7)).join(hourly, ["pickup_community_area", "hour_start"], "left")
    return tested.select("pickup_community_area", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), "forecast")


STARTED_TRIPS_SQL = r"""
SELECT *, try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS start,
  CASE WHEN regexp_full_match(trip_end_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
    THEN try_strptime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') END AS ended
FROM trips
WHERE regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') AND start IS NOT NULL
"""

TRIPS_NEXT_PICKUPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT trip_id, taxi_id, start, ended, pickup_community_area AS pickup, dropoff_community_area AS dropoff
  FROM ({STARTED_TRIPS_SQL}) WHERE taxi_id IS NOT NULL
), m AS (
  SELECT dropoff AS from_area, lead(pickup) OVER (PARTITION BY taxi_id ORDER BY start, ended NULLS LAST, trip_id) AS to_area FROM t
)
SELECT from_area, to_area, CAST(count(*) AS BIGINT) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_area) AS share
FROM m WHERE from_area IS NOT NULL AND to_area IS NOT NULL GROUP BY from_area, to_area
"""

# The last known week with the forecast that every area repeats its mean for each hour of the day.
HOUR_OF_DAY_FORECAST_SQL = f"""
WITH t AS (
  SELECT pickup_community_area, date_trunc('hour', start) AS hour_start FROM ({STARTED_TRIPS_SQL}) WHERE pickup_community_area IS NOT NULL
), week AS (SELECT CAST(max(hour_start) AS DATE) - 6 AS first_day, CAST(min(hour_start) AS DATE) AS since FROM t),
grid AS (
  SELECT a.pickup_community_area, first_day + to_hours(h) AS hour_start
  FROM (SELECT DISTINCT pickup_community_area FROM t) a, week, (SELECT unnest(range(168)) AS h)
), past AS (
  SELECT pickup_community_area, hour(hour_start) AS h, count(*) AS n FROM t, week WHERE hour_start < first_day GROUP BY ALL
)
SELECT g.pickup_community_area, g.hour_start, CAST((SELECT count(*) FROM t WHERE t.pickup_community_area = g.pickup_community_area AND t.hour_start = g.hour_start) AS BIGINT) AS trips,
  coalesce(n / nullif(first_day - since, 0), 0) AS forecast
FROM grid g CROSS JOIN week LEFT JOIN past p ON p.pickup_community_area = g.pickup_community_area AND p.h = hour(g.hour_start)
"""
