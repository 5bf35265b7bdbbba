"""Geotagged posts: UTC normalisation, 0.1-degree grid, day-part and weekday profiles.

Raw posts arrive with every column as text. A row is usable when its zone offset reads as a
decimal number (truncated toward zero to whole hours); its local ``yyyyMMddHHmmss`` time is
shifted to UTC, and the UTC hour, date and weekday drive the profiles. Nothing depends on
the session time zone: times are wall-clock ``TIMESTAMP_NTZ`` values shifted by intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geo import cell_label, grid_cell
from tessera.functions.labels import band
from tessera.functions.numbers import decimal_or_null, whole_hours
from tessera.functions.times import english_day_name, monday_first_index, parse_wall_clock, shift_hours
from tessera.operators.aggregates import above_mean, count_by, order_by_labels, top_k
from tessera.sources.sinks import write_quarantine
from tessera.sources.tables import read_table
from tessera.workspace import fresh_folder

LOCAL_TIME_PATTERN = "yyyyMMddHHmmss"
LOCAL_TIME_SHAPE = r"^\d{14}$"
WEEKEND = ["Saturday", "Sunday"]
# Parts of the UTC day by hour; every other hour, and an unknown hour, is Night.
DAY_PARTS = [("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 21)]
DAY_PART_ORDER = ["Morning", "Afternoon", "Evening", "Night"]


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


# ---------------------------------------------------------------- table-level steps


def utc_posts(posts: DataFrame) -> DataFrame:
    """Rows with a usable zone, shifted to UTC, with the UTC date and English weekday."""
    local = parse_wall_clock("timestamp", LOCAL_TIME_PATTERN, LOCAL_TIME_SHAPE)
    tz = whole_hours("timezone")
    out = (
        posts.select("post_id", "longitude", "latitude", "timestamp", tz.alias("timezone"), local.alias("_local"))
        .where(F.col("timezone").isNotNull())
        .withColumn("utc_time", shift_hours("_local", "timezone"))
        .withColumn("tweet_date", F.to_date("utc_time"))
        .withColumn("weekday", english_day_name("tweet_date"))
    )
    return out.drop("_local")


def day_part(hour_col: str) -> F.Column:
    h = F.col(hour_col)
    return band([(h.between(lo, hi), name) for name, lo, hi in DAY_PARTS], "Night")


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Usable rows with UTC hour, weekday and part of the day."""
    u = utc_posts(posts)
    return u.select(
        "post_id",
        F.hour("utc_time").alias("hour_of_day"),
        "weekday",
    ).withColumn("time_period", day_part("hour_of_day"))


def gridded(posts: DataFrame) -> DataFrame:
    """Usable rows with their 0.1-degree cell; NULL coordinates when not numeric."""
    return utc_posts(posts).select(
        grid_cell("longitude").alias("longitude_rounded"),
        grid_cell("latitude").alias("latitude_rounded"),
        F.hour("utc_time").alias("hour_of_day"),
        "weekday",
        "tweet_date",
    )


def geo_grid(posts: DataFrame) -> DataFrame:
    g = gridded(posts)
    return count_by(g, "longitude_rounded", "latitude_rounded").orderBy(
        F.col("count").desc(), "longitude_rounded", "latitude_rounded"
    )


def by_day_part(posts: DataFrame) -> DataFrame:
    return order_by_labels(count_by(labelled_posts(posts), "time_period"), "time_period", DAY_PART_ORDER)


def by_weekday(posts: DataFrame) -> DataFrame:
    counts = count_by(utc_posts(posts), "weekday", name="total_tweets")
    return counts.select(
        "weekday",
        "total_tweets",
        F.floor(F.col("total_tweets") / F.lit(1000)).cast("int").alias("tweets_k"),
        monday_first_index("weekday").alias("day_index"),
    ).orderBy(F.col("day_index").asc_nulls_first())


# ---------------------------------------------------------------- named jobs


def posts_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the raw export, before any cleaning."""
    return load_posts(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def posts_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable post with its UTC time, UTC date and weekday."""
    return utc_posts(load_posts(spark, data_dir))


def posts_on_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """posts_utc rows falling Monday to Friday in UTC, by date."""
    u = utc_posts(load_posts(spark, data_dir))
    # Tie-breaking keys let the range partitioner split a date that holds many posts.
    return u.where(F.col("weekday").isNotNull() & ~F.col("weekday").isin(WEEKEND)).orderBy(
        "tweet_date", "utc_time", "post_id"
    )


def posts_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per 0.1-degree cell, busiest first."""
    return geo_grid(load_posts(spark, data_dir))


def posts_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable post with UTC hour, weekday and part of the day."""
    return labelled_posts(load_posts(spark, data_dir))


def posts_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per part of the UTC day, Morning to Night."""
    return by_day_part(load_posts(spark, data_dir))


def posts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC weekday, in thousands too, Monday first."""
    return by_weekday(load_posts(spark, data_dir))


def posts_busy_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday groups strictly above the mean group count (at most eight groups)."""
    return above_mean(by_weekday(load_posts(spark, data_dir)), "total_tweets", "avg_tweets")


def posts_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cells with the most posts, labelled ``(lon, lat)``."""
    g = gridded(load_posts(spark, data_dir))
    counts = count_by(g.select(cell_label("longitude_rounded", "latitude_rounded").alias("location")), "location", name="num_tweets")
    return top_k(counts, 10, [F.col("num_tweets").desc(), F.col("location").asc_nulls_last()])


def posts_weekday_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC weekday and part of the day."""
    return count_by(labelled_posts(load_posts(spark, data_dir)), "weekday", "time_period")


def posts_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC hour of the day."""
    return count_by(labelled_posts(load_posts(spark, data_dir)), "hour_of_day").orderBy(
        F.col("hour_of_day").asc_nulls_first()
    )


def posts_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC calendar date."""
    return count_by(utc_posts(load_posts(spark, data_dir)), "tweet_date").orderBy(
        F.col("tweet_date").asc_nulls_first()
    )


def posts_cells_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per 0.1-degree cell and part of the UTC day."""
    g = gridded(load_posts(spark, data_dir)).withColumn("time_period", day_part("hour_of_day"))
    return count_by(g, "longitude_rounded", "latitude_rounded", "time_period")


def posts_distinct_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of occupied cells (HyperLogLog++, about 2% relative error)."""
    g = gridded(load_posts(spark, data_dir)).where(
        F.col("longitude_rounded").isNotNull() & F.col("latitude_rounded").isNotNull()
    )
    cell = F.struct("longitude_rounded", "latitude_rounded")
    return g.agg(F.approx_count_distinct(cell, 0.02).cast("long").alias("cells"))


def posts_hot_cells_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose posts in one UTC hour exceed twice the cell's mean per hour of the day.

    The mean spreads the cell's posts with a known hour over all 24 hours. Counts are taken
    per (cell, hour) first; the per-cell total is a window over that aggregate, at most 24
    rows per cell. Cells with a NULL coordinate and posts with no hour are left out.
    """
    g = gridded(load_posts(spark, data_dir)).where(
        F.col("longitude_rounded").isNotNull() & F.col("latitude_rounded").isNotNull() & F.col("hour_of_day").isNotNull()
    )
    counts = count_by(g, "longitude_rounded", "latitude_rounded", "hour_of_day")
    cell = Window.partitionBy("longitude_rounded", "latitude_rounded")
    with_mean = counts.withColumn("hourly_mean", F.sum("count").over(cell) / F.lit(24.0))
    return with_mean.where(F.col("count") > F.lit(2) * F.col("hourly_mean")).select(
        "longitude_rounded", "latitude_rounded", "hour_of_day", "count", "hourly_mean"
    )


def quarantine_reasons(posts: DataFrame) -> DataFrame:
    """Rows that cannot be placed in time or space, with the first failing check."""
    tz_ok = whole_hours("timezone").isNotNull()
    ts_ok = parse_wall_clock("timestamp", LOCAL_TIME_PATTERN, LOCAL_TIME_SHAPE).isNotNull()
    xy_ok = decimal_or_null("longitude").isNotNull() & decimal_or_null("latitude").isNotNull()
    reason = (
        F.when(~F.coalesce(tz_ok, F.lit(False)), F.lit("bad_timezone"))
        .when(~ts_ok, F.lit("bad_timestamp"))
        .when(~xy_ok, F.lit("bad_coordinates"))
    )
    return posts.select("post_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def posts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplaceable rows with a reason, written to a fresh quarantine folder and read back."""
    rejected = quarantine_reasons(load_posts(spark, data_dir))
    return write_quarantine(rejected, fresh_folder(spark, "quarantine/posts"))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Independent statements of what each job returns, over a view named ``posts``; the tests
# run them in DuckDB and compare results with the Spark jobs.

USABLE_POSTS_SQL = r"""
WITH raw AS (
  SELECT post_id, longitude, latitude, "timestamp",
    CASE WHEN regexp_full_match(trim(timezone), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(trunc(CAST(trim(timezone) AS DOUBLE)) AS INTEGER) END AS timezone,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{14}')
         THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS local_time,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(round(CAST(trim(longitude) AS DECIMAL(38, 12)), 1) AS DOUBLE) END AS lon_r,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(round(CAST(trim(latitude) AS DECIMAL(38, 12)), 1) AS DOUBLE) END AS lat_r
  FROM posts
), usable AS (
  SELECT *, local_time - timezone * INTERVAL 1 HOUR AS utc_time
  FROM raw WHERE timezone IS NOT NULL
)
SELECT *, CAST(utc_time AS DATE) AS tweet_date, dayname(utc_time) AS weekday,
  CAST(hour(utc_time) AS INTEGER) AS hour_of_day,
  CASE WHEN hour(utc_time) BETWEEN 5 AND 11 THEN 'Morning'
       WHEN hour(utc_time) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(utc_time) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS time_period
FROM usable
"""

POSTS_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM posts"

POSTS_UTC_SQL = f"""
SELECT post_id, longitude, latitude, "timestamp", timezone, utc_time, tweet_date, weekday
FROM ({USABLE_POSTS_SQL})
"""

POSTS_ON_WEEKDAYS_SQL = f"""
SELECT post_id, longitude, latitude, "timestamp", timezone, utc_time, tweet_date, weekday
FROM ({USABLE_POSTS_SQL})
WHERE weekday IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
ORDER BY tweet_date
"""

POSTS_GEO_GRID_SQL = f"""
SELECT lon_r AS longitude_rounded, lat_r AS latitude_rounded, CAST(count(*) AS BIGINT) AS count
FROM ({USABLE_POSTS_SQL}) GROUP BY ALL ORDER BY count DESC, longitude_rounded, latitude_rounded
"""

POSTS_DAY_PARTS_SQL = f"""
SELECT post_id, hour_of_day, weekday, time_period FROM ({USABLE_POSTS_SQL})
"""

POSTS_BY_DAY_PART_SQL = f"""
SELECT time_period, CAST(count(*) AS BIGINT) AS count FROM ({USABLE_POSTS_SQL})
GROUP BY time_period
ORDER BY list_position(['Morning', 'Afternoon', 'Evening', 'Night'], time_period)
"""

POSTS_BY_WEEKDAY_SQL = f"""
SELECT weekday, CAST(count(*) AS BIGINT) AS total_tweets, CAST(count(*) // 1000 AS INTEGER) AS tweets_k,
  CAST(isodow(min(utc_time)) AS INTEGER) AS day_index
FROM ({USABLE_POSTS_SQL}) GROUP BY weekday ORDER BY day_index NULLS FIRST
"""

POSTS_BUSY_WEEKDAYS_SQL = f"""
WITH w AS ({POSTS_BY_WEEKDAY_SQL})
SELECT *, (SELECT avg(total_tweets) FROM w) AS avg_tweets FROM w
WHERE total_tweets > (SELECT avg(total_tweets) FROM w)
"""

POSTS_TOP_LOCATIONS_SQL = f"""
SELECT '(' || CAST(lon_r AS VARCHAR) || ', ' || CAST(lat_r AS VARCHAR) || ')' AS location,
  CAST(count(*) AS BIGINT) AS num_tweets
FROM ({USABLE_POSTS_SQL}) GROUP BY 1 ORDER BY num_tweets DESC, location ASC NULLS LAST LIMIT 10
"""

POSTS_WEEKDAY_DAY_PART_SQL = f"""
SELECT weekday, time_period, CAST(count(*) AS BIGINT) AS count FROM ({USABLE_POSTS_SQL}) GROUP BY ALL
"""

POSTS_HOURLY_PROFILE_SQL = f"""
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS count FROM ({USABLE_POSTS_SQL})
GROUP BY ALL ORDER BY hour_of_day NULLS FIRST
"""

POSTS_DAILY_COUNTS_SQL = f"""
SELECT tweet_date, CAST(count(*) AS BIGINT) AS count FROM ({USABLE_POSTS_SQL})
GROUP BY ALL ORDER BY tweet_date NULLS FIRST
"""

POSTS_CELLS_BY_DAY_PART_SQL = f"""
SELECT lon_r AS longitude_rounded, lat_r AS latitude_rounded, time_period, CAST(count(*) AS BIGINT) AS count
FROM ({USABLE_POSTS_SQL}) GROUP BY ALL
"""

POSTS_QUARANTINE_SQL = r"""
SELECT post_id, CASE
    WHEN timezone IS NULL OR NOT regexp_full_match(trim(timezone), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      THEN 'bad_timezone'
    WHEN "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '[0-9]{14}')
      OR try_strptime("timestamp", '%Y%m%d%H%M%S') IS NULL THEN 'bad_timestamp'
    WHEN longitude IS NULL OR latitude IS NULL
      OR NOT regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      OR NOT regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      THEN 'bad_coordinates' END AS reason
FROM posts WHERE reason IS NOT NULL
"""

POSTS_HOT_CELLS_BY_HOUR_SQL = f"""
WITH c AS (
  SELECT lon_r AS longitude_rounded, lat_r AS latitude_rounded, hour_of_day, CAST(count(*) AS BIGINT) AS count
  FROM ({USABLE_POSTS_SQL}) WHERE lon_r IS NOT NULL AND lat_r IS NOT NULL AND hour_of_day IS NOT NULL
  GROUP BY ALL
), m AS (SELECT *, sum(count) OVER (PARTITION BY longitude_rounded, latitude_rounded) / 24.0 AS hourly_mean FROM c)
SELECT * FROM m WHERE count > 2 * hourly_mean
"""
