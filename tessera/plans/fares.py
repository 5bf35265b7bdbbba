"""Fare statistics over clean trip rows: summaries, means by distance, duration and hour, bins,
quantiles and a least-squares fit.

A clean row has fare, distance, duration and a strictly parsed local start hour, none of them
NULL or NaN; zero and extreme values are kept on purpose, so outliers show in the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import binned_mean, least_squares, summarize
from tessera.plans.trips import load_trips, missing, start_hour

QUANTILES = [0.25, 0.5, 0.75, 0.99, 1.0]
MEASURES = ["fare", "trip_miles", "trip_seconds"]


def clean_fares(trips: DataFrame) -> DataFrame:
    """Complete fare rows: fare, trip_miles, trip_seconds and HourOfDay all present."""
    rows = trips.select(
        F.col("fare").cast("double"),
        F.col("trip_miles").cast("double"),
        F.col("trip_seconds").cast("long"),
        start_hour().alias("HourOfDay"),
    )
    return rows.where(~missing("fare") & ~missing("trip_miles") & ~missing("trip_seconds") & F.col("HourOfDay").isNotNull())


def mean_fare_by(clean: DataFrame, key: str) -> DataFrame:
    return clean.groupBy(key).agg(F.avg("fare").alias("avg_fare")).orderBy(key)


def fares_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete fare rows from all trips, with the local start hour."""
    return clean_fares(load_trips(spark, data_dir))


def fares_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of fare, distance and duration."""
    return summarize(fares_clean(spark, data_dir), MEASURES)


def fares_by_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per exact distance."""
    return mean_fare_by(fares_clean(spark, data_dir), "trip_miles")


def fares_by_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per exact duration in seconds."""
    return mean_fare_by(fares_clean(spark, data_dir), "trip_seconds")


def fares_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per local start hour."""
    return mean_fare_by(fares_clean(spark, data_dir), "HourOfDay")


def fares_by_miles_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per 10-mile bin over [0, 100)."""
    m = F.col("trip_miles")
    idx = F.when((m >= 0) & (m < 100), F.floor(m / F.lit(10.0)))
    return binned_mean(fares_clean(spark, data_dir), idx, 10, "fare", "avg_fare")


def fares_by_duration_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per 15-minute bin over [0, 120) minutes (whole seconds, exact integer bins)."""
    s = F.col("trip_seconds")
    idx = F.when((s >= 0) & (s < 7200), F.floor(s / F.lit(900)))
    return binned_mean(fares_clean(spark, data_dir), idx, 15, "fare", "avg_fare")


def fares_by_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup area and local start hour."""
    t = load_trips(spark, data_dir).select(
        F.col("pickup_community_area").cast("long"), start_hour().alias("HourOfDay"), F.col("fare").cast("double")
    )
    t = t.where(F.col("pickup_community_area").isNotNull() & ~missing("fare") & F.col("HourOfDay").isNotNull())
    return t.groupBy("pickup_community_area", "HourOfDay").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare")
    )


def fares_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles, 99th percentile and maximum of each measure (rank error 1e-4 n)."""
    clean = fares_clean(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    arrays = clean.agg(
        *[F.percentile_approx(F.col(c).cast("double"), qs, 10000).alias(c) for c in MEASURES]
    )
    zipped = arrays.select(F.explode(F.arrays_zip(qs.alias("quantile"), *[F.col(c) for c in MEASURES])).alias("z"))
    return zipped.select(
        F.col("z.quantile").cast("double").alias("quantile"), *[F.col(f"z.{c}").cast("double").alias(c) for c in MEASURES]
    )


def fares_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare = intercept + a * trip_miles + b * trip_seconds, with r2 and n."""
    fit = least_squares(fares_clean(spark, data_dir), "fare", ["trip_miles", "trip_seconds"])
    return fit.select(
        "intercept", F.col("b_trip_miles").alias("a"), F.col("b_trip_seconds").alias("b"), "r2", "n"
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

CLEAN_FARES_SQL = r"""
SELECT fare, trip_miles, CAST(trip_seconds AS BIGINT) AS trip_seconds,
  CAST(hour(CASE WHEN regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
        THEN try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS HourOfDay
FROM trips
WHERE fare IS NOT NULL AND NOT isnan(fare) AND trip_miles IS NOT NULL AND NOT isnan(trip_miles)
  AND trip_seconds IS NOT NULL AND HourOfDay IS NOT NULL
"""

FARES_CLEAN_SQL = CLEAN_FARES_SQL

FARES_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_FARES_SQL})
SELECT 'count' AS summary, CAST(count(fare) AS DOUBLE) AS fare, CAST(count(trip_miles) AS DOUBLE) AS trip_miles,
  CAST(count(trip_seconds) AS DOUBLE) AS trip_seconds FROM c
UNION ALL SELECT 'mean', avg(fare), avg(trip_miles), avg(trip_seconds) FROM c
UNION ALL SELECT 'stddev', stddev_samp(fare), stddev_samp(trip_miles), stddev_samp(trip_seconds) FROM c
UNION ALL SELECT 'min', min(fare), min(trip_miles), min(trip_seconds) FROM c
UNION ALL SELECT 'max', max(fare), max(trip_miles), max(trip_seconds) FROM c
"""

FARES_BY_MILES_SQL = f"SELECT trip_miles, avg(fare) AS avg_fare FROM ({CLEAN_FARES_SQL}) GROUP BY 1 ORDER BY 1"
FARES_BY_SECONDS_SQL = f"SELECT trip_seconds, avg(fare) AS avg_fare FROM ({CLEAN_FARES_SQL}) GROUP BY 1 ORDER BY 1"
FARES_BY_HOUR_SQL = f"SELECT HourOfDay, avg(fare) AS avg_fare FROM ({CLEAN_FARES_SQL}) GROUP BY 1 ORDER BY 1"

FARES_BY_MILES_BIN_SQL = f"""
SELECT CAST(10 * floor(trip_miles / 10) AS DOUBLE) AS bin_lo, CAST(10 * floor(trip_miles / 10) + 10 AS DOUBLE) AS bin_hi,
  avg(fare) AS avg_fare
FROM ({CLEAN_FARES_SQL}) WHERE trip_miles >= 0 AND trip_miles < 100 GROUP BY 1, 2 ORDER BY 1
"""

FARES_BY_DURATION_BIN_SQL = f"""
SELECT CAST(15 * (trip_seconds // 900) AS DOUBLE) AS bin_lo, CAST(15 * (trip_seconds // 900) + 15 AS DOUBLE) AS bin_hi,
  avg(fare) AS avg_fare
FROM ({CLEAN_FARES_SQL}) WHERE trip_seconds >= 0 AND trip_seconds < 7200 GROUP BY 1, 2 ORDER BY 1
"""

FARES_BY_AREA_HOUR_SQL = r"""
WITH t AS (
  SELECT CAST(pickup_community_area AS BIGINT) AS pickup_community_area, fare,
    CAST(hour(CASE WHEN regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
          THEN try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS HourOfDay
  FROM trips
)
SELECT pickup_community_area, HourOfDay, CAST(count(*) AS BIGINT) AS trips, avg(fare) AS avg_fare
FROM t WHERE pickup_community_area IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND HourOfDay IS NOT NULL
GROUP BY 1, 2
"""

FARES_LINEAR_FIT_SQL = f"""
WITH c AS ({CLEAN_FARES_SQL}),
m AS (
  SELECT count(*) AS n,
    covar_pop(trip_miles, trip_miles) * count(*) AS sxx, covar_pop(trip_miles, trip_seconds) * count(*) AS sxz,
    covar_pop(trip_seconds, trip_seconds) * count(*) AS szz, covar_pop(trip_miles, fare) * count(*) AS sxy,
    covar_pop(trip_seconds, fare) * count(*) AS szy, covar_pop(fare, fare) * count(*) AS syy,
    avg(trip_miles) AS mx, avg(trip_seconds) AS mz, avg(fare) AS my
  FROM c
),
f AS (
  SELECT *, (sxy * szz - szy * sxz) / (sxx * szz - sxz * sxz) AS a,
    (szy * sxx - sxy * sxz) / (sxx * szz - sxz * sxz) AS b FROM m
)
SELECT my - a * mx - b * mz AS intercept, a, b, (a * sxy + b * szy) / syy AS r2, CAST(n AS BIGINT) AS n FROM f
"""
