"""Loading taxi trips from CSV files as the city publishes them into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.times import parse_wall_clock
from tessera.plans.trips import START_PATTERN, START_SHAPE
from tessera.sources.tables import conform
from tessera.workspace import fresh_folder

TEXT, WHOLE, NUMBER = T.StringType(), T.LongType(), T.DoubleType()
#: The columns of an export, in the order of the table.
PUBLISHED = {
    "trip_id": TEXT,
    "taxi_id": TEXT,
    "trip_start_timestamp": TEXT,
    "trip_end_timestamp": TEXT,
    "trip_seconds": WHOLE,
    "trip_miles": NUMBER,
    "pickup_census_tract": TEXT,
    "dropoff_census_tract": TEXT,
    "pickup_community_area": WHOLE,
    "dropoff_community_area": WHOLE,
    "fare": NUMBER,
    "tips": NUMBER,
    "tolls": NUMBER,
    "extras": NUMBER,
    "trip_total": NUMBER,
    "payment_type": TEXT,
    "company": TEXT,
    "pickup_centroid_latitude": NUMBER,
    "pickup_centroid_longitude": NUMBER,
    "dropoff_centroid_latitude": NUMBER,
    "dropoff_centroid_longitude": NUMBER,
}
TIMES = {"trip_start_timestamp": "trip_start", "trip_end_timestamp": "trip_end"}


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export as text; quoted fields may hold commas, doubled quotes and line breaks.

    Files with line breaks in fields cannot be split, so publish large exports as many files. All
    files of one path must share their column order.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    return reader.csv(path)


def typed_trips(export: DataFrame) -> DataFrame:
    """One typed row per trip of an export of text columns, whatever their order and the case of their headers.

    Fields that do not fit their type, empty ones and missing columns give NULL. Rows sharing a ``trip_id``
    are copies; rows without one are all kept.
    """
    known = {c.lower().replace(" ", "_") for c in export.columns}
    absent = {name: F.lit(None).cast("string") for name in PUBLISHED if name not in known}
    schema = T.StructType([T.StructField(name, kind) for name, kind in PUBLISHED.items()])
    trips = conform(export.withColumns(absent) if absent else export, schema)
    columns = []
    for name, kind in PUBLISHED.items():
        if name in TIMES:
            columns.append(parse_wall_clock(name, START_PATTERN, START_SHAPE).alias(TIMES[name]))
        else:
            columns.append(F.nullif(F.col(name), F.lit("")).alias(name) if kind == TEXT else F.col(name))
    apart = F.when(F.col("trip_id").isNull(), F.monotonically_increasing_id())
    return trips.select(columns).withColumn("_apart", apart).dropDuplicates(["trip_id", "_apart"]).drop("_apart")


def load_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Store the trips of an export as Parquet and let the catalog name ``table`` stand for them.

    A rerun stores a new copy and only then points the name at it, so readers always find a whole
    table; earlier copies stay in the work folder.
    """
    folder = fresh_folder(spark, f"tables/{table}")
    typed_trips(read_published(spark, path)).write.parquet(folder)
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM parquet.`{folder}`")
    return spark.table(table)


TYPED_TRIPS_SQL = r"""
SELECT DISTINCT trip_id, nullif(taxi_id, '') AS taxi_id,
  CASE WHEN regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
    THEN try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') END AS trip_start,
  CASE WHEN regexp_full_match(trip_end_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
    THEN try_strptime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') END AS trip_end,
  trip_seconds, trip_miles, nullif(pickup_census_tract, '') AS pickup_census_tract,
  nullif(dropoff_census_tract, '') AS dropoff_census_tract, pickup_community_area, dropoff_community_area,
  fare, tips, tolls, extras, trip_total, nullif(payment_type, '') AS payment_type, nullif(company, '') AS company,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM trips
"""
