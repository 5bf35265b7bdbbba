"""End-to-end jobs: read a raw export, publish headed CSV folders, return a one-row summary.

Each job configures object-store access from the environment, reads its input (CSV with a
header, or Parquet), and writes every output folder with Spark's overwrite mode, so a rerun
replaces the earlier copy instead of appending to it. Point ``output_root`` at a folder the
job owns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.times import monday_first_index
from tessera.operators.graph import Graph, pagerank_fixed, pagerank_tolerance
from tessera.plans import fares, posts, ratings, trips
from tessera.sources.sinks import write_csv
from tessera.sources.tables import configure_object_store, read_export, table_path
from tessera.workspace import cut_lineage, fresh_folder

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.StringType()),
        T.StructField("trip_seconds", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_census_tract", T.StringType()),
        T.StructField("dropoff_census_tract", T.StringType()),
        T.StructField("pickup_community_area", T.LongType()),
        T.StructField("dropoff_community_area", T.LongType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("pickup_centroid_latitude", T.DoubleType()),
        T.StructField("pickup_centroid_longitude", T.DoubleType()),
        T.StructField("dropoff_centroid_latitude", T.DoubleType()),
        T.StructField("dropoff_centroid_longitude", T.DoubleType()),
    ]
)


def publish_posts(spark: SparkSession, source: str, output_root: str, env: Mapping[str, str] | None = None) -> DataFrame:
    """Count the raw posts, normalise to UTC, publish grid, day-part and weekday profiles.

    The expensive per-row parsing runs once: every output is derived from one aggregate per
    (cell, part of day, weekday), which is checkpointed and is far smaller than the input.
    """
    configure_object_store(spark, env)
    raw = read_export(spark, source)
    total = raw.agg(F.count(F.lit(1)).alias("total_rows"))
    fine = (
        posts.gridded(raw)
        .withColumn("time_period", posts.day_part("hour_of_day"))
        .groupBy("longitude_rounded", "latitude_rounded", "time_period", "weekday")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fine = cut_lineage(fine)
    grid = (
        fine.groupBy("longitude_rounded", "latitude_rounded")
        .agg(F.sum("n").alias("count"))
        .orderBy(F.col("count").desc())
    )
    order = F.array_position(F.array(*[F.lit(x) for x in posts.DAY_PART_ORDER]), F.col("time_period"))
    day_parts = fine.groupBy("time_period").agg(F.sum("n").alias("count")).orderBy(order)
    weekdays = (
        fine.groupBy("weekday")
        .agg(F.sum("n").alias("total_tweets"))
        .select(
            "weekday",
            "total_tweets",
            F.floor(F.col("total_tweets") / F.lit(1000)).cast("int").alias("tweets_k"),
            monday_first_index("weekday").alias("day_index"),
        )
        .orderBy(F.col("day_index").asc_nulls_first())
    )
    write_csv(grid, f"{output_root}/posts_geo_grid")
    write_csv(day_parts, f"{output_root}/posts_by_day_part", single_file=True)
    write_csv(weekdays, f"{output_root}/posts_by_weekday", single_file=True)
    kept = fine.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("kept_rows")).first()["kept_rows"]
    n = total.first()["total_rows"]
    return spark.createDataFrame([(n, kept)], "total_rows long, kept_rows long")


def publish_ratings(
    spark: SparkSession,
    ratings_source: str,
    movies_source: str,
    output_root: str,
    env: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load typed ratings and titles; publish band, half-year, genre, yearly and segment counts."""
    configure_object_store(spark, env)
    r = read_export(spark, ratings_source, RATINGS_SCHEMA)
    m = read_export(spark, movies_source, MOVIES_SCHEMA)
    users = cut_lineage(ratings.user_counts(r))
    segments = users.groupBy("user_category").agg(F.count(F.lit(1)).alias("user_count"))
    write_csv(ratings.by_band(r), f"{output_root}/ratings_by_band", single_file=True)
    write_csv(ratings.by_half_year(r), f"{output_root}/ratings_by_half_year", single_file=True)
    write_csv(ratings.by_genre(r, m), f"{output_root}/ratings_by_genre", single_file=True)
    write_csv(ratings.by_year(r), f"{output_root}/ratings_by_year", single_file=True)
    write_csv(segments, f"{output_root}/ratings_user_segments", single_file=True)
    return users.agg(
        F.sum("rating_count").cast("long").alias("n_ratings"), F.count(F.lit(1)).cast("long").alias("unique_users")
    ).select(F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "unique_users")


def publish_trips(spark: SparkSession, source: str, output_root: str, env: Mapping[str, str] | None = None) -> DataFrame:
    """Build the area graph from typed trips, rank areas two ways, publish rankings and clean fares."""
    configure_object_store(spark, env)
    t = read_export(spark, source, TRIPS_SCHEMA)
    vertices = cut_lineage(trips.area_vertices(t))
    edges = trips.trip_edges(t)
    g = Graph(vertices, edges)
    write_csv(trips.top_ranked(pagerank_tolerance(g, tol=0.01)), f"{output_root}/trips_pagerank", single_file=True)
    write_csv(
        trips.top_ranked(pagerank_fixed(g, steps=10, distinct_pairs=True)),
        f"{output_root}/trips_pagerank_pairs",
        single_file=True,
    )
    write_csv(fares.clean_fares(t), f"{output_root}/fares_clean")
    counts = t.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull(), 1)).alias("n_edges"),
        F.count(F.when(F.col("pickup_community_area") == F.col("dropoff_community_area"), 1)).alias("n_same_area"),
    ).first()
    n_vertices = vertices.count()
    return spark.createDataFrame(
        [(counts["n_trips"], n_vertices, counts["n_edges"], counts["n_same_area"])],
        "n_trips long, n_vertices long, n_edges long, n_same_area long",
    )


# ---------------------------------------------------------------- named jobs over a table folder


def posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole posts job over the ``posts`` table, publishing into a fresh output folder."""
    return publish_posts(spark, table_path(data_dir, "posts"), fresh_folder(spark, "reports/posts"))


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ratings job over the ``ratings`` and ``movies`` tables."""
    return publish_ratings(
        spark, table_path(data_dir, "ratings"), table_path(data_dir, "movies"), fresh_folder(spark, "reports/ratings")
    )


def trips_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trips job over the ``trips`` table."""
    return publish_trips(spark, table_path(data_dir, "trips"), fresh_folder(spark, "reports/trips"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

POSTS_REPORT_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE regexp_full_match(trim(timezone), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS BIGINT) AS kept_rows
FROM posts
"""

RATINGS_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT userId) AS BIGINT) AS unique_users FROM ratings
"""

TRIPS_GRAPH_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_trips,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT pickup_community_area AS a FROM trips
     UNION SELECT dropoff_community_area FROM trips) WHERE a IS NOT NULL) AS n_vertices,
  CAST(count(*) FILTER (WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL) AS BIGINT) AS n_edges,
  CAST(count(*) FILTER (WHERE pickup_community_area = dropoff_community_area) AS BIGINT) AS n_same_area
FROM trips
"""
