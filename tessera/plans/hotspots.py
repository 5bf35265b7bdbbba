"""Hot spots of posts that reach over several grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import above_mean, count_by
from tessera.operators.components import components
from tessera.plans.posts import POSTS_GEO_GRID_SQL, gridded, load_posts
from tessera.workspace import cut_lineage


def touching(cells: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between cells, given as structs of whole tenths of a degree, that are at most one step apart each way.

    Every cell looks up its neighbours by name, half of the eight being enough. There are no links across 180 degrees.
    """
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in [(0, 1), (1, -1), (1, 0), (1, 1)]])
    looked_up = cells.select("cell", F.explode(steps).alias("step")).select(
        F.col("cell").alias("a"),
        F.struct((F.col("cell.x") + F.col("step.x")).alias("x"), (F.col("cell.y") + F.col("step.y")).alias("y")).alias("cell"),
    )
    return looked_up.join(cells.select("cell"), "cell").select("a", F.col("cell").alias("b"))


def hotspot_regions(posts: DataFrame) -> DataFrame:
    """Neighbouring grid cells with more posts than the mean cell, joined into regions with their busiest cell and extent."""
    counts = count_by(gridded(posts), "longitude_rounded", "latitude_rounded", name="posts").toDF("longitude", "latitude", "posts")
    placed = counts.where("longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)")
    tenths = lambda c: F.round(F.col(c) * 10).cast("long")
    busy = cut_lineage(above_mean(placed, "posts", "_mean").withColumn("cell", F.struct(tenths("longitude").alias("x"), tenths("latitude").alias("y"))).drop("_mean"))
    regions = components(touching(busy)).withColumnRenamed("node", "cell")
    peak = F.max(F.struct("posts", (-F.col("longitude")).alias("west"), (-F.col("latitude")).alias("south")))
    return (
        busy.join(regions, "cell", "left")
        .groupBy(F.coalesce("component", "cell").alias("region"))
        .agg(
            peak.alias("peak"),
            F.count("*").alias("cells"),
            F.sum("posts").alias("posts"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
        )
        # 0.0 - x turns a negated zero back into 0.0.
        .select((0.0 - F.col("peak.west")).alias("peak_longitude"), (0.0 - F.col("peak.south")).alias("peak_latitude"), "cells", "posts", "west", "east", "south", "north")
    )


def posts_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions of neighbouring grid cells that are busier than the mean cell."""
    return hotspot_regions(load_posts(spark, data_dir))


POSTS_HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE g AS (
  SELECT longitude_rounded AS lon, latitude_rounded AS lat, count AS n FROM ({POSTS_GEO_GRID_SQL})
  WHERE longitude_rounded IS NOT NULL AND latitude_rounded IS NOT NULL AND NOT isnan(longitude_rounded) AND NOT isnan(latitude_rounded)
), busy AS (
  SELECT *, CAST(round(lon * 10) AS BIGINT) AS x, CAST(round(lat * 10) AS BIGINT) AS y, row_number() OVER (ORDER BY lon, lat) AS id
  FROM g WHERE n > (SELECT avg(n) FROM g)
), near AS (SELECT a.id, b.id AS other FROM busy a JOIN busy b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
reach(id, other) AS (SELECT id, id FROM busy UNION SELECT r.id, near.other FROM reach r JOIN near ON near.id = r.other),
region AS (SELECT id, min(other) AS region FROM reach GROUP BY id)
SELECT first(lon ORDER BY n DESC, lon, lat) AS peak_longitude, first(lat ORDER BY n DESC, lon, lat) AS peak_latitude,
  CAST(count(*) AS BIGINT) AS cells, CAST(sum(n) AS BIGINT) AS posts, min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
FROM busy JOIN region USING (id) GROUP BY region
"""
