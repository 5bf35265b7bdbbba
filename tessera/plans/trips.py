"""Taxi trips as a network of community areas: vertices, edges, paths, rankings, components.

Every trip with both a pickup and a dropoff area is a directed edge (parallel edges and
self-loops kept). Each area's location is the candidate centroid that sorts first. Iterative
algorithms collapse parallel trips to weighted pairs first, so each step's work is bounded by
the number of distinct area pairs, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import parse_wall_clock
from tessera.operators.aggregates import min_over, top_k
from tessera.operators.graph import (
    Graph,
    all_pairs_hops,
    collapse_edges,
    connected_components,
    degrees,
    edges_from,
    hops_to,
    nearest_to,
    pagerank_fixed,
    pagerank_tolerance,
    triplets,
    vertices_from,
)
from tessera.sources.sinks import write_quarantine
from tessera.sources.tables import read_table
from tessera.workspace import fresh_folder

LANDMARK = 49
MAX_HOPS = 10
START_PATTERN = "MM/dd/yyyy hh:mm:ss a"
START_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"
VERTEX_ATTRS = ["latitude", "longitude", "census_tract"]
EDGE_MEASURES = ["trip_miles", "trip_seconds", "fare"]


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


# ---------------------------------------------------------------- table-level steps


def area_vertices(trips: DataFrame) -> DataFrame:
    """One vertex per area seen at either end; location and tract of the first candidate."""
    return vertices_from(
        trips,
        [
            ("pickup_community_area", ["pickup_centroid_latitude", "pickup_centroid_longitude", "pickup_census_tract"]),
            ("dropoff_community_area", ["dropoff_centroid_latitude", "dropoff_centroid_longitude", "dropoff_census_tract"]),
        ],
        VERTEX_ATTRS,
    ).select(
        F.col("id").cast("long"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("census_tract").cast("string"),
    )


def trip_edges(trips: DataFrame) -> DataFrame:
    """One edge per trip with both areas present, with its distance, duration and fare."""
    e = edges_from(trips, "pickup_community_area", "dropoff_community_area", {m: m for m in EDGE_MEASURES})
    return e.select(
        F.col("src").cast("long"),
        F.col("dst").cast("long"),
        F.col("trip_miles").cast("double"),
        F.col("trip_seconds").cast("long"),
        F.col("fare").cast("double"),
    )


def area_graph(trips: DataFrame) -> Graph:
    return Graph(area_vertices(trips), trip_edges(trips))


def pair_fares(edges: DataFrame) -> DataFrame:
    """Total fare per ordered pair; NULL fares skipped, NULL when all are NULL."""
    return collapse_edges(edges, F.col("fare"), name="weight")


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best ranks rounded to 6 decimals, ties by id text; id as text."""
    r = ranks.select(F.col("id").cast("string").alias("id"), F.round("pagerank", 6).alias("pagerank"))
    return top_k(r, k, [F.col("pagerank").desc(), F.col("id").asc()])


def start_hour(col: str = "trip_start_timestamp") -> F.Column:
    """Hour 0-23 of a strict ``MM/dd/yyyy hh:mm:ss AM|PM`` wall-clock time; NULL otherwise."""
    return F.hour(parse_wall_clock(col, START_PATTERN, START_SHAPE)).cast("int")


def missing(col: str) -> F.Column:
    c = F.col(col)
    return c.isNull() | F.isnan(c.cast("double"))


def quarantine_reasons(trips: DataFrame) -> DataFrame:
    """Trips unusable for the graph or fare work, with the first failing check."""
    reason = (
        F.when(F.col("pickup_community_area").isNull(), F.lit("no_pickup_area"))
        .when(F.col("dropoff_community_area").isNull(), F.lit("no_dropoff_area"))
        .when(start_hour().isNull(), F.lit("bad_start_time"))
        .when(missing("fare"), F.lit("no_fare"))
        .when(missing("trip_miles"), F.lit("no_miles"))
        .when(missing("trip_seconds"), F.lit("no_seconds"))
    )
    return trips.select("trip_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- named jobs


def trips_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the raw trips export."""
    return load_trips(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def trips_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per community area seen at either end of a trip."""
    return area_vertices(load_trips(spark, data_dir))


def trips_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per trip between its areas."""
    return trip_edges(load_trips(spark, data_dir))


def trips_enriched_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative trip per ordered pair, with both ends' location attributes."""
    trips = load_trips(spark, data_dir)
    one = min_over(trip_edges(trips), ["src", "dst"], EDGE_MEASURES, EDGE_MEASURES)
    return triplets(one, area_vertices(trips), VERTEX_ATTRS).select(
        "src", "dst", *EDGE_MEASURES, *[f"src_{a}" for a in VERTEX_ATTRS], *[f"dst_{a}" for a in VERTEX_ATTRS]
    )


def trips_same_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start and end in the same area."""
    return trip_edges(load_trips(spark, data_dir)).where(F.col("src") == F.col("dst"))


def trips_same_area_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips that start and end in the same area."""
    return trips_same_area(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def trips_nearest_to_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As written: only the areas at the smallest hop distance to area 49, within 10 hops."""
    return nearest_to(area_graph(load_trips(spark, data_dir)), LANDMARK, MAX_HOPS)


def trips_hops_to_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As intended: hop distance to area 49 from every area within 10 hops."""
    return hops_to(area_graph(load_trips(spark, data_dir)), LANDMARK, MAX_HOPS)


def trips_hops_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed hop distance between every connected ordered pair of areas."""
    return all_pairs_hops(area_graph(load_trips(spark, data_dir)))


def trips_pagerank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every area, to a 0.01 tolerance, one edge per trip."""
    return pagerank_tolerance(area_graph(load_trips(spark, data_dir)), tol=0.01)


def trips_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five areas by PageRank to a 0.01 tolerance, one edge per trip."""
    return top_ranked(trips_pagerank_all(spark, data_dir))


def trips_pagerank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As written: top five by ten-step PageRank with one unweighted edge per ordered pair."""
    g = area_graph(load_trips(spark, data_dir))
    return top_ranked(pagerank_fixed(g, steps=10, distinct_pairs=True))


def trips_pagerank_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """As intended: top five by ten-step PageRank with rank flowing in proportion to total fare."""
    g = area_graph(load_trips(spark, data_dir))
    weighted = Graph(g.vertices, pair_fares(g.edges))
    return top_ranked(pagerank_fixed(weighted, steps=10, weight="weight"))


def trips_pair_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fare of each ordered pair of areas."""
    return pair_fares(trip_edges(load_trips(spark, data_dir)))


def trips_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total fare and mean distance per ordered pair of areas."""
    return trip_edges(load_trips(spark, data_dir)).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("total_fare"), F.avg("trip_miles").alias("avg_miles")
    )


def trips_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and total fare per ordered area pair and local start hour (NULL hour when unreadable)."""
    t = load_trips(spark, data_dir).where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    )
    return t.groupBy(
        F.col("pickup_community_area").cast("long").alias("src"),
        F.col("dropoff_community_area").cast("long").alias("dst"),
        start_hour().alias("HourOfDay"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("total_fare"))


def area_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips per pickup area and local start hour, and their share of the area's trips."""
    counts = (
        trips.select(F.col("pickup_community_area").cast("long").alias("pickup_community_area"), start_hour().alias("HourOfDay"))
        .where("pickup_community_area IS NOT NULL AND HourOfDay IS NOT NULL")
        .groupBy("pickup_community_area", "HourOfDay")
        .agg(F.count("*").alias("trips"))
    )
    # At most 24 rows per area are left for the window.
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_community_area")))


def trips_area_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rhythm of every pickup area."""
    return area_hour_profile(load_trips(spark, data_dir))


def trips_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips out and in, and distinct neighbour areas, per area."""
    return degrees(area_graph(load_trips(spark, data_dir)))


def trips_connected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas grouped by undirected connectivity, labelled by the smallest member id."""
    return connected_components(area_graph(load_trips(spark, data_dir)))


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable trips with a reason, written to a fresh quarantine folder and read back."""
    rejected = quarantine_reasons(load_trips(spark, data_dir))
    return write_quarantine(rejected, fresh_folder(spark, "quarantine/trips"))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Over a view ``trips``. Graph searches are recursive CTEs; PageRank is unrolled step by step.

TRIP_EDGES_SQL = """
SELECT CAST(pickup_community_area AS BIGINT) AS src, CAST(dropoff_community_area AS BIGINT) AS dst,
  trip_miles, CAST(trip_seconds AS BIGINT) AS trip_seconds, fare
FROM trips WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
"""

AREA_VERTICES_SQL = """
WITH c AS (
  SELECT pickup_community_area AS id, pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon,
    pickup_census_tract AS tract FROM trips WHERE pickup_community_area IS NOT NULL
  UNION ALL
  SELECT dropoff_community_area, dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_census_tract
  FROM trips WHERE dropoff_community_area IS NOT NULL
)
SELECT CAST(id AS BIGINT) AS id,
  first(lat ORDER BY lat NULLS LAST, lon NULLS LAST, tract NULLS LAST) AS latitude,
  first(lon ORDER BY lat NULLS LAST, lon NULLS LAST, tract NULLS LAST) AS longitude,
  first(tract ORDER BY lat NULLS LAST, lon NULLS LAST, tract NULLS LAST) AS census_tract
FROM c GROUP BY id
"""

TRIPS_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM trips"

TRIPS_ENRICHED_EDGES_SQL = f"""
WITH e AS ({TRIP_EDGES_SQL}), v AS ({AREA_VERTICES_SQL}),
one AS (
  SELECT src, dst,
    first(trip_miles ORDER BY trip_miles NULLS LAST, trip_seconds NULLS LAST, fare NULLS LAST) AS trip_miles,
    first(trip_seconds ORDER BY trip_miles NULLS LAST, trip_seconds NULLS LAST, fare NULLS LAST) AS trip_seconds,
    first(fare ORDER BY trip_miles NULLS LAST, trip_seconds NULLS LAST, fare NULLS LAST) AS fare
  FROM e GROUP BY src, dst
)
SELECT one.*, s.latitude AS src_latitude, s.longitude AS src_longitude, s.census_tract AS src_census_tract,
  d.latitude AS dst_latitude, d.longitude AS dst_longitude, d.census_tract AS dst_census_tract
FROM one LEFT JOIN v s ON s.id = one.src LEFT JOIN v d ON d.id = one.dst
"""

TRIPS_SAME_AREA_SQL = f"SELECT * FROM ({TRIP_EDGES_SQL}) WHERE src = dst"

TRIPS_SAME_AREA_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n FROM ({TRIP_EDGES_SQL}) WHERE src = dst"

HOPS_TO_LANDMARK_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({TRIP_EDGES_SQL}) WHERE src <> dst),
v AS ({AREA_VERTICES_SQL}),
h(id, distance) AS (
  SELECT id, 0 FROM v WHERE id = 49
  UNION
  SELECT e.src, h.distance + 1 FROM h JOIN e ON e.dst = h.id WHERE h.distance < 10
)
SELECT id, CAST(49 AS BIGINT) AS landmark, CAST(min(distance) AS INTEGER) AS distance
FROM h WHERE id <> 49 GROUP BY id
"""

TRIPS_HOPS_TO_LANDMARK_SQL = HOPS_TO_LANDMARK_SQL

TRIPS_NEAREST_TO_LANDMARK_SQL = f"""
WITH d AS ({HOPS_TO_LANDMARK_SQL})
SELECT * FROM d WHERE distance = (SELECT min(distance) FROM d)
"""

TRIPS_HOPS_ALL_PAIRS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({TRIP_EDGES_SQL}) WHERE src <> dst),
n AS (SELECT count(*) AS k FROM ({AREA_VERTICES_SQL})),
h(s, t, distance) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT h.s, e.dst, h.distance + 1 FROM h JOIN e ON e.src = h.t, n WHERE h.distance < n.k AND e.dst <> h.s
)
SELECT s AS src, t AS dst, CAST(min(distance) AS INTEGER) AS distance FROM h GROUP BY s, t
"""

TRIPS_CONNECTED_AREAS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src, dst FROM ({TRIP_EDGES_SQL}) UNION SELECT dst, src FROM ({TRIP_EDGES_SQL})
),
v AS ({AREA_VERTICES_SQL}),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b)
SELECT a AS id, min(b) AS component FROM r GROUP BY a
"""

TRIPS_PAIR_FARES_SQL = f"SELECT src, dst, sum(fare) AS weight FROM ({TRIP_EDGES_SQL}) GROUP BY src, dst"

TRIPS_PAIR_COUNTS_SQL = f"""
SELECT src, dst, CAST(count(*) AS BIGINT) AS trips, sum(fare) AS total_fare, avg(trip_miles) AS avg_miles
FROM ({TRIP_EDGES_SQL}) GROUP BY src, dst
"""

TRIPS_DEGREES_SQL = f"""
WITH e AS ({TRIP_EDGES_SQL}), v AS ({AREA_VERTICES_SQL})
SELECT v.id,
  CAST((SELECT count(*) FROM e WHERE e.src = v.id) AS BIGINT) AS out_trips,
  CAST((SELECT count(*) FROM e WHERE e.dst = v.id) AS BIGINT) AS in_trips,
  CAST((SELECT count(DISTINCT dst) FROM e WHERE e.src = v.id) AS BIGINT) AS out_areas,
  CAST((SELECT count(DISTINCT src) FROM e WHERE e.dst = v.id) AS BIGINT) AS in_areas
FROM v
"""


def _fixed_pagerank_sql(links_sql: str, steps: int = 10) -> str:
    """Ten-step PageRank unrolled into one materialised CTE per step."""
    ctes = [
        f"v AS MATERIALIZED ({AREA_VERTICES_SQL})",
        f"l AS MATERIALIZED ({links_sql})",
        "r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS r FROM v)",
    ]
    for i in range(1, steps + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(m.s, 0) AS r FROM v LEFT JOIN "
            f"(SELECT l.dst, sum(q.r * l.p) AS s FROM r{i - 1} q JOIN l ON l.src = q.id GROUP BY l.dst) m "
            f"ON m.dst = v.id)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, r FROM r{steps}"


def _tolerance_pagerank_sql(links_sql: str, steps: int = 60) -> str:
    """Delta PageRank unrolled; once no delta exceeds 0.01, further steps change nothing."""
    ctes = [
        f"v AS MATERIALIZED ({AREA_VERTICES_SQL})",
        f"l AS MATERIALIZED ({links_sql})",
        "s0 AS MATERIALIZED (SELECT id, 0.15::DOUBLE AS r, 0.15::DOUBLE AS d FROM v)",
    ]
    for i in range(1, steps + 1):
        ctes.append(
            f"s{i} AS MATERIALIZED (SELECT q.id, q.r + coalesce(m.nd, 0) AS r, coalesce(m.nd, 0) AS d "
            f"FROM s{i - 1} q LEFT JOIN (SELECT l.dst, 0.85 * sum(a.d * l.p) AS nd FROM s{i - 1} a "
            f"JOIN l ON l.src = a.id WHERE a.d > 0.01 GROUP BY l.dst) m ON m.dst = q.id)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, r FROM s{steps}"


PAIR_LINKS_SQL = f"""
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS p
FROM (SELECT DISTINCT src, dst FROM ({TRIP_EDGES_SQL}))
"""

FARE_LINKS_SQL = f"""
WITH w AS (SELECT src, dst, sum(fare) AS w FROM ({TRIP_EDGES_SQL}) GROUP BY src, dst HAVING sum(fare) > 0)
SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM w
"""

TRIP_LINKS_SQL = f"""
WITH c AS (SELECT src, dst, count(*) AS w FROM ({TRIP_EDGES_SQL}) GROUP BY src, dst)
SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM c
"""


def _top5_sql(ranks_sql: str) -> str:
    return f"""
WITH r AS ({ranks_sql}), t AS (SELECT sum(r) AS s, count(*) AS n FROM r)
SELECT CAST(id AS VARCHAR) AS id, round(r * n / s, 6) AS pagerank FROM r, t
ORDER BY pagerank DESC, id LIMIT 5
"""


TRIPS_PAGERANK_PAIRS_SQL = _top5_sql(_fixed_pagerank_sql(PAIR_LINKS_SQL))
TRIPS_PAGERANK_FARES_SQL = _top5_sql(_fixed_pagerank_sql(FARE_LINKS_SQL))

TOLERANCE_PAGERANK_SQL = _tolerance_pagerank_sql(TRIP_LINKS_SQL)

TRIPS_PAGERANK_SQL = _top5_sql(TOLERANCE_PAGERANK_SQL)

TRIPS_PAGERANK_ALL_SQL = f"""
WITH r AS ({TOLERANCE_PAGERANK_SQL}), t AS (SELECT sum(r) AS s, count(*) AS n FROM r)
SELECT id, r * n / s AS pagerank FROM r, t
"""

TRIPS_QUARANTINE_SQL = r"""
SELECT trip_id, CASE
  WHEN pickup_community_area IS NULL THEN 'no_pickup_area'
  WHEN dropoff_community_area IS NULL THEN 'no_dropoff_area'
  WHEN trip_start_timestamp IS NULL
    OR NOT regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
    OR try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') IS NULL THEN 'bad_start_time'
  WHEN fare IS NULL OR isnan(fare) THEN 'no_fare'
  WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 'no_miles'
  WHEN trip_seconds IS NULL THEN 'no_seconds' END AS reason
FROM trips WHERE reason IS NOT NULL
"""

TRIPS_HOURLY_FLOWS_SQL = r"""
SELECT CAST(pickup_community_area AS BIGINT) AS src, CAST(dropoff_community_area AS BIGINT) AS dst,
  CAST(hour(CASE WHEN regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
        THEN try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS HourOfDay,
  CAST(count(*) AS BIGINT) AS trips, sum(fare) AS total_fare
FROM trips WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
GROUP BY 1, 2, 3
"""

TRIPS_AREA_HOUR_PROFILE_SQL = r"""
WITH t AS (
  SELECT CAST(pickup_community_area AS BIGINT) AS pickup_community_area,
    CAST(hour(CASE WHEN regexp_full_match(trip_start_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
          THEN try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS HourOfDay
  FROM trips
)
SELECT pickup_community_area, HourOfDay, CAST(count(*) AS BIGINT) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_community_area) AS share
FROM t WHERE pickup_community_area IS NOT NULL AND HourOfDay IS NOT NULL GROUP BY 1, 2
"""
