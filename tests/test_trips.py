import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.graph import Graph, hops_to, nearest_to, pagerank_fixed, pagerank_tolerance, shortest_links
from tessera.plans import trips as T
from tests.oracle import assert_same, run_sql

CASES = [
    (T.trips_count, T.TRIPS_COUNT_SQL),
    (T.trips_vertices, T.AREA_VERTICES_SQL),
    (T.trips_edges, T.TRIP_EDGES_SQL),
    (T.trips_enriched_edges, T.TRIPS_ENRICHED_EDGES_SQL),
    (T.trips_same_area, T.TRIPS_SAME_AREA_SQL),
    (T.trips_same_area_count, T.TRIPS_SAME_AREA_COUNT_SQL),
    (T.trips_hops_to_landmark, T.TRIPS_HOPS_TO_LANDMARK_SQL),
    (T.trips_nearest_to_landmark, T.TRIPS_NEAREST_TO_LANDMARK_SQL),
    (T.trips_hops_all_pairs, T.TRIPS_HOPS_ALL_PAIRS_SQL),
    (T.trips_connected_areas, T.TRIPS_CONNECTED_AREAS_SQL),
    (T.trips_pair_fares, T.TRIPS_PAIR_FARES_SQL),
    (T.trips_pair_counts, T.TRIPS_PAIR_COUNTS_SQL),
    (T.trips_degrees, T.TRIPS_DEGREES_SQL),
    (T.trips_pagerank_pairs, T.TRIPS_PAGERANK_PAIRS_SQL),
    (T.trips_pagerank_fares, T.TRIPS_PAGERANK_FARES_SQL),
    (T.trips_pagerank, T.TRIPS_PAGERANK_SQL),
    (T.trips_pagerank_all, T.TRIPS_PAGERANK_ALL_SQL),
    (T.trips_quarantine, T.TRIPS_QUARANTINE_SQL),
    (T.trips_hourly_flows, T.TRIPS_HOURLY_FLOWS_SQL),
    (T.trips_area_hour_profile, T.TRIPS_AREA_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder), rel=1e-6)


EDGES = [(1, 2, 10.0), (1, 2, 10.0), (1, 3, 60.0), (2, 3, 5.0), (3, 1, 5.0), (3, 4, 15.0), (3, 3, 0.0), (5, 1, 1.0)]


@pytest.fixture()
def small_graph(spark):
    # A made-up graph with a parallel edge, a self-loop, a zero weight, a sink (4) and a source-only vertex (5).
    e = spark.createDataFrame(EDGES, "src long, dst long, fare double")
    v = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    return Graph(v, e)


def _power_iteration(weights: dict, n: int = 5, steps: int = 10) -> np.ndarray:
    out = np.zeros(n + 1)
    for (s, _), w in weights.items():
        out[s] += w
    r = np.ones(n + 1)
    r[0] = 0
    for _ in range(steps):
        nr = np.full(n + 1, 0.15)
        nr[0] = 0
        for (s, d), w in weights.items():
            nr[d] += 0.85 * r[s] * w / out[s]
        r = nr
    return r[1:] * n / r[1:].sum()


def _ranks(df):
    return np.array([r.pagerank for r in df.orderBy("id").collect()])


def test_fixed_pagerank_three_ways(spark, small_graph):
    per_trip = {}
    for s, d, _ in EDGES:
        per_trip[(s, d)] = per_trip.get((s, d), 0) + 1
    pairs = {k: 1 for k in per_trip}
    fares = {}
    for s, d, f in EDGES:
        fares[(s, d)] = fares.get((s, d), 0) + f
    fares = {k: v for k, v in fares.items() if v > 0}
    np.testing.assert_allclose(_ranks(pagerank_fixed(small_graph)), _power_iteration(per_trip), rtol=1e-9)
    np.testing.assert_allclose(_ranks(pagerank_fixed(small_graph, distinct_pairs=True)), _power_iteration(pairs), rtol=1e-9)
    weighted = Graph(small_graph.vertices, T.pair_fares(small_graph.edges))
    np.testing.assert_allclose(_ranks(pagerank_fixed(weighted, weight="weight")), _power_iteration(fares), rtol=1e-9)
    np.testing.assert_allclose(
        _ranks(pagerank_fixed(small_graph)), [1.073982, 0.897746, 1.911829, 0.833367, 0.283077], atol=2e-6
    )


def test_tolerance_pagerank_sums_to_vertex_count(spark, small_graph):
    r = pagerank_tolerance(small_graph, tol=0.01)
    assert abs(r.agg(F.sum("pagerank")).first()[0] - 5) < 1e-9


def test_landmark_searches(spark, small_graph):
    hops = {r.id: r.distance for r in hops_to(small_graph, 4, 10).collect()}
    assert hops == {3: 1, 1: 2, 2: 2, 5: 3}
    near = [(r.id, r.distance) for r in nearest_to(small_graph, 4, 10).collect()]
    assert near == [(3, 1)]
    assert hops_to(small_graph, 99, 10).count() == 0


def test_start_hour_is_strict(spark):
    df = spark.createDataFrame(
        [("01/02/2024 12:15:00 AM",), ("01/02/2024 12:15:00 PM",), ("1/2/2024 1:00:00 AM",),
         ("2024-01-02T10:00:00",), ("01/02/2024 01:15:00 am",), (None,)],
        "trip_start_timestamp string",
    )
    assert [r.h for r in df.select(T.start_hour().alias("h")).collect()] == [0, 12, None, None, None, None]


def test_shortest_links_between_sets(spark, small_graph):
    ids = lambda xs: spark.createDataFrame([(x,) for x in xs], "id long")
    got = sorted(tuple(r) for r in shortest_links(small_graph, ids([1, 2, 5]), ids([4]), 10).collect())
    assert got == [(1, 4, 2), (2, 4, 2)]
    assert shortest_links(small_graph, ids([4]), ids([5]), 10).count() == 0
    assert sorted(tuple(r) for r in shortest_links(small_graph, ids([5]), ids([1, 3]), 10).collect()) == [(5, 1, 1)]
