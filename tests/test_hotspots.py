import pytest

from tessera.operators.components import components
from tessera.operators.graph import Graph, connected_components
from tessera.plans import hotspots as H
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(H.posts_hotspot_regions(spark, folder), run_sql(H.POSTS_HOTSPOT_REGIONS_SQL, folder))


def test_cells_touch_at_corners_but_not_across_the_date_line(spark):
    # Made-up posts, three in each busy cell and one in some others.
    busy = [("0.0", "0.0"), ("0.1", "-0.1"), ("0.2", "0.0"), ("0.4", "0.0"), ("180.0", "5.0"), ("-180.0", "5.0")]
    cells = busy * 3 + [(f"{i}", "60.0") for i in range(12)]
    rows = [(i, lon, lat, "20190312120000", "0", "") for i, (lon, lat) in enumerate(cells)]
    posts = spark.createDataFrame(rows, "post_id long, longitude string, latitude string, timestamp string, timezone string, text string")
    got = sorted(tuple(r) for r in H.hotspot_regions(posts).collect())
    assert got == [
        (-180.0, 5.0, 1, 3, -180.0, -180.0, 5.0, 5.0), (0.0, 0.0, 3, 9, 0.0, 0.2, -0.1, 0.0),
        (0.4, 0.0, 1, 3, 0.4, 0.4, 0.0, 0.0), (180.0, 5.0, 1, 3, 180.0, 180.0, 5.0, 5.0),
    ]
    assert H.hotspot_regions(posts.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(5000).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(Graph(spark.range(5002).toDF("id"), links)).groupBy("component").count().collect()
    assert sorted(tuple(r) for r in found) == [(0, 5001), (5001, 1)]
    assert components(links.toDF("a", "b").limit(0)).count() == 0
