
from tessera.plans import fares, posts, ratings, reports, trips
from tessera.sources.sinks import read_csv_folder
from tessera.sources.tables import object_store_settings, table_path
from tests.oracle import assert_same, run_sql


def _same_text(written, expected):
    got = sorted(tuple("" if v is None else str(v) for v in r) for r in written.collect())
    want = sorted(tuple("" if v is None else str(v) for v in r) for r in expected.collect())
    assert got == want


def test_posts_job_publishes_profiles(spark, sf001, tmp_path):
    out = str(tmp_path / "posts")
    summary = reports.publish_posts(spark, table_path(sf001, "posts"), out)
    assert_same(summary, run_sql(reports.POSTS_REPORT_SQL, sf001))
    _same_text(read_csv_folder(spark, f"{out}/posts_geo_grid"), posts.posts_geo_grid(spark, sf001))
    _same_text(read_csv_folder(spark, f"{out}/posts_by_day_part"), posts.posts_by_day_part(spark, sf001))
    _same_text(read_csv_folder(spark, f"{out}/posts_by_weekday"), posts.posts_by_weekday(spark, sf001))
    # A rerun replaces, never appends.
    reports.publish_posts(spark, table_path(sf001, "posts"), out)
    assert read_csv_folder(spark, f"{out}/posts_by_day_part").count() == posts.posts_by_day_part(spark, sf001).count()


def test_ratings_job_publishes_counts(spark, odd, tmp_path):
    out = str(tmp_path / "ratings")
    summary = reports.publish_ratings(spark, table_path(odd, "ratings"), table_path(odd, "movies"), out)
    assert_same(summary, run_sql(reports.RATINGS_REPORT_SQL, odd))
    _same_text(read_csv_folder(spark, f"{out}/ratings_by_genre"), ratings.ratings_by_genre(spark, odd))
    _same_text(read_csv_folder(spark, f"{out}/ratings_user_segments"), ratings.ratings_user_segments(spark, odd))
    _same_text(read_csv_folder(spark, f"{out}/ratings_by_band"), ratings.ratings_by_band(spark, odd))


def test_trips_job_publishes_rankings(spark, sf001, tmp_path):
    out = str(tmp_path / "trips")
    summary = reports.publish_trips(spark, table_path(sf001, "trips"), out)
    assert_same(summary, run_sql(reports.TRIPS_GRAPH_REPORT_SQL, sf001))
    _same_text(read_csv_folder(spark, f"{out}/trips_pagerank"), trips.trips_pagerank(spark, sf001))
    _same_text(read_csv_folder(spark, f"{out}/trips_pagerank_pairs"), trips.trips_pagerank_pairs(spark, sf001))
    assert read_csv_folder(spark, f"{out}/fares_clean").count() == fares.fares_clean(spark, sf001).count()


def test_object_store_settings_from_environment():
    # Made-up endpoint and credentials for the test.
    env = {"S3_ENDPOINT": "http://store.invalid:9000", "AWS_ACCESS_KEY_ID": "test-key",
           "AWS_SECRET_ACCESS_KEY": "test-secret", "S3_PATH_STYLE_ACCESS": "true"}
    s = object_store_settings(env)
    assert s["fs.s3a.endpoint"] == "http://store.invalid:9000"
    assert s["fs.s3a.path.style.access"] == "true"
    assert "fs.s3a.connection.ssl.enabled" not in s
    assert object_store_settings({}) == {}


def test_named_reports_run(spark, sf001):
    assert_same(reports.posts_report(spark, sf001), run_sql(reports.POSTS_REPORT_SQL, sf001))
    assert_same(reports.ratings_report(spark, sf001), run_sql(reports.RATINGS_REPORT_SQL, sf001))
    assert_same(reports.trips_graph_report(spark, sf001), run_sql(reports.TRIPS_GRAPH_REPORT_SQL, sf001))
