import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tessera.plans import fares, posts, ratings, trips
from tessera.plans.catalog import jobs
from tessera.sources.feeds import append_rows, read_lines, read_table_stream
from tessera.sources.sinks import preview, read_csv_folder, write_csv
from tessera.sources.tables import conform, read_csv, read_export, table_path
from tessera.streaming.runner import final_table, run_to_end, start_stream
from tests.oracle import assert_same


def test_csv_round_trip_is_exact(spark, sf001, tmp_path):
    df = ratings.ratings_by_year(spark, sf001)
    path = str(tmp_path / "by_year")
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("rating_count", T.LongType()),
                           T.StructField("percentage", T.DoubleType())])
    back = read_csv(spark, path, schema=schema)
    assert_same(back, df.toPandas())
    assert [r.year for r in read_csv_folder(spark, path).collect()] == [
        None if r.year is None else str(r.year) for r in df.collect()
    ]


def test_conform_turns_bad_values_into_null(spark):
    raw = spark.createDataFrame([("1", "2.5", "x"), ("oops", "", "y")], "a string, b string, c string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])
    got = [tuple(r) for r in conform(raw, schema).collect()]
    assert got == [(1, 2.5), (None, None)]


def test_export_reader_reads_csv_as_text(spark, tmp_path):
    # Made-up export rows.
    path = str(tmp_path / "posts.csv")
    with open(path, "w") as fh:
        fh.write("post_id,longitude,latitude,timestamp,timezone\n1,-87.65,41.85,20130111230000,-6\n")
    df = read_export(spark, path)
    assert df.dtypes == [(c, "string") for c in ["post_id", "longitude", "latitude", "timestamp", "timezone"]]
    assert posts.utc_posts(df).first().utc_time == dt.datetime(2013, 1, 12, 5, 0)


def test_text_line_stream_and_restart(spark, tmp_path):
    feed = tmp_path / "lines"
    feed.mkdir()
    # Made-up log lines.
    (feed / "a.txt").write_text("081109 203518 1 INFO x: blk_1 /10.0.0.1:1\n081109 203519 1 INFO x: blk_2 /10.0.0.1:1\n")
    lines = read_lines(spark, "text", path=str(feed))
    from tessera.plans.logs import info_by_host

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = start_stream(info_by_host(lines), out, ck, "complete")
    run_to_end(q)
    (feed / "b.txt").write_text("081109 203520 1 INFO x: blk_3 /10.0.0.2:1\n")
    q = start_stream(info_by_host(read_lines(spark, "text", path=str(feed))), out, ck, "complete")
    run_to_end(q)
    got = {r.hostname: r.entry_count for r in final_table(spark, out, "complete", info_by_host(lines).schema).collect()}
    assert got == {"10.0.0.1": 2, "10.0.0.2": 1}


def test_inferred_types_and_preview(spark, tmp_path):
    # A made-up export; types are inferred only on request.
    (tmp_path / "a.csv").write_text("id,name,size\n1,x,2.5\n2,,3\n")
    assert read_csv(spark, str(tmp_path / "a.csv")).dtypes == [("id", "string"), ("name", "string"), ("size", "string")]
    inferred = read_csv(spark, str(tmp_path / "a.csv"), infer=True)
    assert inferred.dtypes == [("id", "int"), ("name", "string"), ("size", "double")]
    assert [tuple(r) for r in preview(inferred, 1).collect()] == [(1, "x", 2.5)] and preview(inferred).count() == 2


def test_append_rows_counts_what_it_adds(spark, sf001, tmp_path):
    lines = spark.read.parquet(table_path(sf001, "log_lines"))
    total = lines.count()
    assert [append_rows(part, str(tmp_path), "feed") for part in (lines, lines.limit(0), lines.limit(7))] == [total, 0, 7]
    assert spark.read.parquet(table_path(str(tmp_path), "feed")).count() == total + 7


LAZY_JOBS = [n for n in jobs() if n.startswith(("posts_", "ratings_", "fares_"))
             and n not in {"posts_quarantine", "posts_report", "ratings_report", "ratings_recommendations",
                           "ratings_similar_titles", "ratings_model_report", "posts_hotspot_regions", "fares_linear_fit"}]
LAZY_JOBS += ["trips_vertices", "trips_edges", "trips_enriched_edges", "trips_pair_counts", "trips_degrees"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_have_no_python_evaluation(spark, sf001, name, capsys):
    jobs()[name](spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [ratings.ratings_by_year, ratings.ratings_dated, fares.fares_by_hour,
                                 trips.trips_vertices, posts.posts_utc])
def test_results_ignore_session_zone(spark, sf001, job):
    def snapshot():
        return sorted(map(str, job(spark, sf001).collect()))

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_built_in_sink_and_timed_run(spark, tmp_path):
    from tessera.plans.logs import level_counts
    from tessera.streaming.runner import run_for, write_stream

    feed = tmp_path / "lines"
    feed.mkdir()
    # Made-up log lines.
    (feed / "a.txt").write_text("081109 203518 1 INFO x: a\n081109 203519 1 WARN x: b\nnot a log line\n")
    q = write_stream(level_counts(read_lines(spark, "text", path=str(feed))), "complete", fmt="memory",
                     checkpoint=str(tmp_path / "ck"), name="levels_probe")
    q.processAllAvailable()
    run_for(q, 0.1)
    got = {r.level: r.line_count for r in spark.sql("SELECT * FROM levels_probe").collect()}
    assert got == {"INFO": 1, "WARN": 1, "": 1}


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_top_titles_per_genre_limits_before_shuffle(spark, sf001, capsys):
    plan = _plan(ratings.ratings_top_titles_per_genre(spark, sf001), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_genre_counts_aggregate_titles_before_the_join(spark, sf001, capsys):
    plan = _plan(ratings.ratings_by_genre(spark, sf001), capsys)
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    below = plan[join_at:]
    assert "HashAggregate(keys=[movieId" in below
    assert "partial_count" in below


def test_exports_with_worded_headers_and_whole_numbers_with_fractions(spark):
    raw = spark.createDataFrame([("8.0", "x"), ("8.5", "y"), ("n/a", None)], "`Trip Seconds` string, `Company` string")
    schema = T.StructType([T.StructField("trip_seconds", T.LongType()), T.StructField("company", T.StringType())])
    assert [tuple(r) for r in conform(raw, schema).collect()] == [(8, "x"), (None, "y"), (None, None)]


def test_stream_reads_only_its_own_table(spark, tmp_path):
    for name, n in (("lines.parquet", 3), ("lines.parquet_old", 5)):
        spark.range(n).write.parquet(str(tmp_path / name))
    stream = read_table_stream(spark, str(tmp_path), "lines")
    query = stream.writeStream.format("memory").queryName("own_table").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("own_table").count() == 3
