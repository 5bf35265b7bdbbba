import datetime as dt
import os
import time

import pytest

from tessera.plans import logs as L
from tessera.sources.feeds import append_lines
from tessera.streaming.jobs import ResumableStream
from tests.oracle import assert_same, run_sql

CASES = [
    (L.logs_timestamped, L.LOGS_TIMESTAMPED_SQL),
    (L.logs_watermarked, L.LOGS_WATERMARKED_SQL),
    (L.logs_unparsed_lines, L.LOGS_UNPARSED_LINES_SQL),
    (L.logs_component_windows, L.LOGS_COMPONENT_WINDOWS_SQL),
    (L.logs_bytes_by_host_windows, L.LOGS_BYTES_BY_HOST_WINDOWS_SQL),
    (L.logs_bytes_by_host, L.LOGS_BYTES_BY_HOST_SQL),
    (L.logs_info_by_host, L.LOGS_INFO_BY_HOST_SQL),
    (L.logs_info_top_hosts, L.LOGS_INFO_TOP_HOSTS_SQL),
    (L.logs_level_counts, L.LOGS_LEVEL_COUNTS_SQL),
    (L.logs_block_lifecycle, L.LOGS_BLOCK_LIFECYCLE_SQL),
    (L.logs_late_lines, L.LOGS_LATE_LINES_SQL),
    (L.logs_info_by_host_resumed, L.LOGS_INFO_BY_HOST_RESUMED_SQL),
    (L.logs_stream_monitor, L.LOGS_STREAM_MONITOR_SQL),
    (L.logs_error_bursts, L.LOGS_ERROR_BURSTS_SQL),
    (L.logs_block_failures, L.LOGS_BLOCK_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_datanode_windows_stay_between_bounds(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    bounds = {r.window_start: (r.lo, r.hi) for r in run_sql(L.DATANODE_WINDOW_BOUNDS_SQL, folder).itertuples()}
    got = {r.window_start: r.datanode_count for r in L.logs_datanode_windows(spark, folder).collect()}
    assert set(got) <= set(bounds)
    assert all(lo <= got.get(start, 0) <= hi for start, (lo, hi) in bounds.items())
    if which == "sf001":
        assert sum(got.values()) < sum(hi for _, hi in bounds.values())  # some lines do come too late
        # Where the lines lie in the table's files does not matter, only when they were received.
        L.load_lines(spark, folder).repartition(5, "value").write.parquet(str(tmp_path / "log_lines.parquet"))
        again = {r.window_start: r.datanode_count for r in L.logs_datanode_windows(spark, str(tmp_path)).collect()}
        assert again == got


def test_waves_keep_every_line(spark):
    # Made-up arrival times: one moment with most lines, and lines without any.
    times = [None, None, *[dt.datetime(2020, 1, 1)] * 20, *(dt.datetime(2020, 1, 2, h) for h in range(8))]
    lines = spark.createDataFrame([(i, t, "x") for i, t in enumerate(times)], "line_no long, received_at timestamp, value string")
    waves = [[r.line_no for r in w.orderBy("line_no").collect()] for w in L.arrival_waves(lines, 5)]
    assert [n for w in waves for n in w] == list(range(len(times)))
    assert len(L.arrival_waves(lines.limit(0))) == 1


def test_distinct_blocks_estimate(spark, sf001):
    exact = run_sql(
        f"SELECT hostname, count(DISTINCT block_id) AS n FROM ({L.LOG_FIELDS_SQL}) WHERE block_id <> '' GROUP BY hostname",
        sf001,
    )
    want = dict(zip(exact["hostname"], exact["n"]))
    got = {r.hostname: r.blocks for r in L.logs_distinct_blocks_by_host_approx(spark, sf001).collect()}
    assert set(got) == set(want)
    close = sum(1 for h in want if abs(got[h] - want[h]) <= 0.05 * want[h])
    assert close >= 0.95 * len(want)


SAMPLE = [
    "081109 203518 143 INFO dfs.DataNode$DataXceiver: Receiving block blk_-101 src: /10.0.0.1:54106 dest: /10.0.0.2:50010",
    "081109 203519 145 INFO dfs.DataNode$PacketResponder: Received block blk_-101 of size 91178 from /10.0.0.1",
    "081109 203520 147 INFO dfs.DataNode$DataXceiver: Received block blk_102 src: /10.0.0.3:4000 dest: /10.0.0.3:50010 of size 500",
    "081109 203521 29 INFO dfs.FSNamesystem: BLOCK* NameSystem.addStoredBlock: blockMap updated: 10.0.0.2:50010 is added to blk_102 size 500",
    "081109 203531 150 WARN dfs.DataNode$DataXceiver: Got exception while serving blk_102 to /10.0.0.4:50010",
    "081109 203532 13 INFO dfs.DataBlockScanner: Scan finished",
    "garbage",
]


@pytest.fixture()
def sample(spark):
    # Made-up log lines in the storage-node format, plus one line that is not a log line.
    rows = [(i, dt.datetime(2008, 11, 9, 20, 36, i), v) for i, v in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, "line_no long, received_at timestamp, value string")


def test_sample_lines(spark, sample):
    ts = [r.timestamp for r in L.timestamped(sample).orderBy("line_no").collect()]
    assert ts[0] == dt.datetime(2008, 11, 9, 20, 35, 18) and ts[-1] is None
    win = {r.window_start.strftime("%H:%M:%S"): r.datanode_count for r in L.datanode_windows(sample).collect()}
    assert win == {"20:34:30": 3, "20:35:00": 4, "20:35:30": 1}
    size = {r.hostname: r.total_bytes for r in L.bytes_by_host(sample).collect()}
    assert size == {"": 91678, "10.0.0.3": 500, "10.0.0.1": None, "10.0.0.4": None}
    info = {r.hostname: r.entry_count for r in L.info_by_host(sample).collect()}
    assert info == {"": 2, "10.0.0.1": 1, "10.0.0.3": 1}


def _line(seconds_after_base: int, component: str) -> str:
    t = dt.datetime(2008, 11, 9, 20, 0, 0) + dt.timedelta(seconds=seconds_after_base)
    return f"{t:%y%m%d %H%M%S} 1 INFO {component}: made-up event"


def test_late_rows_batch_by_batch(spark, tmp_path):
    # Made-up batches; 20:00:00 is a multiple of 30 s since the epoch, so offsets keep window edges.
    batches = [
        [(100, "dfs.DataNode"), (110, "dfs.DataNode"), (None, "dfs.DataNode"), (900, "dfs.FSNamesystem")],
        [(112, "dfs.DataNode"), (300, "dfs.DataNode")],
        [(301, "dfs.DataNode")],
        [(20, "dfs.DataNode"), (302, "dfs.DataNode")],
    ]
    feed = str(tmp_path / "feed")
    schema = "line_no long, value string"
    n = 0
    job = ResumableStream(
        spark,
        lambda: L.datanode_windows(spark.readStream.schema(schema).parquet(feed)),
        str(tmp_path / "job"),
        "update",
        keys=["window_start", "window_end"],
    )
    for b in batches:
        rows = []
        for secs, comp in b:
            rows.append((n, _line(secs, comp) if secs is not None else "garbage DataNode: x"))
            n += 1
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        job.run_until_caught_up()
    base = dt.datetime(2008, 11, 9, 20, 0, 0)
    got = {int((r.window_start - base).total_seconds()): r.datanode_count for r in job.result().collect()}
    assert got == {60: 3, 90: 3, 270: 3, 300: 3}


def test_restart_mid_flight_loses_and_repeats_nothing(spark, sf001, tmp_path):
    lines = L.load_lines(spark, sf001)
    feed = str(tmp_path / "feed")
    for wave in L.arrival_waves(lines, 8):
        append_lines(wave, feed)
    job = L.info_monitor(spark, feed, str(tmp_path / "job"), every=None, files_per_batch=1)
    q = job.start()
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    job.stop()
    job.run_until_caught_up()
    want = run_sql(L.LOGS_INFO_BY_HOST_SQL, sf001)
    assert_same(L.ranked_hosts(job.result(), "entry_count"), want)
    assert len([p for p in os.listdir(str(tmp_path / "job" / "out")) if p.startswith("epoch=")]) >= 3
