import datetime as dt
import random
import time

import pytest

from tessera.plans import log_archive as A
from tessera.plans import logs as L
from tessera.streaming.jobs import ResumableStream
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_matches_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(A.logs_archive(spark, folder), run_sql(A.LOGS_ARCHIVE_SQL, folder))


def made_up_lines(spark, count=300):
    """Made-up lines over three days, each text up to four times, some without a time."""
    rng = random.Random(3)
    start = dt.datetime(2008, 11, 9, 20)
    rows = []
    for n in range(count):
        moment = start + dt.timedelta(hours=rng.randrange(60))
        text = f"{moment:%y%m%d %H%M%S} {rng.randrange(3)} INFO dfs.DataNode: Received blk_{rng.randrange(4)} of size 99999999999999999999"
        rows.append((n, start + dt.timedelta(seconds=rng.randrange(100)), rng.choice([text, text, text, "garbage", ""])))
    return spark.createDataFrame(rows, "line_no long, received_at timestamp, value string")


def kept(rows):
    """The expected line numbers: of equal readable texts the one received first."""
    best = {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.line_no)):
        if r.value[:6].isdigit():
            best.setdefault(r.value, r.line_no)
    return sorted(best.values())


def test_batches_in_any_order_and_repeated_ones(spark, tmp_path):
    lines = made_up_lines(spark)
    A.create_archive(spark, str(tmp_path))
    for epoch, wave in enumerate([3, 0, 2, 1]):
        batch = lines.where(f"line_no % 4 = {wave}")
        A.store_batch(str(tmp_path), batch, epoch)
        if epoch % 2:  # as after a stop between writing and committing
            A.store_batch(str(tmp_path), batch, epoch)
    got = A.archived_lines(spark, str(tmp_path)).collect()
    assert sorted(r.line_no for r in got) == kept(lines.collect())
    assert all(r.block_size is None and r.event_date == r.timestamp.date() for r in got)
    unreadable = spark.read.parquet(f"{tmp_path}/unreadable").count()
    assert unreadable == lines.where("value IN ('garbage', '')").count() > 0


def test_stop_in_the_middle_of_a_run(spark, tmp_path):
    lines = made_up_lines(spark)
    A.create_archive(spark, str(tmp_path))
    lines.repartition(6).write.parquet(f"{tmp_path}/feed/log_lines.parquet")
    job = ResumableStream(
        spark,
        lambda: L.read_table_stream(spark, f"{tmp_path}/feed", "log_lines", 1),
        f"{tmp_path}/job",
        "append",
        store=lambda batch, epoch: A.store_batch(str(tmp_path), batch, epoch),
    )
    query = job.start()
    deadline = time.time() + 120
    while time.time() < deadline and query.lastProgress is None:
        time.sleep(0.05)
    job.stop()
    job.run_until_caught_up()
    assert sorted(r.line_no for r in A.archived_lines(spark, str(tmp_path)).collect()) == kept(lines.collect())


def test_empty_archive(spark, tmp_path):
    A.create_archive(spark, str(tmp_path))
    assert A.archived_lines(spark, str(tmp_path)).count() == 0
