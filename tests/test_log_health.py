import datetime as dt

import pytest

from tessera.plans import log_health as H
from tests.oracle import assert_same, run_sql

CASES = [(H.logs_node_silences, H.LOGS_NODE_SILENCES_SQL), (H.logs_unusual_blocks, H.LOGS_UNUSUAL_BLOCKS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(sql, folder))


START = dt.datetime(2008, 11, 9, 20, 5)


def lines_at(spark, times):
    """Made-up lines of one node each, ``times`` holding (seconds after the start, node)."""
    rows = [(f"{START + dt.timedelta(seconds=s):%y%m%d %H%M%S} 1 INFO a: from {node}",) for s, node in times]
    return spark.createDataFrame(rows, "value string")


def found(df):
    seconds = lambda t: None if t is None else int((t - START).total_seconds())
    return sorted((r.hostname, seconds(r.silent_from), seconds(r.silent_until), r.seconds) for r in df.collect())


def test_a_gap_of_exactly_ten_minutes_is_no_silence(spark):
    lines = lines_at(spark, [(0, "/1.1.1.1:5"), (600, "/1.1.1.1:5"), (1201, "/1.1.1.1:5"), (0, "/2.2.2.2:5"), (1801, "none"), (1201, "/3.3.3.3:5")])
    assert found(H.silences(H.node_activity(lines))) == [("1.1.1.1", 600, 1201, 601), ("2.2.2.2", 0, None, 1801)]


def test_late_lines_split_and_close_silences(spark):
    times = [(0, "/1.1.1.1:5"), (5000, "/1.1.1.1:5")]
    assert found(H.silences(H.node_activity(lines_at(spark, times)))) == [("1.1.1.1", 0, 5000, 5000)]
    times += [(2000, "/1.1.1.1:5"), (4700, "/1.1.1.1:5"), (2000, "/1.1.1.1:5")]
    assert found(H.silences(H.node_activity(lines_at(spark, times)))) == [("1.1.1.1", 0, 2000, 2000), ("1.1.1.1", 2000, 4700, 2700)]
    assert found(H.silences(H.node_activity(lines_at(spark, []).limit(0)))) == []


def test_blocks_share_a_history_whatever_its_order(spark):
    # Made-up lines: blocks 1 and -2 have the same two kinds, block 3 one of them.
    texts = ["1 got  blk_1 ok", "9\tgot blk_1 ok", "lost blk_1", "lost blk_-2 ", "x2 got blk_-2\nok", "lost blk_3", "Lost"]
    got = {r.block_id: (r.kinds, r.same_blocks, round(r.share, 3)) for r in H.unusual_blocks(spark.createDataFrame([(t,) for t in texts], "value string")).collect()}
    assert got == {"blk_1": (2, 2, 0.667), "blk_-2": (2, 2, 0.667), "blk_3": (1, 1, 0.333)}
