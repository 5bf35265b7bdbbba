"""Rows told apart by a list of keys."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.members import with_listed


@pytest.mark.parametrize("share", [0, 3, 97, 100])
def test_every_row_is_told_right(spark, share):
    rows = spark.range(60_000).selectExpr("IF(id % 1000 = 7, NULL, id DIV 2 * 7919) AS k", "id AS row")
    keys = spark.range(30_000).where(f"id % 100 < {share}").selectExpr("explode(array(id * 7919, id * 7919, NULL)) AS k")
    told = with_listed(rows, F.col("k"), keys, "there")
    assert told.columns == ["k", "row", "there"]
    right = F.expr(f"there = (k IS NOT NULL AND row DIV 2 % 100 < {share})")
    assert tuple(told.agg(F.count("*"), F.countDistinct("row"), F.count_if(right)).first()) == (60_000,) * 3
