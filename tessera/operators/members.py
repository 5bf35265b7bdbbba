"""Telling rows whose key is in a list from others without sending most rows through a shuffle.

Only keys are shuffled at first. Two sets of bits are made from them: one for the listed keys, and one for the keys of
rows that the first set takes for listed by mistake. They take two bytes a key, however large the table is, and
settle all but a few percent of the rows; only those are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored

#: Bits in one row of a set, fixed by Spark's bitmap functions, and bits for each key.
ROW_BITS = 1 << 15
BITS_PER_KEY = 16


def _with_mark(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` plus boolean ``name``: true for each ``_key`` in ``keys``, and by chance for a few others."""
    size = (keys.count() * BITS_PER_KEY // ROW_BITS + 1) * ROW_BITS
    at = F.pmod(F.xxhash64("_key"), F.lit(size)) + 1  # Spark numbers bits from 1
    bits = keys.groupBy(F.bitmap_bucket_number(at).alias("_row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits"))
    place = F.bitmap_bit_position(at)
    octet = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(octet, (place % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("_row", F.bitmap_bucket_number(at)).join(F.broadcast(stored(bits)), "_row", "left")
    return found.withColumn(name, marked).drop("_row", "_bits")


def with_listed(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` plus boolean ``name``: whether ``key`` is among the values of the only column of ``keys``; false for NULL.

    ``key`` must have the type of that column. Rows may repeat and come in any order.
    """
    listed = stored(keys.toDF("_key").where("_key IS NOT NULL").distinct())
    marked = _with_mark(rows.withColumn("_key", key), listed, "_in")
    mistaken = stored(marked.where("_in").select("_key").distinct().join(listed, "_key", "left_anti"))
    tested = _with_mark(marked, mistaken, "_out")
    settled = tested.where("NOT (_in AND _out)").withColumn(name, F.col("_in"))
    rest = tested.where("_in AND _out").join(listed.withColumn("_there", F.lit(True)), "_key", "left").withColumn(name, F.coalesce("_there", F.lit(False)))
    return settled.unionByName(rest.drop("_there")).drop("_key", "_in", "_out")
