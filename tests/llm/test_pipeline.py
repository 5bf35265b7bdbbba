"""Stages of the corpus pipeline on invented documents."""

import random

from corpus_pipeline import keep_distinct, keep_good


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(5, a), (5, a), (3, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (7, b + " " + c)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    left = keep_distinct(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(3, a), (None, b), (None, c), (7, d), (7, b + " " + c)], key=str)


def test_no_kind_of_good_documents_is_lost(spark, tmp_path):
    # Made-up texts: an eighth of the good documents, those whose ids have the highest hashes, use words of their own.
    kind = "IF(xxhash64(id) > 6917529027641081856, 'b', 'a')"
    docs = spark.range(24_000).selectExpr("id AS doc_id", f"concat_ws(' ', transform(sequence(0, 11), i -> concat({kind}, i, '-', hash(id, i) % 50))) AS text")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert keep_good(spark, docs, str(tmp_path)).count() == 24_000
