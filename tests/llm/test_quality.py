"""Measures against a plain computation, and verdicts on held-out labels."""

import os
import re
from collections import Counter

from tessera.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fives = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(fives)
    repeated = {i + k for i, five in enumerate(fives) if seen[five] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_of_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    extra = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "a " * 50_000), (-5, "x y\x0bz\n\nx y\x0bz\né€ <|>"), (-5, "one"), (None, "b c d e f g h i j k l m")]
    docs = docs.union(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = quality.judge(docs, quality.good_documents(spark, odd)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(r.text), r.doc_id


def test_verdicts_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    known = labels.where("quality = 1 AND doc_id % 2 = 0").select("doc_id")
    rated = quality.judge(docs, known).where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.kept for r in rated.groupBy("quality").agg({"kept": "count_if"}).toDF("quality", "kept").collect()}
    total = {r.quality: r["count"] for r in rated.groupBy("quality").count().collect()}
    assert share[1] / total[1] > 0.97 and share[0] / total[0] < 0.8


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score string")
    assert quality.judge(none, none.select("doc_id")).count() == 0


def test_repeating_the_table_changes_no_verdict(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    known = quality.good_documents(spark, sf001)
    again = lambda rows: rows.selectExpr("*", "explode(sequence(0, 4)) AS copy").selectExpr("doc_id + copy * 1000000000L AS doc_id", "* EXCEPT (doc_id, copy)")
    once = {r.doc_id: r.kept for r in quality.judge(docs, known).select("doc_id", "kept").collect()}
    often = quality.judge(again(docs), again(known)).select("doc_id", "kept").collect()
    assert len(often) == 5 * len(once) and all(r.kept == once[r.doc_id % 1000000000] for r in often)


def test_all_good_documents_shape_the_target(spark):
    # Made-up texts. With every document known to be good, both distributions are the same and no text leans either way.
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(0, 11), i -> hash(id, i))) AS text")
    scores = quality.judge(docs, docs.selectExpr("CAST(doc_id AS INT) AS doc_id")).selectExpr("min(score)", "max(score)").first()
    assert tuple(scores) == (0, 0)


def test_every_good_text_sets_the_lowest_score(spark):
    # Made-up texts, all good; those with words of their own are all in the first half.
    made = spark.range(6_000).selectExpr("id % 10 = 0 AS own", "concat_ws(' ', transform(sequence(0, 11), i -> concat(IF(id % 10 = 0, 'b', 'a'), hash(id, i) % 50))) AS _text")
    known = made.where(~made.own | ~quality.second_half(made._text)).selectExpr("_text", "true AS _good")
    assert quality.lowest_score(known, quality.log_ratios(known)).first().lowest < quality.MIN_SCORE
