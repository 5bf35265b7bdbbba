"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the documents for the next
one, with the columns of the ``documents`` table; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, personal_data, quality, simhash
from tessera.operators.members import with_listed
from tessera.sources.tables import read_table
from tessera.workspace import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs, quality.good_documents(spark, data_dir)).where("kept").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Rows with a NULL id come last, and among equal ids the place in the files decides, so
    ``docs`` must be read from Parquet files.
    """
    place = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "_metadata.file_name", "_metadata.row_index")
    placed = docs.withColumn("_place", place)
    groups = simhash.near_duplicate_groups(placed, shingle=3, max_bits=3, doc_id="_place")
    copies = groups.where("_place <> component_id").select("_place")
    return with_listed(placed, F.col("_place"), copies, "_copy").where("NOT _copy").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their lengths brought up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until all sources weigh the same."""
    return mixing.mix(docs).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, vocabulary, keep=["doc_id", "source"]).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result stored as Parquet before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
