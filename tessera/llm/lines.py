"""Lines that many documents share, counted batch by batch in levelled sorted runs.

A run holds, for the hash of each line of some batches, the number of documents with that line. Runs
are tables bucketed and sorted by hash, so they are joined and merged without a shuffle. There is
at most one run on each level: a second one is merged with it and moves up, so after n batches
a new one meets about log2(n) runs. A batch leaves out lines that the runs already know to be
common and adds the counts of the others as a run of its own.

Everything is DataFrame expressions; lines are told apart by two 64-bit hashes, texts stay whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table
from tessera.workspace import fresh_folder

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["line_one", "line_two"]
#: Lines found in at least this many documents are dropped; those of fewer characters never are.
MIN_DOCS = 10
MIN_CHARS = 1
#: Batches that a stored table is read in.
BATCHES = 4


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without white space at the ends and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def lines_of(text: Column) -> Column:
    """The lines of a text; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def hashed(key: Column, names: list[str]) -> list[Column]:
    """Two independent hashes of a text, under ``names``."""
    return [F.xxhash64(key).alias(names[0]), F.xxhash64(F.lit(1), key).alias(names[1])]


class LineRuns:
    """Document counts of all lines seen so far, kept as sorted runs under ``folder`` while this session lasts.

    The number of buckets is that of shuffle partitions at the start. ``close`` takes the runs' names
    out of the catalog and leaves their files.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> None:
        self.spark, self.folder, self.min_docs, self.min_chars = spark, folder, min_docs, min_chars
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count the lines of a new batch of documents, but for those known to be common."""
        keys = F.array_distinct(F.transform(lines_of(F.col(text)), line_key))
        lines = docs.select(F.explode(keys).alias("_key")).where(F.length("_key") >= self.min_chars)
        run = lines.select(hashed(F.col("_key"), HASH)).groupBy(HASH).agg(F.count("*").alias("docs"))
        for name in filter(None, self.levels):
            run = run.join(self.spark.table(name).where(F.col("docs") >= self.min_docs), HASH, "left_anti")
        self._settle(self._write(run))

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents hold."""
        while len(names := [name for name in self.levels if name]) > 1:
            low, high = names[:2]
            self.levels = [self._write(self._merge(low, high)), *names[2:]]
        found = self.spark.table(names[0]) if names else self.spark.createDataFrame([], f"{HASH[0]} long, {HASH[1]} long, docs long")
        return found.where(F.col("docs") >= self.min_docs).select(HASH)

    def close(self) -> None:
        for name in filter(None, self.levels):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.levels = []

    def _settle(self, name: str) -> None:
        """Put a run on the lowest level, merging it upwards as long as levels are taken."""
        for level, held in enumerate(self.levels):
            if held is None:
                self.levels[level] = name
                return
            name, self.levels[level] = self._write(self._merge(held, name)), None
        self.levels.append(name)

    def _merge(self, one: str, other: str) -> DataFrame:
        left, right = self.spark.table(one), self.spark.table(other).withColumnRenamed("docs", "_more")
        docs = F.coalesce("docs", F.lit(0)) + F.coalesce("_more", F.lit(0))
        return left.join(right.hint("merge"), HASH, "full").select(*HASH, docs.alias("docs"))

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = run.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", f"{self.folder}/{name}")
        writer.format("parquet").saveAsTable(name)
        return name


def drop_lines(docs: DataFrame, common: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` plus ``n_lines``, ``n_dropped`` and ``kept_text``, the text without its ``common`` lines.

    The result of a row depends on its text alone, so NULL and repeated ids do no harm. Columns of
    ``docs`` with these names are replaced; names starting with an underscore are reserved.
    """
    mark = ["_text_one", "_text_two"]
    marked = docs.select("*", *hashed(F.coalesce(F.col(text), F.lit("")), mark))
    lines = marked.select(*mark, F.posexplode(lines_of(F.col(text))).alias("_at", "_line")).withColumn("_key", line_key(F.col("_line")))
    known = lines.where(F.length("_key") >= min_chars).select(*mark, "_at", *hashed(F.col("_key"), HASH)).join(common, HASH, "left_semi")
    # As many places as one text has lines; those of its copies are the same and combined before the shuffle.
    places = known.groupBy(mark).agg(F.sort_array(F.collect_set("_at")).alias("_dropped"))
    both = marked.join(places, mark, "left")
    whole, dropped = lines_of(F.col(text)), F.coalesce("_dropped", F.array().cast("array<int>"))
    both = both.withColumns({"n_lines": F.size(whole).cast("long"), "n_dropped": F.size(dropped).cast("long")})
    # The text between two dropped lines stays together; the ends count as dropped lines, too.
    ends = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.col("n_lines").cast("int")))
    stretches = F.expr(
        "flatten(transform(slice(_ends, 1, size(_ends) - 1), (e, i) -> slice(_lines, e + 2, get(_ends, i + 1) - e - 1)))"
    )
    cut = both.withColumns({"_ends": F.when(F.col("_dropped").isNotNull(), ends), "_lines": F.when(F.col("_dropped").isNotNull(), whole)})
    kept = F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(stretches, "\n"))
    return cut.withColumn("kept_text", kept).drop(*mark, "_dropped", "_ends", "_lines")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and a digest of its text without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents")
    runs = LineRuns(spark, fresh_folder(spark, "lines"))
    for batch in range(BATCHES):
        runs.add(docs.where(F.pmod(F.xxhash64("_metadata.file_path"), F.lit(BATCHES)) == batch))
    kept = drop_lines(docs.select("doc_id", "text"), runs.common())
    runs.close()
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
