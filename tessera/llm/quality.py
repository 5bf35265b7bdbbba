"""Quality rules: repetition and size checks, then a hashed n-gram likelihood ratio.

Two multinomials over hashed words and pairs of neighbouring words are counted from the whole corpus: one over all
documents, one over those known to be good. A document's score is the mean log-likelihood
ratio of its n-grams between the two; documents that look much less like the good ones than
like the rest are rejected. How low good documents score by chance is read off all of them,
each scored by a target counted from the half that it is not in, so small tables reject no more of them than large ones, and
repeating a whole table changes no verdict. Everything is DataFrame expressions: texts never leave the JVM,
and only bucket counts, ids and a few texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.members import with_listed
from tessera.sources.tables import read_table
from tessera.workspace import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Hash buckets of words and word pairs, a power of two; the ratio table has one number for each, whatever the corpus.
BUCKETS = 1 << 14
#: Documents scoring below this many nats per n-gram are rejected, or below ``STRAYS`` of the good ones if that is less.
MIN_SCORE = -0.05
STRAYS = 0.01
#: Added to each bucket on both sides, in shares of an average bucket, so that rarely filled buckets say little.
PRIOR = 0.5


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A lambda that reads a computed column would evaluate it again for every element once the
    optimiser moves the expression, as it does below filters; a bound variable never is.
    """
    return F.get(F.transform(F.array(value), lambda v: use(v)), 0)


def joined(left: Column, right: Column, apart: int) -> Column:
    """Hashes of wider windows: each of ``left`` with the one of ``right`` that starts ``apart`` words on.

    Word hashes are mixed by shifts and exclusive-or, far cheaper than hashing text again.
    """
    short = F.greatest(F.least(F.size(left), F.size(right) - apart), F.lit(0))
    return F.transform(F.slice(left, 1, short), lambda h, i: F.shiftleft(h, apart).bitwiseXOR(F.get(right, i + apart)))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_words(windows: Column, width: int = 5) -> Column:
    """Words covered by those of the ``windows`` of ``width`` words that occur at least twice."""

    def starts(ordered: Column) -> Column:
        same = lambda w, i: w["h"].eqNullSafe(F.get(ordered, i)["h"])
        twice = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1), p + width) - p, F.lit(width)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    # Most texts repeat no window; they are told apart by a count of distinct ones and not sorted.
    some = F.when(F.size(F.array_distinct(windows)) < F.size(windows), windows).otherwise(F.array().cast("array<bigint>"))
    ordered = F.sort_array(F.transform(some, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("at"))))
    return let(let(ordered, starts), covered)


def bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int")


def mean_ratio(hashes: Column, pairs: Column, ratios: Column) -> Column:
    """Score of a text: the mean of ``ratios`` over its words and word pairs."""
    add = lambda s, g: s + F.get(ratios, bucket(g))
    total = F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), add), add)
    return total / F.greatest(F.size(pairs) + F.size(hashes), F.lit(1))


def measures(text: Column, ratios: Column) -> Column:
    """One struct with the base measures and the score of a text."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def of(words: Column, hashes: Column, pairs: Column, fours: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(body, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(joined(fours, hashes, 4), lambda w: repeated_words(w)).alias("n_repeat_words"),
            mean_ratio(hashes, pairs, ratios).alias("score"),
        )

    return let(
        words_of(text),
        lambda w: let(word_hashes(w), lambda h: let(joined(h, h, 1), lambda p: let(joined(p, p, 2), lambda f: of(w, h, p, f)))),
    )


def known_texts(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``_text`` of every document and ``_good``, whether its id is in ``trusted``, however many there are."""
    ids = trusted.select(F.col(doc_id).cast(docs.schema[doc_id].dataType))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return with_listed(rows, F.col("_id"), ids, "_good").select("_text", "_good")


def second_half(text: Column) -> Column:
    """Which half of the good texts one belongs to; copies go together."""
    return F.xxhash64(text).bitwiseAND(F.lit(1).cast("long")) == 1


def log_ratios(known: DataFrame) -> DataFrame:
    """One row: the log of target over corpus probability of each n-gram bucket (0 without a target).

    ``ratios`` has the target of all good texts in ``known``, ``first_ratios`` and ``second_ratios`` those of either half.
    """
    sums = ["seen", "good", "first", "second"]
    # The hash of a text is taken before its n-grams become rows, so once.
    rows = known.select("_good", second_half(F.col("_text")).alias("_second"), let(word_hashes(words_of(F.col("_text"))), lambda h: F.concat(h, joined(h, h, 1))).alias("_grams"))
    grams = rows.select("_good", "_second", F.explode("_grams").alias("gram"))
    values = [F.count("*"), F.count_if("_good"), F.count_if(F.col("_good") & ~F.col("_second")), F.count_if(F.col("_good") & F.col("_second"))]
    counts = grams.groupBy(bucket(F.col("gram")).alias("bucket")).agg(*[value.alias(c) for c, value in zip(sums, values)])
    # Buckets that no document fills get a row too, so that a bucket's number is its place.
    every = known.sparkSession.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket"), *[F.lit(0).cast("long").alias(c) for c in sums])
    full = counts.unionByName(every).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in sums])
    one = full.agg(*[F.sum(c).alias(c) for c in sums], F.sort_array(F.collect_list(F.struct("bucket", *sums))).alias("all"))

    def against(target: str) -> Column:
        share = lambda b, c: F.try_divide(b[c] * F.lit(float(BUCKETS)), F.col(c)) + PRIOR
        return F.transform("all", lambda b: F.coalesce(F.log(share(b, target) / share(b, "seen")), F.lit(0.0)).cast("float"))

    return one.select(against("good").alias("ratios"), against("first").alias("first_ratios"), against("second").alias("second_ratios"))


def lowest_score(known: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row: the score below which documents are rejected, from all good texts, each scored by the half it is not in."""
    other = F.when(second_half(F.col("_text")), ratios.select("first_ratios").scalar()).otherwise(ratios.select("second_ratios").scalar())
    rated = known.where("_good").withColumn("_ratios", other)
    scores = rated.select(let(word_hashes(words_of(F.col("_text"))), lambda h: let(joined(h, h, 1), lambda p: mean_ratio(h, p, F.col("_ratios")))).alias("score"))
    return scores.agg(F.least(F.percentile_approx("score", STRAYS), F.lit(MIN_SCORE)).alias("lowest"))


def judge(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus the base measures, ``base_failed``, ``score`` and ``kept``.

    A document is kept if it passes the base checks and scores no less than good documents do. NULL
    text has no words and fails. Columns of ``docs`` with the names of results are replaced;
    names starting with an underscore are reserved.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    known = known_texts(docs, trusted, doc_id, text)
    ratios = stored(log_ratios(known))
    lowest = lowest_score(known, ratios).scalar()
    rated = docs.withColumns({"_ratios": ratios.select("ratios").scalar(), "_lowest": lowest})

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        kept = ~failed & (m["score"] >= F.col("_lowest"))
        return F.struct(*[m[name].alias(name) for name in names], failed.alias("base_failed"), kept.alias("kept"))

    # One value holds it all: a filter on ``kept`` would work out the measures again for each column it reads.
    judged = rated.withColumn("_judged", let(measures(F.col(text), F.col("_ratios")), verdict)).drop("_ratios", "_lowest")
    return judged.withColumns({name: F.col("_judged")[name] for name in [*names, "base_failed", "kept"]}).drop("_judged")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, good_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
