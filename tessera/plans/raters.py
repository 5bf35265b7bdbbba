"""How raters behave over time: who stays active, and how well earlier years predict later ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.ratings import load_ratings, utc_year
from tessera.workspace import fresh_folder

#: A title or user counts as if this many more ratings had met the expectation without it.
TITLE_WEIGHT = 10.0
USER_WEIGHT = 5.0


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users per year of their first rating and year of activity, and their share of that cohort."""
    active = ratings.where("timestamp IS NOT NULL").select("userId", utc_year().alias("year")).distinct()
    # One row per user and year is left, so a user's window holds a few dozen rows at most.
    cohorts = active.withColumn("cohort_year", F.min("year").over(Window.partitionBy("userId")))
    users = cohorts.groupBy("cohort_year", "year").agg(F.count("*").alias("users"))
    return users.withColumn("share", F.col("users") / F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("users"))).over(Window.partitionBy("cohort_year")))


def ratings_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the year of their first rating, followed through later years."""
    return cohort_retention(load_ratings(spark, data_dir))


class LeaningModel:
    """Predicts a rating from the overall mean and how far a title and a user lean from it.

    Leanings are means drawn towards 0, the more so the fewer ratings they rest on. New titles and
    users lean nowhere, so they get a prediction too.
    """

    def __init__(self, mean: float, titles: DataFrame, users: DataFrame) -> None:
        self.mean, self.titles, self.users = mean, titles, users

    @classmethod
    def learn(cls, ratings: DataFrame, folder: str) -> LeaningModel | None:
        """A model of ``ratings(userId, movieId, rating)``, saved to the new folder ``folder``; None without rows."""
        spark = ratings.sparkSession
        mean = ratings.agg(F.avg("rating")).first()[0]
        if mean is None:
            return None
        spark.createDataFrame([(mean,)], "mean double").write.parquet(f"{folder}/mean")

        def leaning(rest: Column, weight: float) -> Column:
            return (F.sum(rest) / (F.count("*") + weight)).alias("leaning")

        titles = ratings.groupBy("movieId").agg(leaning(F.col("rating") - mean, TITLE_WEIGHT))
        titles.write.parquet(f"{folder}/titles")
        titled = ratings.join(spark.read.parquet(f"{folder}/titles"), "movieId")
        titled.groupBy("userId").agg(leaning(F.col("rating") - mean - F.col("leaning"), USER_WEIGHT)).write.parquet(f"{folder}/users")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LeaningModel:
        """The model saved in ``folder``."""
        mean = spark.read.parquet(f"{folder}/mean").first()[0]
        return cls(mean, spark.read.parquet(f"{folder}/titles"), spark.read.parquet(f"{folder}/users"))

    def predict(self, ratings: DataFrame) -> DataFrame:
        """``ratings`` plus ``prediction``, between half a star and five."""
        titles, users = self.titles.withColumnRenamed("leaning", "_title"), self.users.withColumnRenamed("leaning", "_user")
        rated = ratings.join(titles, "movieId", "left").join(users, "userId", "left")
        value = self.mean + F.coalesce("_title", F.lit(0.0)) + F.coalesce("_user", F.lit(0.0))
        return rated.withColumn("prediction", F.greatest(F.least(value, F.lit(5.0)), F.lit(0.5))).drop("_title", "_user")


def model_report(ratings: DataFrame, folder: str) -> DataFrame:
    """Errors over the latest UTC year of a model learned from all earlier years and of their mean rating.

    The model and the latest year's rows with their predictions are kept under ``folder``. Without
    earlier years both errors are NULL; without any dated rating there is no row.
    """
    spark = ratings.sparkSession
    valid = ratings.where("rating IS NOT NULL AND NOT isnan(rating) AND timestamp IS NOT NULL").withColumn("year", utc_year())
    last = valid.agg(F.max("year")).first()[0]
    if last is None:
        return spark.createDataFrame([], "test_year int, n_train long, n_test long, baseline_rmse double, model_rmse double")
    train, test = valid.where(F.col("year") < last), valid.where(F.col("year") == last)
    model = LeaningModel.learn(train, f"{folder}/model")
    predicted = model.predict(test) if model else test.withColumn("prediction", F.lit(None).cast("double"))
    predicted.write.parquet(f"{folder}/predictions")
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    tested = spark.read.parquet(f"{folder}/predictions")
    return tested.agg(
        F.lit(last).cast("int").alias("test_year"),
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        error(F.lit(model.mean if model else None).cast("double")).alias("baseline_rmse"),
        error(F.col("prediction")).alias("model_rmse"),
    )


def ratings_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well ratings of earlier years predict those of the latest one, beside a plain mean."""
    return model_report(load_ratings(spark, data_dir), fresh_folder(spark, "models/ratings"))


RATINGS_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, year(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS year FROM ratings WHERE timestamp IS NOT NULL),
c AS (SELECT *, min(year) OVER (PARTITION BY userId) AS cohort_year FROM a),
size AS (SELECT cohort_year, count(DISTINCT userId) AS n FROM c GROUP BY cohort_year)
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS users, count(*) / any_value(n) AS share
FROM c JOIN size USING (cohort_year) GROUP BY cohort_year, year
"""

# Errors of the plain mean; a model has to come close to them or beat them.
RATINGS_BASELINE_SQL = """
WITH r AS (
  SELECT rating, year(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS year FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND timestamp IS NOT NULL
), y AS (SELECT max(year) AS last FROM r), m AS (SELECT avg(rating) AS mean, count(*) AS n FROM r, y WHERE year < last)
SELECT CAST(last AS INTEGER) AS test_year, CAST(any_value(n) AS BIGINT) AS n_train, CAST(count(*) AS BIGINT) AS n_test,
  sqrt(avg((rating - mean) ** 2)) AS baseline_rmse
FROM r, y, m WHERE year = last GROUP BY last
"""
