"""Publishing results: headed CSV folders and quarantine folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Publish ``df`` as one headed CSV folder, replacing an earlier copy at ``path``.

    ``single_file`` writes one part file; use it only for small results such as aggregates,
    because it funnels every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, kept as a DataFrame; ``preview(df).show(truncate=False)`` prints them whole."""
    return df.limit(n)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows as Parquet to a quarantine folder and return them as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_csv` (all columns as text)."""
    return spark.read.option("header", True).csv(path)
