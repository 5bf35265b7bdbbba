"""Streaming sources: a socket or folder of text lines, or a stored table replayed as a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path


#: A micro-batch reads new files up to about this size, so it does not grow with the backlog.
BATCH_BYTES = 64 << 30


def read_lines(spark: SparkSession, fmt: str = "socket", **options: str) -> DataFrame:
    """An unbounded stream of text lines in one column, ``value``.

    ``fmt='socket'`` needs ``host`` and ``port`` and cannot be replayed; ``fmt='text'`` with
    ``path`` reads a folder that files are added to, and can restart from a checkpoint.
    """
    reader = spark.readStream.format(fmt)
    path = options.pop("path", None)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored Parquet table read as a stream, with the table's own schema.

    The table may be a single file or a folder of part files; new files appearing under the
    same name are picked up by later triggers.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # A stream takes a single file only by a pattern; this one matches nothing but the name itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def append_rows(df: DataFrame, folder: str, name: str) -> int:
    """Append ``df`` to a stored table straight from its scan, and return how many rows that were."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table_path(folder, name))
    return written.get["rows"]


def append_lines(df: DataFrame, folder: str, column: str = "value") -> int:
    """Append a text column to a folder of plain text files, one line a row, and return how many rows that were."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).select(column).write.mode("append").text(folder)
    return written.get["rows"]
