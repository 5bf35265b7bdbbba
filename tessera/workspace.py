"""Where jobs keep lineage cuts, stream state and published outputs.

All of it lives under the shared folder the cluster names in ``spark.checkpoint.dir``; a job
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, never used folder path under the work root, for one run of one job."""
    return f"{work_root(spark)}/tessera/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back from there.

    The input is cached while it is written, so it is computed once, not twice; the result
    survives lost executors without recomputing its lineage.
    """
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it read back.

    Takes less room than ``cut_lineage``, which caches rows first, and Spark knows the size of what it reads.
    """
    df.write.parquet(path := fresh_folder(df.sparkSession, "stored"))
    return df.sparkSession.read.parquet(path)
