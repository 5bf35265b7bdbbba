"""Batch sources: named tables, raw CSV exports, declared schemas and object-store settings."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import coerce


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False
) -> DataFrame:
    """A headed CSV export: every column text by default, a declared schema, or inferred types."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A raw export in CSV (with header) or Parquet, by file name.

    With ``schema``, columns are conformed to it (bad values become NULL); without, every
    column is read as text, as the export was written.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        df = read_csv(spark, path)
    else:
        df = spark.read.parquet(path)
    if schema is not None:
        return conform(df, schema)
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose a declared schema: keep its columns in order, cast each, NULL where a value does not fit.

    A column may be headed in words, as ``Trip Start Timestamp`` for ``trip_start_timestamp``.
    """
    headed = {re.sub("[^a-z0-9]+", "_", c.lower()).strip("_"): c for c in df.columns}
    source = {f.name: f.name if f.name in df.columns else headed.get(f.name.lower(), f.name) for f in schema.fields}
    return df.select([coerce(F.col(f"`{source[f.name]}`"), f.dataType.simpleString()).alias(f.name) for f in schema.fields])


# Environment variables read by object_store_settings, with the Hadoop S3A key each one sets.
OBJECT_STORE_ENV = {
    "S3_ENDPOINT": "fs.s3a.endpoint",
    "AWS_ACCESS_KEY_ID": "fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "fs.s3a.secret.key",
    "S3_PATH_STYLE_ACCESS": "fs.s3a.path.style.access",
    "S3_SSL_ENABLED": "fs.s3a.connection.ssl.enabled",
}


def object_store_settings(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store, taken from the environment.

    Only variables that are set produce settings; SSL stays on unless turned off explicitly.
    Pass the result to ``SparkSession.builder.config`` with a ``spark.hadoop.`` prefix, or to
    :func:`configure_object_store`.
    """
    env = os.environ if env is None else env
    out = {key: env[var] for var, key in OBJECT_STORE_ENV.items() if env.get(var)}
    if out:
        out.setdefault("fs.s3a.impl", "org.apache.hadoop.fs.s3a.S3AFileSystem")
    return out


def configure_object_store(spark: SparkSession, env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Apply :func:`object_store_settings` to table readers and writers and to checkpoints."""
    settings = object_store_settings(env)
    shared = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in settings.items():
        spark.conf.set(key, value)
        shared.set(key, value)
    return settings
