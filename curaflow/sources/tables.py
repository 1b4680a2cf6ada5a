"""Readers for the stored tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Output tables written by the jobs are folders partitioned by snapshot date
(or run); reading them always passes the declared schema, because an empty
table has no files to infer from and a date-like partition value would
otherwise come back as a date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.session import configure
from curaflow.sinks.fs import path_exists
from curaflow.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the stored tables, with its declared schema, in a session with the job settings."""
    return configure(spark).read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table written by a job; a missing table is an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])
