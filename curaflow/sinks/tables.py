"""Writers for the partitioned output tables and the text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curaflow.sinks.fs import path_exists


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: str = "snapshot_date",
                              mode: str = "overwrite") -> None:
    """A Snappy Parquet table partitioned by ``partition_by``."""
    (df.hint("rebalance", partition_by).write.mode(mode).option("compression", "snappy")
     .partitionBy(partition_by).parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: str | None = "snapshot_date") -> None:
    """Append rows to a Parquet table (creating it when missing)."""
    if partition_by:
        write_partitioned_parquet(df, path, partition_by, mode="append")
    else:
        df.write.mode("append").option("compression", "snappy").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str = "snapshot_date") -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite)."""
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(partition_by).parquet(path))


def write_csv_export(df: DataFrame, path: str, header: bool = False) -> None:
    """Comma-separated text; values holding a comma or a quote are quoted.

    Values are written exactly: no trimming, doubled quotes as the escape,
    empty strings as empty fields and NULL as an empty field.
    """
    (df.write.mode("errorifexists")
     .option("header", str(header).lower())
     .option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def export_if_new(spark: SparkSession, df: DataFrame, path: str, header: bool = False) -> bool:
    """Write ``df`` as CSV to ``path`` unless it is empty or ``path`` exists already."""
    if path_exists(spark, path) or df.isEmpty():
        return False
    write_csv_export(df, path, header=header)
    return True
