"""Land bronze records as NDJSON snapshot folders, and repair stored state counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curaflow.operators import state_report as SR
from curaflow.plans.curated_load import replace_dates
from curaflow.sinks.fs import join_path
from curaflow.sources.schemas import BRONZE_RECORD, RECORD_FIELDS, STATE_COUNTS
from curaflow.sources.tables import read_parquet_table


def _publish_days(spark: SparkSession, staging: str, batch: str) -> None:
    """Move each ``staging/day=<d>`` folder of this run to ``batch/<d>``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(sc._jsc.hadoopConfiguration())
    fs.mkdirs(path(batch))
    for status in fs.listStatus(path(staging)):
        name = status.getPath().getName()
        if name.startswith("day=") and not fs.rename(status.getPath(), path(batch, name[4:])):
            raise OSError(f"could not move {status.getPath()} to {batch}/{name[4:]}")


def land_ndjson_chunks(spark: SparkSession, bronze: DataFrame, root: str, chunk: int = 100) -> DataFrame:
    """Write records as ``root/batch/<date>/*.jsonl`` with at most ``chunk`` lines per file.

    Returns, per snapshot date, the records written and the files holding
    them, read back from what landed.
    """
    rows = bronze.where(F.col("snapshot_date").isNotNull() & F.col("facility_id").isNotNull())
    line = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    staging = join_path(root, "_staging")
    # Spark's text writers can't name files .jsonl; its CSV writer can. One column, with a separator and
    # quotes that JSON text never holds, is written as it is.
    (rows.select(line.alias("line"), F.col("snapshot_date").alias("day")).hint("rebalance", "day")
     .write.mode("errorifexists").partitionBy("day").option("maxRecordsPerFile", chunk).option("extension", "jsonl")
     .option("sep", "\u0001").option("quote", "\u0000").option("escape", "\u0000").csv(staging))
    _publish_days(spark, staging, join_path(root, "batch"))
    landed = (spark.read.schema(BRONZE_RECORD).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.jsonl").json(join_path(root, "batch")))
    return landed.select("snapshot_date", F.col("_metadata.file_path").alias("f")).groupBy("snapshot_date").agg(
        F.count("*").cast("bigint").alias("records"), F.count_distinct("f").cast("bigint").alias("files"))


def refresh_state_counts(spark: SparkSession, counts_path: str, bronze: DataFrame, states: DataFrame,
                         dates: list[_dt.date], as_of: str | _dt.date, run_ts: str | None = None) -> DataFrame:
    """Replace the stored counts of the chosen dates with a recount under one new run id.

    The table is the one that report runs append to. It is partitioned by ``snapshot_date``
    (ISO text), so only the chosen dates' partitions are rewritten; a chosen date without a
    recount row is cleared.
    """
    texts = [d.isoformat() for d in dates]
    recount = SR.accredited_per_state(bronze.where(F.col("snapshot_date").isin(dates)), states, as_of, run_ts=run_ts or SR.make_run_id())
    replace_dates(spark, recount, counts_path, STATE_COUNTS, texts)
    return read_parquet_table(spark, counts_path, STATE_COUNTS)
