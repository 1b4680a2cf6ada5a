"""Find stored dates that no longer match the bronze table, and mend them.

Late rows change what a date should hold after it was loaded. For each loaded date and table, the
rows that bronze gives now and the stored rows are reduced to a fingerprint that does not depend on
their order: their number and two sums of row hashes. Only dates whose fingerprints differ are
compared row by row and rewritten, so a run after a quiet day writes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.functions.dates import DASHED
from curaflow.operators import curated as C
from curaflow.operators import state_report as SR
from curaflow.plans.curated_load import replace_dates
from curaflow.session import scratch_path
from curaflow.sources.schemas import CURATED_METRICS, METRIC_REJECTS, STATE_COUNTS
from curaflow.sources.tables import read_parquet_table

REPAIRS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("removed", T.LongType()),
    T.StructField("added", T.LongType()),
])


def _real_date(c: Column) -> Column:
    """The date of a date column, or of text that is exactly ``YYYY-MM-DD``."""
    text = c.cast("string")
    return F.when(text.rlike(DASHED), F.try_to_date(text, "yyyy-MM-dd"))


def _fingerprints(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    # A null leaves a hash as it was, so each value goes in with whether it is null.
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(_real_date(F.col("snapshot_date")).alias("day")).agg(F.struct(F.count(F.lit(1)), *sums).alias(name))


def stale_dates(stored: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """Per real date on which the two differ as multisets of ``columns``: rows only in ``stored``, and only in ``fresh``."""
    was, now = _fingerprints(stored, columns, "was"), _fingerprints(fresh, columns, "now")
    days = was.join(now, "day", "full").where("day is not null and not was <=> now").select("day")
    both = (stored.select(*columns, F.lit(-1).alias("sign")).unionByName(fresh.select(*columns, F.lit(1).alias("sign")))
            .withColumn("day", _real_date(F.col("snapshot_date"))).join(days, "day", "left_semi"))
    gaps = both.groupBy("day", *columns).agg(F.sum("sign").alias("gap"))
    return gaps.groupBy("day").agg(F.sum(F.greatest(-F.col("gap"), F.lit(0))).alias("removed"),
                                   F.sum(F.greatest("gap", F.lit(0))).alias("added")).where("removed > 0 or added > 0")


def repair_stale_dates(spark: SparkSession, bronze: DataFrame, states: DataFrame, metrics_path: str, rejects_path: str,
                       counts_path: str, as_of: str | _dt.date, run_ts: str | None = None) -> DataFrame:
    """Mend curated rows, strict rejects and state counts of every loaded date; return what changed.

    A date is loaded if any of the three tables has it. Rows without a real date stay as they
    are. New state counts get one new run id. A second run finds nothing to mend.
    """
    stored = {"metrics": (metrics_path, CURATED_METRICS), "rejects": (rejects_path, METRIC_REJECTS),
              "state_counts": (counts_path, STATE_COUNTS)}
    tables = {name: read_parquet_table(spark, path, schema) for name, (path, schema) in stored.items()}
    loaded = None
    for table in tables.values():
        days = table.select(_real_date(F.col("snapshot_date")).alias("day")).distinct()
        loaded = days if loaded is None else loaded.union(days)
    days = sorted(r["day"] for r in loaded.where("day is not null").distinct().collect())  # one row per day
    chosen = bronze.where(F.col("snapshot_date").isin(days)) if days else bronze.limit(0)
    fresh = {"metrics": C.facility_metrics(chosen), "rejects": C.facility_rejects(chosen, strict=True),
             "state_counts": SR.accredited_per_state(chosen, states, as_of, run_ts=run_ts or SR.make_run_id())}

    changes = []
    for name, (path, schema) in stored.items():
        staged = scratch_path(spark, f"fresh-{name}")
        fresh[name].write.parquet(staged)
        rows = spark.read.schema(fresh[name].schema).parquet(staged)
        columns = [c for c in schema.names if c != "run_ts"]
        found = [(name, r["day"], r["removed"], r["added"]) for r in stale_dates(tables[name], rows, columns).collect()]
        if found:
            text = isinstance(schema["snapshot_date"].dataType, T.StringType)
            replace_dates(spark, rows, path, schema, [day.isoformat() if text else day for _, day, _, _ in found])
        changes += found
    return spark.createDataFrame(changes, REPAIRS)
