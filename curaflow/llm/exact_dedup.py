"""Exact deduplication by sorting on content.

Documents are range-partitioned by the first bytes and a hash of their text; Spark
samples the splitters. Each partition is then sorted on disk if need be, so equal
texts lie next to each other and a comparison of neighbours on the full text finds
them. A text whose copies would overfill a task is dealt over several slices, and
the slices' results are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from curaflow.llm.common import other_columns, staged, text_of, unchanged

PREFIX_CHARS = 16


def content_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: str = "largest",
                   slice_bytes: int = 1 << 20, max_slices: int = 100_000) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows belong together when their texts are identical; a null text counts as empty.
    ``keep_id`` is the ``largest`` or ``smallest`` id of the group; null ids lose to
    others. Exactly one row per group has ``kept``, also when a row occurs twice.
    An empty table gives no rows. Input columns named like an output are replaced.

    ``slice_bytes`` is the text that one slice of a hot group holds; it grows with the
    table so that at most ``max_slices`` groups can be hot, which bounds the broadcast.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    outputs = ["keep_id", "group_size", "kept"]
    best = F.max if keep == "largest" else F.min
    keyed = docs.select(F.struct(F.col(text).isNull().alias("no_text"), *other_columns(docs, [text, *outputs])).alias("row"),
                        F.col(id_col).alias("id"), text_of(text).alias("body")).withColumn("hash", F.xxhash64("body"))

    volumes = staged(keyed.groupBy("hash").agg(F.sum(F.octet_length("body").cast("long") + 1).alias("bytes")),
                     "text-volumes")
    total = volumes.agg(F.sum("bytes")).first()[0] or 0
    limit = max(slice_bytes, total // max_slices)
    hot = (volumes.where(F.col("bytes") > limit)
           .select("hash", F.ceil(F.col("bytes") / limit).alias("slices")))

    dealt = (keyed.join(F.broadcast(hot), "hash", "left")
             .withColumn("slices", F.coalesce("slices", F.lit(1)))
             .withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
             .withColumn("prefix", F.substring("body", 1, PREFIX_CHARS)))
    ranged = dealt.repartitionByRange("prefix", "hash", "slice")
    equal = Window.partitionBy("prefix", "hash", "slice", "body")
    first = equal.orderBy(F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last())
    found = ranged.select("row", "id", "hash", "slices", "body",
                          F.row_number().over(first).alias("place"),
                          best("id").over(equal).alias("keep_id"),
                          F.count(F.lit(1)).over(equal).alias("group_size"))
    if not hot.isEmpty():
        whole = (keyed.join(F.broadcast(hot), "hash", "left_semi")
                 .groupBy("hash", F.sha2("body", 256).alias("digest"))
                 .agg(best("id").alias("whole_id"), F.count(F.lit(1)).alias("whole_size")))
        digest = F.when(F.col("slices") > 1, F.sha2("body", 256))
        found = (found.withColumn("digest", digest).join(F.broadcast(whole), ["hash", "digest"], "left")
                 .withColumn("keep_id", F.when(F.col("slices") > 1, F.col("whole_id")).otherwise(F.col("keep_id")))
                 .withColumn("group_size", F.coalesce("whole_size", "group_size")))
    passed = [F.when(~F.col("row.no_text"), F.col("body")).alias(name) if name.lower() == text.lower()
              else F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in outputs]
    return found.select(*passed, "keep_id", "group_size",
                        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """One row per distinct text, with the columns of ``docs``."""
    return unchanged(docs, ["keep_id", "group_size", "kept"], lambda rows: content_groups(rows, **options).where("kept"))
