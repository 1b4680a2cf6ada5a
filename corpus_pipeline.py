"""The corpus pipeline: quality, near copies, benchmark leaks, mixing, sharding.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result
below the cluster's checkpoint folder and reads it back, so a lost executor costs no more
than its part of the current stage. Further columns pass all stages unchanged, whatever their
names, an empty table stays empty, and rows that repeat are documents like others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from curaflow.llm.common import staged, unchanged
from curaflow.llm.decontamination import drop_leaks
from curaflow.llm.mixing import mix_sources
from curaflow.llm.near_dedup import drop_near_copies
from curaflow.llm.quality import score_quality, train
from curaflow.llm.sharding import shard_evenly


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A null text counts as empty."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unchanged(docs, ["evidence", "site_rate", "quality", "good"],
                     lambda rows: score_quality(rows, model, ["source", "lang"]).where("good"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Texts without words and rows without an id stay."""
    return drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question. Texts without words and rows without an id stay."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target share, in random order.

    Documents without words are left out.
    """
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their size, output shard and place in it.

    A shard is a stretch of the files that hold the documents, so the order that mixing gave them stays,
    and repeated documents don't meet again. Columns named like an output are replaced.
    """
    place = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        docs.select(*place)
    except AnalysisException:  # the documents don't come straight from files
        docs = staged(docs, "documents")
    return shard_evenly(docs, order=place)


STAGES = [("quality", keep_good), ("near copies", keep_distinct), ("benchmark leaks", keep_unleaked), ("mix", mix),
          ("shard", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
