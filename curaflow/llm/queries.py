"""The corpus operators applied to the stored tables, one function per named query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from curaflow.llm import (decontamination, exact_dedup, line_dedup, mixing, near_dedup, pair_codec, quality,
                          sharding, source_divergence, token_counts, toxicity)
from curaflow.llm.common import text_of


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns or "*")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = sharding.shard_evenly(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return placed.select("doc_id", "size", F.crc32(F.encode(text_of(), "UTF-8")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, into which shards, and what its source should give."""
    planned = mixing.plan_mix(_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"),
                          F.col("copies").alias("shards"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    grouped = exact_dedup.content_groups(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", F.sha2(text_of(), 256).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    grouped = near_dedup.near_groups(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_totals(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a context holds.

    The vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless a path is given.
    """
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    tokens = token_counts.token_counter(
        spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = docs.select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, from its text and from its source and that source's language."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "source", "lang")
    model = quality.train(docs, _table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, model, ["source", "lang"])
    return scored.select("doc_id", "source", "lang", "evidence", "site_rate", "quality", "good")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic. Labels of the held-out fifth of ids are not learned from."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = toxicity.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier document has, and how many lines went."""
    return line_dedup.drop_shared_passages(_table(spark, tables_dir, "documents", "doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, and which one."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents", "doc_id", "text"),
                                      _table(spark, tables_dir, "benchmark"))


def pair_codes(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many byte-pair tokens each document has, with a digest of their ids and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless a path is given.
    """
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    coded = pair_codec.encode_and_decode(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ from each other, and which terms set each of them apart."""
    return source_divergence.source_divergences(_table(spark, tables_dir, "documents", "text", "lang", "source"))
