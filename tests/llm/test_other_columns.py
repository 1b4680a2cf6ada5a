"""Columns that have the names that operators use themselves, and the whole pipeline, on documents made up for the tests."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from curaflow.llm import (decontamination, exact_dedup, hard_negatives, mixing, near_dedup, quality,
                          )
from tests.llm.test_corpus_operators import prose

NAMES = ["id", "gone", "copy", "order", "size", "target", "kept", "row", "rank", "body", "lines", "good", "shard", "words"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    texts = [prose(rng, 40) for _ in range(60)]
    texts += texts[:5] + [None, ""]
    rows = [(k, text, "en", "ab"[k % 2], len(text or ""), *NAMES) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, lang string, source string, n_chars int, "
                                 + ", ".join(f"`{name}` string" for name in NAMES))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, 1, 0) for k in range(50)], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark, docs):
    return spark.createDataFrame([(7, docs.where("doc_id = 20").first().text)], "item_id int, text string")


def test_filters_pass_all_columns_unchanged(docs, benchmark):
    for kept in (near_dedup.drop_near_copies(docs), exact_dedup.drop_exact_copies(docs), mixing.mix_sources(docs).drop("mix_shard"),
                 decontamination.drop_leaks(docs, benchmark)):
        assert set(kept.columns) == set(docs.columns)
        assert not kept.isEmpty() and kept.select(docs.columns).exceptAll(kept.join(docs.select("doc_id"), "doc_id", "left_semi")
                                                                         .select(docs.columns)).isEmpty()
        assert {tuple(r) for r in kept.select(*map("`{}`".format, NAMES)).distinct().collect()} == {tuple(NAMES)}


def test_the_pipeline_keeps_repeated_documents_apart(spark, docs, labels, benchmark, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = Counter(r.doc_id for r in found)
    # One document of each group of copies, without the leaked one and those without words.
    # Rows that share an id are one document, and stay together.
    assert set(ids) <= set(range(60)) - {20} and max(n for k, n in ids.items() if k > 2) == 2 and len(ids) > 40
    repeated = [k for k, n in ids.items() if n > 1]
    places = {}
    for r in found:
        places.setdefault(r.doc_id, []).append((r.shard, r.slot))
    neighbours = [k for k in repeated if places[k][0][0] == places[k][1][0] and abs(places[k][0][1] - places[k][1][1]) == 1]
    assert len(repeated) > 10 and len(neighbours) < len(repeated) / 2
    assert {tuple(r[name] for name in NAMES if name not in ("size", "shard")) for r in found} == {
        tuple(name for name in NAMES if name not in ("size", "shard"))}


def test_stages_take_an_empty_table(spark, docs, labels, benchmark, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
