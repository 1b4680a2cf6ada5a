"""The corpus operators against plain Python, on small texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from curaflow.llm import (decontamination, exact_dedup, line_dedup, mixing, near_dedup, quality, sharding,
                          token_counts, toxicity)
from curaflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, kept string, size string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("ban", "del", "fir", "gop", "hus", "jam", "tok")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with exact and near copies, nulls, an empty text, a long one, and columns named like outputs."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    base = prose(rng, 200)
    texts += [base] * 20 + [f"{base} {word}" for word in VOCABULARY[:15]]
    texts += [None, None, "", " \n\t ", "one", "x" * 200_000, prose(rng, 30_000)]
    rows = [(k, text, rng.choice(["en", None]), rng.choice(["a", "a", "b", None]), "s", None, "z") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, nothing):
    rows = {r.doc_id: r for r in docs.collect()}
    groups = {}
    for r in rows.values():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    # Slices of 1,000 bytes deal the copies over several tasks.
    for options in ({}, {"slice_bytes": 1000}, {"keep": "smallest"}):
        best = min if options.get("keep") else max
        found = exact_dedup.content_groups(docs, **options).collect()
        assert len(found) == len(rows)
        for r in found:
            same = groups[r.text or ""]
            assert (r.keep_id, r.group_size, r.kept) == (best(same), len(same), r.doc_id == best(same))
            assert r.text == rows[r.doc_id].text
    assert exact_dedup.content_groups(nothing).isEmpty()
    assert exact_dedup.drop_exact_copies(docs.union(docs)).count() == len(groups)


def test_near_groups(docs, nothing):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = near_dedup.near_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == label
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert near_dedup.near_groups(nothing).isEmpty()


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_dedup.near_groups(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    assert {r.doc_id: r.component_id for r in near_dedup.near_groups(docs).collect()} == whole


def test_near_copies_meet_among_texts_that_share_a_passage(spark, monkeypatch):
    # Made-up texts: all hold one passage, and only the first and the last hold little else.
    rng = random.Random(5)
    words = lambda n: " ".join(f"{rng.choice(VOCABULARY)}{rng.randrange(1000)}" for _ in range(n))
    passage = words(90)
    texts = [f"{passage} {words(2)}", *(f"{passage} {words(130)}" for _ in range(400)), f"{passage} {words(2)}"]
    monkeypatch.setattr(near_dedup, "HALVES", 1)  # a single table, whose buckets hold other texts between the two
    found = near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [tuple(r) for r in found.where("not kept").select("doc_id", "component_id").collect()] == [(401, 0)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 80), (90, 80)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_shards_are_even_and_slots_have_no_gaps(docs, nothing):
    found = sharding.shard_evenly(docs, shards=4, part_bytes=20_000).collect()
    assert len(found) == docs.count()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in found)
    small = docs.where(F.length("text") < 10_000)
    sizes = [r[0] for r in sharding.shard_evenly(small, shards=4).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * small.agg(F.max(F.length("text"))).first()[0]
    assert sharding.shard_evenly(nothing).isEmpty()


def test_mix_meets_its_targets(docs, nothing):
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000)
    found = mixing.plan_mix(small, shards=4).collect()
    assert len(found) == small.count()
    taken, target = {}, {}
    for r in found:
        assert r["size"] == len((r.text or "").split()) and len(r.copies) <= 2
        taken[r.source] = taken.get(r.source, 0) + r["size"] * len(r.copies)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(found, key=lambda r: r.doc_id) == sorted(mixing.plan_mix(small, shards=4).collect(), key=lambda r: r.doc_id)
    assert mixing.mix_sources(small).count() == sum(len(r.copies) for r in found)
    assert mixing.plan_mix(nothing).isEmpty()


def test_quotas_split_exactly():
    table = mixing.split_quotas(np.array([7, 0, 30]), 5, np.random.default_rng(1))
    assert table.sum(axis=0).tolist() == [7, 0, 30] and max(table.sum(axis=1)) - min(table.sum(axis=1)) <= 1
    assert mixing.water_fill([10, 100, 100], [3, 1, 2], 1.5, 2.0) == pytest.approx([20, 295 / 3, 590 / 3])


def test_token_counts_equal_the_encoder(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    odd = ["".join(rng.choice(["a", "b ", "  ", "\n", "▁", "é", "<s>", "\t", " of", "\0", "😀", "."]) for _ in range(rng.randint(0, 9)))
           for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in odd], "text string").union(docs.select("text"))
    for text, n in rows.select("text", token_counts.token_counter(spark, path)("text")).collect():
        assert n == len(encoder.encode(text or ""))


def labelled(spark, bad_text, n=300):
    rng = random.Random(3)
    rows = [(k, bad_text(rng) if k % 4 == 0 else prose(rng, 60), "en", rng.choice("ab"), None, None, None) for k in range(n)]
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 4 == 0)) for k in range(0, n, 2)] + [(1, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_quality_on_unseen_documents(spark, nothing):
    rows, labels = labelled(spark, lambda rng: prose(rng, 60).replace(" ", "*** "))
    model = quality.train(rows, labels)
    found = quality.score_quality(rows, model, ["source", "lang"]).collect()
    assert len(found) == 300 and all(r.good == (r.doc_id % 4 != 0) for r in found)
    assert quality.score_quality(nothing, quality.train(nothing, labels), ["source"]).isEmpty()


def test_toxicity_on_unseen_documents(spark, docs, nothing):
    # Made-up insults that share their beginning.
    rows, labels = labelled(spark, lambda rng: prose(rng, 50) + "".join(f" zorg{rng.choice(VOCABULARY)}" for _ in range(4)))
    model = toxicity.train(rows, labels)
    found = rows.select("doc_id", model.score().alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found]) > 0.98
    assert all(0 <= r[0] < 0.5 for r in docs.select(model.score()).collect())
    assert toxicity.train(nothing, labels).voters == []


def test_templates_find_questions_with_other_values(spark):
    question = "The farmer called Anna sold 12 kg of apples to her friend Bruno for 30 dollars and kept 12 more."
    texts = ["so it was. The farmer called Clara sold 7 kg of apples to her friend David for 9 dollars and kept 7 more. ok",
             "so it was. The farmer called Clara sold 7 kg of apples to her friend Clara for 9 dollars and kept 8 more. ok",
             f"well, {question} yes", "The farmer called Anna sold nothing", None, ""]
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id int, text string")
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, question)], "doc_id int, text string")
    found = decontamination.find_leaks(rows, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (2, 1)]
    assert decontamination.drop_leaks(rows, benchmark).count() == 5


def test_short_questions_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in range(5, 13)] + ["ka lo mi"]
    texts = [f"{prose(rng, before)} {item} {prose(rng, 20)}" for item in items for before in range(8)] + ["Ka, lo mi!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), benchmark)
    assert sorted(map(tuple, found.collect())) == [(k, k // 8, 1.0) for k in range(64)] + [(72, 8, 1.0)]


def test_shared_passages_go_from_the_later_document(spark, nothing):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 30) for _ in range(4))
    texts = [f"{a}\nhi\n{b}", f"{c}\n{a}\nhi\n{b}\nend", f"hi\n{d}", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_shared_passages(rows).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{c}\nend", 3), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0)}
    assert line_dedup.drop_shared_passages(nothing).isEmpty()
    assert line_dedup.aligned_blocks([1, 2, 9, 3, 4], [2, 1, 2, 3, 4]) == [(0, 2), (3, 5)]
    assert sorted(line_dedup.common_blocks([5, 6, 9, 1, 2, 3], [1, 2, 3, 5, 6, 7, 5])) == [(0, 2), (3, 6)]


def test_shared_passages_may_have_other_line_breaks(spark):
    # Made-up sentences; the second document has them inside a paragraph, some too short to count alone.
    passage = ["The ferry leaves the old harbour at nine every day.", "It is slow.", "Nobody minds.", "Bring warm clothes.", "Sit aft."]
    texts = ["\n".join(passage) + "\nOne.", "My notes. " + " ".join(passage) + " Two!! Three.\n\n Four", "It is slow.\nNobody minds."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_shared_passages(rows).collect()}
    assert found == {0: (texts[0], 0), 1: ("My notes. Two!! Three.\n\n Four", 5), 2: (texts[2], 0)}


def test_line_keys_skip_blank_lines():
    lines, words = np.array([7, 0, 8, 9, 7, 8]), np.array([3, 0, 3, 9, 3, 3])
    first, last = line_dedup.line_keys(lines[:3], words[:3], 6), line_dedup.line_keys(lines[4:], words[4:], 6)
    assert len(first) == 1 and (first == last).all()
    assert not len(line_dedup.line_keys(lines[:1], words[:1], 6))


def test_text_digests_are_unsigned(spark):
    text = next(t for t in map(str, range(99)) if zlib.crc32(t.encode()) > 1 << 31)
    assert spark.range(1).select(F.crc32(F.lit(text).cast("binary"))).first()[0] == zlib.crc32(text.encode())
