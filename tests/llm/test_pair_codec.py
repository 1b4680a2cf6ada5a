"""The pair codec against the library whose vocabulary files it reads."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curaflow.llm import queries
from curaflow.llm.pair_codec import WordCodes, encode_and_decode, encode_texts, merge_pairs, pair_codec

# Letters, marks and white space of many kinds, made up to meet every rule of the vocabulary.
ODD = ["a", "Z", "e", "1", "'s", "'LL", "''", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|", "-", "...", "the", "ing",
       *map(chr, [0, 9, 10, 13, 0x1C, 0x1F, 32, 32, 32, 0x85, 0xA0, 0xBD, 0xDF, 0xE9, 0x130, 0x301, 0x3A3, 0x3C3, 0x2003, 0x200B, 0x200D,
                  0x2028, 0x3000, 0x4E2D, 0xD55C, 0x110B, 0x1161, 0x1F642, 0x1F469])]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_codes_equal_the_library(spark, path):
    rng = random.Random(3)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " ", "x" * 3000, "an" * 20_000, "word " * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(k, t, "decoded before") for k, t in enumerate(texts)], "doc_id bigint, text string, decoded string")
    found = {r.doc_id: r for r in encode_and_decode(docs.repartition(5), path).collect()}
    library = Tokenizer.from_file(path)
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[k].token_ids == ids, repr(text)
        assert found[k].decoded == library.decode(ids, skip_special_tokens=False)
        assert found[k].text == text
    assert encode_and_decode(docs.limit(0), path).isEmpty()


def test_merges_take_the_lowest_rank_and_then_the_leftmost():
    merges = {(1, 1): (0, 2), (2, 2): (1, 3), (1, 2): (2, 4)}

    def plain(symbols):
        while ranked := [(merges[pair][0], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]:
            k = min(ranked)[1]
            symbols = [*symbols[:k], merges[symbols[k], symbols[k + 1]][1], *symbols[k + 2:]]
        return symbols

    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.choice([1, 1, 1, 2, 5]) for _ in range(rng.randint(0, 20))]
        assert merge_pairs(symbols, merges) == plain(symbols)


def test_new_words_of_many_texts_share_calls_of_the_library(path):
    with open(path, encoding="utf-8") as file:
        codes = WordCodes(file.read())
    split, calls = codes.split, []
    codes.split = lambda text: calls.append(text) or split(text)
    texts = [f"word{k}, Été{k} <|endoftext|>" for k in range(400)]
    library = Tokenizer.from_file(path)
    assert encode_texts(pa.array(texts), codes).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) == 1


def test_other_vocabularies_are_refused(spark):
    with pytest.raises(ValueError):
        pair_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_query_columns(spark, path):
    found = queries.pair_codes(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "doc_id bigint", "n_tokens bigint", "ids_sha256 string", "decoded_sha256 string"]
    empty = found.where(F.col("n_tokens") == 0).select("ids_sha256", "decoded_sha256").distinct().collect()
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert {tuple(r) for r in empty} <= {(nothing, nothing)}
