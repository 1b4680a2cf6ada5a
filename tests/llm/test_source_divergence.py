"""Source divergences against plain Python on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from curaflow.llm import queries
from curaflow.llm.source_divergence import source_divergences

SCHEMA = "doc_id bigint, text string, lang string, source string, value string, term string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def divergences(rows, least_docs, top_terms):
    words, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        words[lang or "", source or ""].update(found)
        spread[lang or ""].update(set(found))
    out = set()
    for lang, docs in spread.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        counts = {s: c for (k, s), c in words.items() if k == lang}

        def rates(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        of = {s: rates(c) for s, c in counts.items()}
        usual = rates(sum(counts.values(), Counter()))
        for s, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in of.items() if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["Haus", "haus", "été", "ÉTÉ", "\U0001F642", "a", "b", "c", "dd", "ee", "x1y", "well-known", "zz", "q", "r", "s", "t"]
    out = [(" ".join(rng.choice(vocabulary[k % 3:]) for _ in range(rng.randint(0, 60))), rng.choice(["de", "fr", None, ""]),
            rng.choice(["web", "web", "news", "books", "é", "z", None])) for k in range(150)]
    # A source without words, a language without terms, one with a single source, and a long text.
    out += [(None, "de", "silent"), ("1 2 3", "xx", "one"), ("", "xx", "two"), ("a a a", "yy", "only"), ("a b " * 100_000, "fr", "web")]
    return out + out[:20]


@pytest.mark.parametrize("blocks", [{}, {"source_block": 2, "term_block": 3}])
def test_divergences_equal_plain_sums(spark, rows, blocks):
    docs = spark.createDataFrame([(k, *row, "v", "t") for k, row in enumerate(rows)], SCHEMA).repartition(6)
    found = source_divergences(docs, top_terms=5, **blocks).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == divergences(rows, 3, 5)


def test_empty_table(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a b", "en", "web", "", ""), (2, "a", "en", None, "", "")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_audit(spark, str(tmp_path))
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "lang string", "source string", "part string", "item string", "value bigint", "rank int"]
    assert {tuple(r) for r in found.collect()} == {("en", "", "pair", "web", 0, 1), ("en", "web", "pair", "", 0, 1)}
