"""How the sources of each language differ in the terms they use.

Every pair of sources is compared over every term of their language. That is a cube: source
block by source block by term block. A task owns one cell, gets the slices of its two source
blocks for its terms, and adds up what these terms contribute to each pair. The contributions
are then summed along the term axis.

A source's rate of a term is ``1 + floor(SCALE * (count + 1) / (words + terms))``, so terms
that it never uses have a small rate too. A term's divergence of a rate ``p`` from a rate ``q``
is ``floor((p - q)^2 / q)``. All of it is whole numbers, so no order of summing matters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from curaflow.llm.common import staged, text_of

SCALE = 1_000_000_000
# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
HELD_TERMS = 500_000
COUNTS = "lang string, source string, term string, count bigint, docs bigint"
PAIRS = "lang string, source string, item string, value bigint, seen bigint"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up over many documents."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        # The null term stands for the source itself, which may have no terms.
        rows = [(*group, None, 0, 0) for group in counts]
        rows += [(*group, term.decode(), n, docs[group][term]) for group, found in counts.items() for term, n in found.items()]
        counts.clear(), docs.clear()
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            terms = text.encode().translate(TERM_BYTES).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield flush()
    yield flush()


def _rate(count: Column | str, total: Column | str) -> Column:
    """The rate of a term with ``count`` among ``total`` words and terms. Decimals hold the product exactly."""
    above = (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)") + 1
    return F.call_function("div", above * F.lit(SCALE).cast("decimal(10,0)"), F.col(total).cast("decimal(20,0)")) + 1


def _divergence(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def cell_divergences(cell: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one cell of the cube add to the divergence of each source from each other.

    A row has a source's ``rate`` of a term. The row with a null term has the rate of every
    term that the source does not use. ``own`` is the source's block. ``seen`` counts the
    cell's terms.
    """
    header = cell["term"].isna()
    sources = cell[header].sort_values("source")
    names, blocks = sources["source"].to_numpy(), sources["own"].to_numpy()
    used = cell[~header]
    place, terms = pd.factorize(used["term"])
    rates = np.repeat(sources["rate"].to_numpy()[:, None], len(terms), axis=1)
    rates[np.searchsorted(names, used["source"].to_numpy()), place] = used["rate"]
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    found = []
    for k, name in enumerate(names):
        others = np.flatnonzero((np.arange(len(names)) != k) if low == high else blocks != blocks[k])
        gaps = rates[k] - rates[others]
        found.append(pd.DataFrame({"source": name, "item": names[others], "value": (gaps * gaps // rates[others]).sum(axis=1)}))
    return pd.concat(found).assign(lang=cell["lang"].iloc[0], seen=len(terms))[["lang", "source", "item", "value", "seen"]]


def source_divergences(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, source_block: int = 32, term_block: int = 8192,
                       text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows of (lang, source, part, item, value, rank): what each source of a language differs in.

    A language's terms are those that at least ``least_docs`` of its documents have.

    * part ``pair``: ``item`` is another source of the language, ``value`` the divergence
      from it over all terms.
    * part ``term``: ``item`` is a term that the source uses more than its language does, ``value``
      its divergence from the language. Only the first ``top_terms`` are listed.

    ``rank`` counts from 1 by falling value, ties in the order of the item's UTF-8 bytes. A
    null language, source or text counts as empty. Each row is a document, also a repeated one.
    A source without terms is compared like others; if the whole language has none, all
    divergences are 0. A source that is alone in its language has no pairs. An empty table
    gives no rows.

    A task holds up to about ``2 * source_block`` sources and ``term_block`` terms at once.
    """
    read = docs.select(text_of(lang).alias("lang"), text_of(source).alias("source"), text_of(text).alias("text"))
    counts = staged(read.mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    used = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all_count"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    kept = staged(counts.drop("docs").join(used, ["lang", "term"]), "kept-terms")

    sizes = (kept.groupBy("lang", "source").agg(F.sum("count").alias("words")))
    langs = (kept.groupBy("lang", "term").agg(F.first("all_count").alias("n")).groupBy("lang")
             .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_words")))
    named = counts.where("term is null").select("lang", "source")
    blocks = named.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / source_block).cast("int").alias("source_blocks"))
    zero = F.lit(0).cast("long")
    groups = staged(
        named.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").join(blocks, "lang")
        .select("lang", "source", "source_blocks", F.coalesce("terms", zero).alias("terms"),
                F.greatest(F.coalesce("words", zero) + F.coalesce("terms", zero), F.lit(1)).alias("total"),
                F.greatest(F.coalesce("lang_words", zero) + F.coalesce("terms", zero), F.lit(1)).alias("lang_total"))
        .withColumn("unused", _rate(zero, "total")), "source-sizes")

    rated = kept.join(groups, ["lang", "source"]).withColumn("rate", _rate("count", "total"))
    return _pairs(rated, groups, source_block, term_block).unionByName(_terms(rated, top_terms))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(rated: DataFrame, top_terms: int) -> DataFrame:
    usual = rated.withColumn("usual", _rate("all_count", "lang_total")).where("rate > usual")
    found = usual.select("lang", "source", F.col("term").alias("item"), _divergence("rate", "usual").alias("value"))
    return _ranked(found, "term").where(F.col("rank") <= top_terms)


def _pairs(rated: DataFrame, groups: DataFrame, source_block: int, term_block: int) -> DataFrame:
    parts = F.greatest(F.ceil(F.col("terms") / term_block).cast("int"), F.lit(1))
    headers = groups.select("lang", "source", "source_blocks", F.lit(None).cast("string").alias("term"), F.col("unused").alias("rate"),
                            F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    slices = headers.unionByName(rated.select("lang", "source", "source_blocks", "term", "rate",
                                              F.pmod(F.xxhash64("term"), parts).cast("int").alias("part")))
    own = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    cells = (slices.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
             .select("lang", "source", "term", "rate", "own", "part",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    sums = (cells.groupBy("lang", "low", "high", "part").applyInPandas(cell_divergences, PAIRS)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    # Terms that neither block of a cell uses have the same two rates everywhere.
    ends = groups.select("lang", "source", "terms", F.col("unused").alias("p"))
    whole = (sums.join(ends, ["lang", "source"])
             .join(groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("q")), ["lang", "item"])
             .withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * _divergence("p", "q")))
    return _ranked(whole, "pair")
