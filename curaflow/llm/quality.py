"""Document quality from a classifier and the record of the site it comes from.

A logistic regression on simple text measures gives each document's own evidence. Sites
get a rate of good documents by hierarchical empirical Bayes: a level's rates shrink
towards those of the level above, the more so the fewer documents there are and the less
sites of that level really differ. The site's rate then replaces the overall rate as the
prior of the document's evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from curaflow.llm.common import other_columns, staged
from curaflow.llm.linear import fit_logistic
from curaflow.llm.shingles import text_slices, word_hashes

# Kinds of characters whose shares tell prose from junk, and the factor that brings each to about 1.
KINDS = [("#*&$%@|<>{}[]~^=+_\\/", 5), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("!?", 5), ("0123456789", 2), (".,;:", 5), ("\n", 5)]
MEASURES = len(KINDS) + 2


def measure(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of characters, repeated words, and length."""
    found = [np.zeros((0, MEASURES))]
    for data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        again = np.r_[0, np.cumsum(np.r_[False, words[1:] == words[:-1]][:len(words)])]
        n_words = np.diff(bounds)
        columns = []
        for characters, factor in KINDS:
            seen = np.r_[0, np.cumsum(np.isin(np.arange(256), list(characters.encode()))[data])]
            columns.append(factor * np.diff(seen[offsets]) / np.maximum(np.diff(offsets), 1))
        columns += [np.diff(again[bounds]) / np.maximum(n_words, 1), np.log1p(n_words) / 10]
        found.append(np.column_stack(columns))
    return np.vstack(found)


@F.arrow_udf(ArrayType(DoubleType()))
def text_measures(texts: pa.Array) -> pa.Array:
    return pa.array(list(measure(texts)), pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Weights of the text measures, the intercept last."""

    weights: list[float]

    def evidence(self, text: str = "text") -> Column:
        """Log odds that the document is good, from its text alone."""
        measures = text_measures(F.col(text))
        return sum((measures[k] * weight for k, weight in enumerate(self.weights[:-1])), F.lit(self.weights[-1]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", label: str = "quality",
          most_rows: int = 20_000) -> QualityModel:
    """A model from labelled documents (1 good, 0 bad), of which at most ``most_rows`` are used.

    The rows are chosen by a hash of their id. Rows without a label are left out. Without
    any labelled rows, the model has no opinion and scores every text one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    # At most most_rows ids and labels are broadcast, and only their texts are measured.
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(most_rows)
    named = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = named.select(text_measures(F.col("text")).alias("measures"), "label").collect()
    if not rows:
        return QualityModel([0.0] * (MEASURES + 1))
    measures = np.array([r.measures for r in rows])
    return QualityModel(fit_logistic(measures, np.array([r.label for r in rows]), penalty=0.1).tolist())


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _shrunk(groups: DataFrame, above: Column) -> DataFrame:
    """``rate`` per group (good, n): its own mean, drawn towards ``above``.

    The prior's weight in documents comes from how much the groups' means differ beyond
    what their sizes explain (method of moments).
    """
    groups = groups.withColumn("above", above)
    noise = F.col("above") * (1 - F.col("above"))
    gap = F.pow(F.col("good") / F.col("n") - F.col("above"), 2)
    spread, chance, size = groups.agg(F.sum(F.col("n") * gap), F.sum(noise), F.sum("n")).first()
    true_spread = max((spread or 0) - (chance or 0), 0) / (size or 1)
    typical = groups.agg(F.sum(F.col("n") * noise)).first()[0] or 0
    weight = min(typical / (size or 1) / true_spread, 1e9) if true_spread else 1e9
    return groups.withColumn("rate", (F.col("good") + weight * F.col("above")) / (F.col("n") + weight)).drop("above")


def score_quality(docs: DataFrame, model: QualityModel, levels: Sequence[str], text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``evidence``, ``site_rate``, ``quality`` and ``good``.

    ``levels`` names the site columns from the widest to the narrowest, such as host and
    path. ``quality`` is the probability that the document is good and ``good`` says
    whether that is at least one half. Nulls in a site column form a site of their own.
    A null text counts as empty. An empty table gives no rows. Input columns named like an
    output are replaced.
    """
    outputs = ["evidence", "site_rate", "quality", "good"]
    keys = [f"site{k}" for k in range(len(levels))]
    sites = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(k) for c, k in zip(levels, keys)]
    judged = docs.select(F.struct(*other_columns(docs, outputs)).alias("row"), *sites,
                         model.evidence(text).alias("evidence"))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    counts = staged(judged.groupBy(*keys).agg(F.sum(chance).alias("good"), F.count(F.lit(1)).alias("n")), "site-counts")
    good, n = counts.agg(F.sum("good"), F.sum("n")).first()
    overall = min(max((good or 0) / (n or 1), 1e-6), 1 - 1e-6)
    rates, above = None, F.lit(overall)
    for k in range(1, len(keys) + 1):
        groups = counts.groupBy(*keys[:k]).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if rates is not None:
            groups, above = groups.join(rates, keys[:k - 1]), F.col("wider")
        rates = _shrunk(groups, above).select(*keys[:k], F.col("rate").alias("wider"))
    rates = rates.withColumnRenamed("wider", "site_rate") if keys else counts.select(F.lit(overall).alias("site_rate"))
    limited = F.least(F.greatest(F.col("site_rate"), F.lit(1e-6)), F.lit(1 - 1e-6))
    total = F.col("evidence") + _odds(limited) - float(np.log(overall / (1 - overall)))
    return (judged.join(rates, keys).withColumn("quality", 1 / (1 + F.exp(-total)))
            .select("row.*", "evidence", "site_rate", "quality", (F.col("quality") >= 0.5).alias("good")))
