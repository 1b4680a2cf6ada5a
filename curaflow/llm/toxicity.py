"""Toxicity scores by weak supervision.

Voters are words and beginnings of words that labelled toxic texts use far more often than
others. A generative label model over all documents estimates how often each voter fires
on toxic and on clean texts, and how much voters merely repeat each other; the documents'
labels, where known, hold. The model's posteriors then train a linear classifier, which
gives the scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from curaflow.llm.common import staged
from curaflow.llm.linear import fit_logistic, sigmoid

LETTERS = re.compile(r"[^\W\d_]{3,}")
BEGINNINGS = (4, 5, 6, 7)
KNOWN_WORDS = 500_000


def patterns_of(word: str) -> list[str]:
    """The beginnings of a word, and the whole word marked by a full stop."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + "."]


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts of each batch that have a pattern."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(LETTERS.findall((text or "").lower()))
            seen[label].update({p for word in words for p in patterns_of(word)})
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[1][p] for p in names], pa.int64()),
             pa.array([seen[0][p] for p in names], pa.int64())], ["pattern", "toxic", "clean"])


class Voting:
    """Finds the voters that fire on a text, and how many of its words they fire on.

    A voter that does not fire abstains. If none fires, silence votes: it is the last voter.
    """

    def __init__(self, voters: list[str]):
        self.number = {pattern: k for k, pattern in enumerate(voters)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> tuple[list[int], int]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fired: set[int] = set()
        hits = 0
        for word in LETTERS.findall((text or "").lower()):
            votes = self.known.get(word)
            if votes is None:
                votes = self.known[word] = tuple(self.number[p] for p in patterns_of(word) if p in self.number)
            if votes:
                fired.update(votes)
                hits += 1
        return sorted(fired) or [len(self.number)], hits


def mine_voters(labelled: DataFrame, most: int, support: int = 3, lift: float = 12.0) -> DataFrame:
    """Patterns that at least ``support`` toxic texts have, ``lift`` times as often as clean ones."""
    toxic, clean = (labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first() or (0, 0))
    counts = (labelled.mapInArrow(_pattern_counts, "pattern string, toxic bigint, clean bigint")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    on_toxic = (F.col("toxic") + 0.5) / ((toxic or 0) + 1)
    on_clean = (F.col("clean") + 0.5) / ((clean or 0) + 1)
    return (counts.withColumns({"on_toxic": on_toxic, "on_clean": on_clean})
            .where((F.col("toxic") >= support) & (on_toxic >= lift * on_clean))
            .orderBy((F.col("toxic") * F.log(on_toxic / on_clean)).desc(), "pattern").limit(most))


@dataclass
class ToxicityModel:
    """The voters, and the classifier's weights: one per voter, for silence, for the hits, and the intercept."""

    voters: list[str]
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """The probability that the text is toxic; a null text counts as empty."""
        voters, weights = self.voters, self.weights

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vote = Voting(voters)
            for texts in batches:
                found = (vote(text) for text in texts.to_pylist())
                totals = [weights[fired].sum() + weights[-2] * np.log1p(hits) + weights[-1] for fired, hits in found]
                yield pa.array(sigmoid(np.array(totals, dtype=float)), pa.float64())

        scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(scores, DoubleType())(F.col(text))


def _votes(docs: DataFrame, voters: list[str]) -> DataFrame:
    """Per document the voters that fire and, as the last entry, the hits."""
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vote = Voting(voters)
        for texts in batches:
            yield pa.array([[*fired, hits] for fired, hits in map(vote, texts.to_pylist())], pa.list_(pa.int32()))

    found.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = docs.select("id", F.arrow_udf(found, ArrayType(IntegerType()))("text").alias("found"))
    return rows.select("id", F.slice("found", 1, F.size("found") - 1).alias("fired"),
                       F.element_at("found", -1).alias("hits"))


def _overlap(votes: DataFrame, n_voters: int) -> np.ndarray:
    """For each voter, the number of voters it stands for: 1 if independent, n if n always fire together."""
    pairs = (votes.where(F.size("fired") > 0).select("fired", F.explode("fired").alias("one"))
             .select("one", F.explode("fired").alias("two")).groupBy("one", "two").count().collect())
    both = np.zeros((n_voters, n_voters))
    for one, two, count in pairs:
        both[one, two] = count
    alone = np.diag(both)
    either = alone[:, None] + alone[None, :] - both
    return np.maximum((both / np.maximum(either, 1)).sum(axis=1), 1)


def _posterior(weights: np.ndarray, base: float) -> Column:
    """The chance that a document is toxic: its label if known, else from the voters that fire."""
    start = float(np.log(base / (1 - base)))
    table = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("fired", F.lit(start), lambda t, v: t + F.get(table, v))
    return F.coalesce(F.col("label").cast("double"), 1 / (1 + F.exp(-total)))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", label: str = "toxic",
          most_voters: int = 600, most_labelled: int = 40_000, most_fitted: int = 20_000, rounds: int = 4) -> ToxicityModel:
    """A model from ``docs`` and the ``labels`` (1 toxic, 0 clean) of some of them.

    Voters come from at most ``most_labelled`` labelled texts, and the classifier is fitted
    on at most ``most_fitted`` documents, chosen by a hash of the id. The label model
    covers all documents. Without toxic labels there are no voters, and scores are low.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(most_labelled)
    named = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # At most most_labelled ids and labels are broadcast, so the texts stay where they are.
    mined = mine_voters(named.join(F.broadcast(chosen), "id"), most_voters).collect()
    voters = [r.pattern for r in mined]
    votes = staged(_votes(named, voters).join(known.dropDuplicates(["id"]), "id", "left"), "votes")

    share = _overlap(votes, len(voters) + 1)
    # Silence is common on clean texts and rare on toxic ones, if there are any.
    on_toxic = np.array([*(r.on_toxic for r in mined), 0.2])
    on_clean = np.array([*(r.on_clean for r in mined), 0.9])
    base = min(max(known.agg(F.avg("label")).first()[0] or 0, 0.01), 0.99)
    for _ in range(rounds):
        judged = votes.select("fired", _posterior(np.log(on_toxic / on_clean) / share, base).alias("p"))
        sums = judged.select(F.explode("fired").alias("v"), "p").groupBy("v").agg(F.sum("p"), F.count(F.lit(1))).collect()
        toxic, n = judged.agg(F.sum("p"), F.count(F.lit(1))).first()
        hit = np.zeros((2, len(voters) + 1))
        for voter, p, count in sums:
            hit[:, voter] = p, count - p
        on_toxic = (hit[0] + 0.5) / ((toxic or 0) + 1)
        on_clean = (hit[1] + 0.5) / (n - (toxic or 0) + 1)
        base = min(max((toxic or 0) / max(n, 1), 1e-4), 1 - 1e-4)
    weights = np.log(on_toxic / on_clean) / share
    rows = (votes.select("id", "fired", "hits", _posterior(weights, base).alias("p"))
            .orderBy(F.xxhash64("id")).limit(most_fitted).collect())
    features = np.zeros((len(rows), len(voters) + 2))
    for k, row in enumerate(rows):
        features[k, row.fired] = 1
        features[k, -1] = np.log1p(row.hits)
    return ToxicityModel(voters, fit_logistic(features, np.array([r.p for r in rows]), penalty=0.02))
