"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Anchors of one label are clustered. Within a cluster, no anchor is further than an angle ``r`` from
the centre, so a candidate at an angle ``a`` from the centre is at least ``a - r`` away from every
anchor of the cluster. That bounds its inner product with each of them. The candidates are sorted
by this bound once, and every anchor of the cluster walks the same list: it may stop as soon as the
bound of what is left falls below the last score that it still needs.

Positives have the cluster's label and negatives another one, so each kind has its own part of the
candidates and its own walk. Candidates and anchors are dealt in blocks, and a task compares one
block of each; what the blocks found is then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from curaflow.llm.common import staged

CLUSTER_SAMPLE = 20_000
CHUNK = 2048
NONE = np.iinfo(np.int64).min
POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = "anchor_id bigint, place int, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        rows[k, :len(vector)] = vector
    return rows


def _widened(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(one.shape[1], two.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, two))


def _exact(one: np.ndarray, two: np.ndarray) -> type:
    """The fastest type of number that holds every inner product of whole numbers exactly."""
    most = np.linalg.norm(one, axis=1).max(initial=0) * np.linalg.norm(two, axis=1).max(initial=0)
    if most * max(len(two), 1) >= 2**62:
        raise ValueError("the vectors are too long for exact scores; use a smaller scale")
    return np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64


class SharedList:
    """The candidates of one cluster of anchors, sorted by the bound of their inner product with any of them."""

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray):
        lengths = np.linalg.norm(anchors, axis=1)
        units = anchors / np.maximum(lengths, 1e-300)[:, None]
        centre = units.sum(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        angles = np.arccos(np.clip(units @ centre, -1, 1))
        sizes = np.linalg.norm(candidates, axis=1)
        away = np.arccos(np.clip(candidates @ centre / np.maximum(sizes, 1e-300), -1, 1))
        # A little is added for rounding.
        nearest = np.maximum(away - angles.max(initial=0) - 1e-6, 0)
        bound = sizes * np.cos(nearest) + 1e-6 * sizes
        self.order = np.argsort(-bound, kind="stable")
        self.bound = bound[self.order]
        self.lengths = lengths

    def most(self, at: int) -> np.ndarray:
        """For each anchor, what no candidate from this place on exceeds."""
        return self.lengths * self.bound[at] if at < len(self.bound) else np.full(len(self.lengths), -np.inf)


def walk(anchors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, own: np.ndarray, tops: int,
         least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the first ``tops`` candidates within each anchor's ranges, best first.

    ``least`` and ``most`` have a row per anchor and a column per range of scores. Equal scores are
    ranked by id, and a candidate with the id in ``own`` is left out. Missing places are -1.
    """
    ranges = least.shape[1]
    shared = SharedList(anchors, candidates)
    kind = _exact(anchors, candidates)
    sorted_ids, sorted_rows = ids[shared.order], candidates[shared.order].astype(kind)
    # A score and the rank of its id in one number: the greatest is the best.
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(-sorted_ids, kind="stable")] = np.arange(len(ids))
    by_rank = np.argsort(rank)
    base = max(len(ids), 1)
    best = np.full((len(anchors), ranges, tops), NONE)
    rows, active, at = anchors.astype(kind), np.arange(len(anchors)), 0
    while at < len(ids) and len(active):
        part = slice(at, at + CHUNK)
        scores = (rows[active] @ sorted_rows[part].T).astype(np.int64)
        keys = scores * base + rank[part]
        keys[own[active][:, None] == sorted_ids[part]] = NONE
        for k in range(ranges):
            inside = (scores >= least[active, k][:, None]) & (scores <= most[active, k][:, None])
            found = np.concatenate([best[active, k], np.where(inside, keys, NONE)], axis=1)
            best[active, k] = np.partition(found, -tops, axis=1)[:, -tops:]
        at += CHUNK
        last = best[active].min(axis=2)
        needed = np.where(last == NONE, least[active], np.maximum(last // base, least[active])).min(axis=1)
        active = active[shared.most(at)[active] >= needed]
    best = -np.sort(-best, axis=2)
    missing = best == NONE
    places = np.where(missing, -1, shared.order[by_rank[np.where(missing, 0, best % base)]] if len(ids) else -1)
    return places, np.where(missing, NONE, best // base)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, tops: int) -> pd.DataFrame:
    found = []
    if len(anchors) and len(rows):
        vectors, labels, ids = _matrix(rows["vector"]), rows["label"].to_numpy(), rows["id"].to_numpy()
        for (label, _), group in anchors.groupby(["label", "cluster"]):
            same = labels == label
            if same.any():
                members, candidates = _widened(_matrix(group["vector"]), vectors[same])
                open_ = np.full((len(group), 1), NONE)
                own = group["id"].to_numpy()
                places, scores = walk(members, candidates, ids[same], own, tops, open_, np.full((len(group), 1), np.iinfo(np.int64).max))
                a, _, k = np.nonzero(places >= 0)
                found.append(pd.DataFrame({"anchor_id": own[a], "positive_id": ids[same][places[a, 0, k]], "positive_score": scores[a, 0, k]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, tops: int, least: int, most: int) -> pd.DataFrame:
    found = []
    if len(anchors) and len(rows):
        vectors, labels, ids = _matrix(rows["vector"]), rows["label"].to_numpy(), rows["id"].to_numpy()
        for (label, _), group in anchors.groupby(["label", "cluster"]):
            other = labels != label
            if other.any():
                members, candidates = _widened(_matrix(group["vector"]), vectors[other])
                width = max(map(len, group["positives"]))
                asked = np.zeros((len(group), width), np.int64)
                named = np.full((len(group), width), -1)
                low, high = np.ones_like(asked), np.zeros_like(asked)  # a range without scores
                for k, pairs in enumerate(group["positives"]):
                    for j, pair in enumerate(pairs):
                        named[k, j], asked[k, j] = j, pair["positive_score"]
                low[named >= 0] = -(-least * asked[named >= 0] // 100)
                high[named >= 0] = most * asked[named >= 0] // 100
                # What no score can satisfy needs no walk.
                low[low > high] = np.iinfo(np.int64).max
                own = group["id"].to_numpy()
                places, scores = walk(members, candidates, ids[other], own, tops, low, high)
                a, j, k = np.nonzero(places >= 0)
                positives = [group["positives"].iloc[x][y] for x, y in zip(a, j)]
                found.append(pd.DataFrame({"anchor_id": own[a], "place": [p["place"] for p in positives],
                                           "positive_id": [p["positive_id"] for p in positives], "positive_score": asked[a, j],
                                           "negative_id": ids[other][places[a, j, k]], "negative_score": scores[a, j, k]}))
    columns = ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pd.concat(found) if found else pd.DataFrame(columns=columns, dtype="int64")


def cluster_centres(anchors: DataFrame, members: int, seed: int = 1) -> np.ndarray:
    """Centres of about one cluster per ``members`` anchors, from at most ``CLUSTER_SAMPLE`` of them."""
    count = anchors.count()
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(CLUSTER_SAMPLE).select("vector").toPandas()
    rows = _matrix(sample["vector"])
    rows /= np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]
    n = min(max(count // members, 1), max(len(rows) // 20, 1))
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:n]]
    for _ in range(5):
        nearest = (rows @ centres.T).argmax(axis=1) if len(rows) else np.zeros(0, int)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        filled = np.bincount(nearest, minlength=len(centres)) > 0
        centres[filled] = sums[filled] / np.maximum(np.linalg.norm(sums[filled], axis=1), 1e-300)[:, None]
    return centres


def _clustered(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, wide = _widened(_matrix(batch["vector"]), centres)
            yield batch.assign(cluster=(rows @ wide.T).argmax(axis=1).astype("int32"))

    return anchors.mapInPandas(nearest, "id bigint, label string, vector array<double>, cluster int")


def _blocks(df: DataFrame, rows: int) -> int:
    return max(1, -(-df.count() // rows))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                        members: int = 64, block_rows: int = 50_000, least_blocks: int = 16) -> DataFrame:
    """Rows of (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components ``x`` became ``floor(scale * x)``. An
    anchor's positives are its first ``positives`` other rows of the same label by falling score, ties
    by id. For each of them, the negatives are the first ``negatives`` rows of another label whose
    score is between ``least`` and ``most`` percent of the positive's.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. A shorter
    vector counts as ending in zeros. Repeated rows are candidates each, but one anchor, which none of
    them is a positive of. An anchor without positives or negatives gives no rows, and neither does
    an empty table. Vectors whose scores would come near the limits of a long are refused.

    A task holds ``block_rows`` candidates and as many anchors at once.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.when(sound, whole).alias("vector"), is_anchor.alias("anchor")).dropna(subset=["id", "label", "vector"])
    rows = staged(named, "vectors")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    anchors = staged(_clustered(anchors, cluster_centres(anchors, members)), "anchors")

    # Anchors of a cluster share a block and so its list; only a cluster that is larger than a block is divided.
    anchor_blocks = _blocks(anchors, block_rows)
    slices = anchors.groupBy("label", "cluster").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("slices"))
    row_blocks = max(_blocks(rows, block_rows), least_blocks)
    dealt = (rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).alias("row_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"))
             .groupBy("row_block", "anchor_block"))

    def asked(df: DataFrame):
        home = F.xxhash64("label", "cluster", F.pmod(F.xxhash64("id"), F.col("slices")))
        return (df.join(slices, ["label", "cluster"]).withColumn("anchor_block", F.pmod(home, F.lit(anchor_blocks)).cast("int"))
                .withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
                .groupBy("row_block", "anchor_block"))

    near = asked(anchors).cogroup(dealt).applyInPandas(lambda a, b: _positives(a, b, positives), POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    first = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    pairs = first.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives"))
    judged = staged(anchors.join(pairs, "id"), "anchor-positives")

    far = asked(judged).cogroup(dealt).applyInPandas(lambda a, b: _negatives(a, b, negatives, least, most), NEGATIVES)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("negative_score").desc(), "negative_id")
    return (far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
