"""Mixing sources to target weights by splitting exact block quotas over output shards.

Each source is cut into blocks by a hash of the document id. A source's target becomes a
quota of whole blocks, plus one block of which only a part is taken. A tree of
multivariate-hypergeometric draws then splits the quotas over the output shards: each
node halves its shards and draws how many blocks of every source go left. Every shard
takes its blocks from the source's permuted order, and shuffles its documents locally.

Only the block totals reach the driver: at most ``BLOCKS`` per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from curaflow.llm.common import other_columns, unchanged, word_count

BLOCKS = 256
PLAN_SCHEMA = "source_key string, block int, copies array<struct<shard: int, last_rank: bigint>>, source_size bigint, target double"
WHOLE = (1 << 63) - 1


@dataclass
class Share:
    """One source: its size, its target, and the words of each of its blocks."""

    size: int
    target: float
    blocks: dict[int, int]


def water_fill(sizes: Sequence[int], weights: Sequence[float], ratio: float, most: float) -> list[float]:
    """Targets that share ``ratio`` times all sizes by weight, none above ``most`` times its size."""
    targets = [0.0] * len(sizes)
    left, open_ = ratio * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, as a (shard, source) table that adds up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def choose_blocks(share: Share, rng: np.random.Generator, tries: int = 16) -> tuple[list[int], int | None, float]:
    """Blocks to take whole, one per copy; a block to take in part, and the words it should add.

    Of several random orders, the one that leaves the fewest words open is taken.
    """
    return min((_fill(share, rng) for _ in range(tries)), key=lambda found: found[2])


def _fill(share: Share, rng: np.random.Generator) -> tuple[list[int], int | None, float]:
    order = [int(b) for b in rng.permutation(sorted(b for b, words in share.blocks.items() if words))]
    taken: list[int] = []
    left, rest = share.target, order
    while order and left >= share.size:
        taken += order
        left -= share.size
    if order:
        rest = []
        for block in order:
            if share.blocks[block] <= left:
                taken.append(block)
                left -= share.blocks[block]
            else:
                rest.append(block)
    return taken, (rest[0] if rest and left >= 1 else None), left


def _placed(docs: DataFrame, source: str, id_col: str, seed: int, columns: list[Column]) -> DataFrame:
    """Rows with the source's key, the block and the rank that orders documents within a block."""
    return docs.select(
        *columns, F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), F.col(id_col)).alias("rank"), F.col("size"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), ratio: float = 1.5, most: float = 2.0,
             shards: int = 16, seed: int = 17, text: str = "text", source: str = "source",
             id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its ``size`` in words and its ``copies`` in the mix.

    ``copies`` lists the output shard of each copy; it is empty for a document that is left
    out. ``source_size`` and ``target`` are the words that the row's source has and should
    give. Sources in code-point order, a null source last, weigh ``weights``, repeating, and
    share ``ratio`` times all words, none above ``most`` times its own. Documents without
    words are left out. The choice depends only on ids, sizes and ``seed``, so reruns agree;
    rows with the same id and source are taken together. An empty table gives no rows.
    Input columns named like an output are replaced.
    """
    outputs = ["size", "source_size", "target", "copies"]
    sized = docs.withColumn("size", word_count(text))
    slim = _placed(sized, source, id_col, seed, [])
    words = slim.groupBy("source_key", "block").agg(F.sum("size").alias("words")).collect()
    by_source: dict[str, dict[int, int]] = {}
    for key, block, count in words:
        by_source.setdefault(key, {})[block] = count
    names = sorted(by_source, key=lambda k: (k == "", k))
    sizes = [sum(by_source[n].values()) for n in names]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(names))], ratio, most)

    rng = np.random.default_rng(seed)
    shares = {n: Share(s, t, by_source[n]) for n, s, t in zip(names, sizes, targets)}
    chosen = {n: choose_blocks(share, rng) for n, share in shares.items()}
    last_rank = _cut_ranks(slim, {n: (block, left) for n, (_, block, left) in chosen.items() if block is not None})
    instances = {n: [(b, WHOLE) for b in whole] for n, (whole, _, _) in chosen.items()}
    for n, rank in last_rank.items():
        instances[n].append((chosen[n][1], rank))
    return _with_plan(sized, outputs, instances, shares, shards, rng, source, id_col, seed)


def _cut_ranks(slim: DataFrame, cuts: dict[str, tuple[int, float]]) -> dict[str, int]:
    """Per source, the rank up to which its divided block comes nearest to the words still needed."""
    if not cuts:
        return {}
    spark = slim.sparkSession
    needs = spark.createDataFrame([(n, b, float(w)) for n, (b, w) in cuts.items()],
                                  "source_key string, block int, need double")
    running = F.sum("size").over(Window.partitionBy("source_key").orderBy("rank"))
    near = (slim.join(F.broadcast(needs), ["source_key", "block"]).withColumn("gap", F.abs(running - F.col("need")))
            .groupBy("source_key", "need").agg(F.min(F.struct("gap", "rank")).alias("best")).collect())
    return {r.source_key: r.best.rank for r in near if r.best.gap < r.need}


def _with_plan(sized: DataFrame, outputs: list[str], instances: dict[str, list[tuple[int, int]]],
               shares: dict[str, Share], shards: int, rng: np.random.Generator, source: str, id_col: str,
               seed: int) -> DataFrame:
    names = list(instances)
    quotas = np.array([len(instances[n]) for n in names], dtype=np.int64)
    table = split_quotas(quotas, shards, rng) if names else np.zeros((shards, 0), dtype=np.int64)
    plan = []
    for k, name in enumerate(names):
        permuted = [instances[name][i] for i in rng.permutation(len(instances[name]))]
        homes = np.repeat(np.arange(shards), table[:, k])
        copies: dict[int, list[tuple[int, int]]] = {block: [] for block in shares[name].blocks}
        for (block, last), home in zip(permuted, homes):
            copies[block].append((int(home), last))
        plan += [(name, b, c, shares[name].size, float(shares[name].target)) for b, c in copies.items()]
    plan_table = F.broadcast(sized.sparkSession.createDataFrame(plan, PLAN_SCHEMA))
    row = F.struct(*other_columns(sized, outputs)).alias("row")
    takes = F.filter("copies", lambda c: (c.last_rank >= F.col("rank")) & (F.col("size") > 0))
    return (_placed(sized, source, id_col, seed, [row]).join(plan_table, ["source_key", "block"])
            .select("row.*", "size", "source_size", "target", F.transform(takes, lambda c: c.shard).alias("copies")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: one row per copy, with the columns of ``docs`` and ``mix_shard``.

    Rows of one output shard stand together in a random order that reruns repeat. Other columns
    pass unchanged, whatever their names; only an input column ``mix_shard`` is replaced.
    """
    def mixed(rows: DataFrame) -> DataFrame:
        planned = plan_mix(rows, id_col=id_col, seed=seed, **options)
        copies = planned.select(*other_columns(rows, ["mix_shard"]), F.posexplode("copies").alias("copy", "mix_shard"))
        order = F.xxhash64(F.lit(seed + 2), F.col(id_col), F.col("copy"))
        return (copies.withColumn("order", order).repartition("mix_shard", F.pmod("order", F.lit(64)))
                .sortWithinPartitions("mix_shard", "order"))

    kept = docs.select(*other_columns(docs, ["mix_shard"]), F.lit(None).cast("int").alias("mix_shard"))
    return unchanged(kept, ["size", "source_size", "target", "copies", "copy", "order", "row", "source_key", "block", "rank"], mixed)
