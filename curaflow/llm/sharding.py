"""Even shards by a histogram sort.

Rows have a sort key of two hashes: of the text, then of the id. A shard boundary is a
key with the right number of bytes below it. It is found by counting the exact bytes in
ranges of keys and dividing the range that holds each boundary's target again, until
every shard is even within the tolerance. Only these histograms reach the driver, and
the texts move once. Equal texts have neighbouring keys, so they share a shard unless
a boundary has to cut through them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from curaflow.llm.common import other_columns, staged, text_of

# Each round looks at finer ranges: the key half to divide, and the bits below the range's number.
ROUNDS = [(half, shift) for half in (1, 2) for shift in (52, 40, 28, 16, 4, 0)]
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1

Key = tuple[int, int]


def _range_columns(level: int) -> list[Column]:
    half, shift = ROUNDS[level]
    number = F.shiftright(F.col(f"key{half}"), shift)
    return [number] if half == 1 else [F.col("key1"), number]


def _enclosing(level: int, numbers: tuple) -> tuple:
    """The range of the round before that holds this range."""
    if level == 0:
        return ()
    (half, shift), (half_before, shift_before) = ROUNDS[level], ROUNDS[level - 1]
    return (*numbers[:-1], numbers[-1] >> (shift_before - shift)) if half == half_before else numbers[:-1]


def _start(level: int, numbers: tuple) -> Key:
    """The least key of a range, also of the one just after the last."""
    half, shift = ROUNDS[level]
    start = numbers[-1] << shift
    if half == 2 and start <= GREATEST:
        return numbers[0], start
    return min(start if half == 1 else numbers[0] + 1, GREATEST), LEAST


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.002) -> list[Key]:
    """``shards - 1`` ascending keys that cut ``keys`` (key1, key2, size) into even parts.

    The bytes below a boundary differ from its target by at most ``tolerance`` times a
    shard's bytes, or by the size of the rows that share one key where that is more.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, Key] = {}
    inside = {i: ((), 0) for i in targets}  # the range that holds the target, and the bytes below it
    for level in range(len(ROUNDS)):
        still = {i for i in targets if i not in found}
        if not still or not total:
            break
        ranges = {inside[i][0] for i in still}
        part = keys
        if level:
            before = _range_columns(level - 1)
            part = keys.where(reduce(lambda a, b: a | b, (
                reduce(lambda a, b: a & b, (c == F.lit(n) for c, n in zip(before, r))) for r in ranges)))
        columns = [c.alias(f"n{k}") for k, c in enumerate(_range_columns(level))]
        histogram: dict[tuple, list] = {}
        for *numbers, size in sorted(map(tuple, part.groupBy(*columns).agg(F.sum("size")).collect())):
            histogram.setdefault(_enclosing(level, tuple(numbers)), []).append((tuple(numbers), size))
        for i in still:
            holder, below = inside[i]
            for numbers, size in histogram[holder]:
                if below + size >= targets[i]:
                    break
                below += size
            under, over = targets[i] - below, below + size - targets[i]
            if min(under, over) <= tolerance * total / shards or level == len(ROUNDS) - 1:
                found[i] = _start(level, numbers if under <= over else (*numbers[:-1], numbers[-1] + 1))
            inside[i] = (numbers, below)
    return [found.get(i, (GREATEST, LEAST)) for i in sorted(targets)]


def _shard_of(splitters: list[Key]) -> Column:
    """How many boundaries are at or below the row's key."""
    return reduce(lambda a, b: a + b, (
        ((F.col("key1") > a) | ((F.col("key1") == a) & (F.col("key2") >= b))).cast("int") for a, b in splitters),
        F.lit(0))


def shard_evenly(docs: DataFrame, shards: int = 16, text: str = "text", id_col: str = "doc_id",
                 part_bytes: int = 32 << 20, order: Sequence[Column] = ()) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none. Shards run from 0 and
    have nearly equal sizes. ``slot`` numbers a shard's rows from 0 without gaps. Rows with
    the same text and id always share a shard. An empty table gives no rows. Input columns
    named like an output are replaced.

    ``order`` may give two bigint columns that sort the rows instead of the hashes of text and id. A shard is then
    a stretch of that order, so that copies that were spread on purpose stay apart.

    A shard is written by several tasks, each with about ``part_bytes`` of it.
    """
    outputs = ["size", "shard", "slot"]
    size = (F.octet_length(text_of(text)) + F.lit(1)).cast("long")
    keys = order or (F.xxhash64(text_of(text)), F.xxhash64(F.col(id_col)))
    hashes = [key.alias(f"key{k}") for k, key in enumerate(keys, 1)]
    keys = staged(docs.select(*hashes, size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards)
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))

    part = _shard_of(splitters) * parts + F.pmod(F.xxhash64("key1", "key2"), F.lit(parts)).cast("int")
    counts = keys.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(F.floor(F.col("part") / parts)).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))

    keyed = docs.select(F.struct(*other_columns(docs, outputs)).alias("row"), size.alias("size"), *hashes)
    moved = keyed.withColumn("part", part).repartitionById(shards * parts, F.col("part"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("key1", "key2"))
    return (moved.withColumn("place", place).join(F.broadcast(offsets), "part", "left")
            .select("row.*", "size", F.floor(F.col("part") / parts).cast("int").alias("shard"),
                    (F.col("offset") + F.col("place") - 1).alias("slot")))
