"""Passages that documents share, removed from the later one.

Documents meet through their rare lines: each such line links a document to the first one
that has it, so a line that a thousand documents share makes a thousand pairs and not half
a million. The two documents' line hashes are aligned by patience diff, and the blocks
of lines they have in common go from the later document.

A line here ends at a line feed or after a sentence, since copied passages often get new
line breaks or stand inside longer paragraphs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from curaflow.llm.common import other_columns, staged, text_of, without_places
from curaflow.llm.shingles import mix

# Each line keeps the white space that ends it, so the lines joined are the text. Repeated marks end no sentence.
# The first part only rules out most places at once.
LINE_END = r"(?<=[\n \t])(?<=\n|[^.!?][.!?][ \t])"


def aligned_blocks(later: Sequence[int], earlier: Sequence[int]) -> list[tuple[int, int]]:
    """Blocks (start, end) of ``later`` that patience diff aligns with ``earlier``.

    Lines that occur once on both sides are matched in their longest common order. Each
    match then grows over the equal lines before and after it.
    """
    once = {line for line, n in Counter(later).items() if n == 1} & {line for line, n in Counter(earlier).items() if n == 1}
    place = {line: k for k, line in enumerate(earlier) if line in once}
    ends: list[int] = []  # least end of a rising run of each length
    tails: list[tuple[int, int]] = []
    before: dict[int, tuple[int, int] | None] = {}
    for i, line in enumerate(later):
        if line in once:
            k = bisect_left(ends, place[line])
            before[i] = tails[k - 1] if k else None
            ends[k:k + 1] = [place[line]]
            tails[k:k + 1] = [(i, place[line])]
    matches, match = [], tails[-1] if tails else None
    while match:
        matches.append(match)
        match = before[match[0]]
    blocks: list[tuple[int, int]] = []
    used = 0  # lines of the earlier document that are aligned already
    for i, j in reversed(matches):
        start, stop = (blocks[-1][1] if blocks else 0), i
        if i < start:
            continue
        while i > start and j > used and later[i - 1] == earlier[j - 1]:
            i, j = i - 1, j - 1
        j += stop - i
        while stop < len(later) and j < len(earlier) and later[stop] == earlier[j]:
            stop, j = stop + 1, j + 1
        used = j
        blocks.append((i, stop))
    return blocks


def common_blocks(later: Sequence[int], earlier: Sequence[int]) -> list[tuple[int, int]]:
    """The aligned blocks, and blocks that ``earlier`` has in another order or more than once."""
    blocks = aligned_blocks(later, earlier)
    free = [True] * len(later)
    for start, stop in blocks:
        free[start:stop] = [False] * (stop - start)
    counts, places = Counter(earlier), {line: k for k, line in enumerate(earlier)}
    # Lines that occur least tell best where a block belongs.
    for i in sorted((i for i, line in enumerate(later) if line in places), key=lambda i: counts[later[i]]):
        line = later[i]
        if free[i]:
            start, j = i, places[line]
            while start and j and free[start - 1] and later[start - 1] == earlier[j - 1]:
                start, j = start - 1, j - 1
            stop, j = i + 1, places[line] + 1
            while stop < len(later) and j < len(earlier) and free[stop] and later[stop] == earlier[j]:
                stop, j = stop + 1, j + 1
            free[start:stop] = [False] * (stop - start)
            blocks.append((start, stop))
    return blocks


def line_keys(lines: np.ndarray, words: np.ndarray, rare_words: int) -> np.ndarray:
    """For each line a hash of it and, while they have too few words, the lines after it."""
    lines, words = lines[words > 0].view(np.uint64), words[words > 0]
    ends = np.cumsum(words)
    stops = np.searchsorted(ends, ends - words + rare_words)
    starts = np.flatnonzero(stops < len(lines))
    stops = stops[starts]
    keys = np.zeros(len(starts), dtype=np.uint64)
    for k in range(int((stops - starts).max(initial=-1)) + 1):
        more = starts + k <= stops
        keys[more] = mix(keys[more] + lines[starts[more] + k])
    return np.unique(keys.view(np.int64))


def _keys(batches: Iterator[pa.RecordBatch], rare_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, words = batch.column("lines"), batch.column("words")
        found = [line_keys(a.values.to_numpy(), b.values.to_numpy(), rare_words) for a, b in zip(lines, words)]
        ids = np.repeat(batch.column("id").to_numpy(), [len(keys) for keys in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["id", "line"])


def _align(batches: Iterator[pa.RecordBatch], rare_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, places = [], []
        for row in batch.to_pylist():
            for start, stop in common_blocks(row["lines"], row["earlier_lines"]):
                if sum(row["words"][start:stop]) >= rare_words:
                    ids += [row["id"]] * (stop - start)
                    places += range(start, stop)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32())], ["id", "place"])


def _bare(line: Column) -> Column:
    """The line without the white space that ends it."""
    return F.rtrim(line, F.lit(" \t\r\n"))


def drop_shared_passages(docs: DataFrame, rare_words: int = 10, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its text less the shared passages, and ``removed_lines``.

    A line is rare if it has at least ``rare_words`` words, if need be with the lines after it;
    fewer words recur by accident, and go only as part of a longer block. The document with the lower id
    keeps a passage. ``removed_lines`` counts the lines that went. Other text stays as it is.
    A null text stays null. Rows without an id stay as they are, and rows that share an id
    count as copies of one document, which keep the same lines. An empty table gives no
    rows. Input columns named like an output are replaced.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("id"), F.split(text_of(text), LINE_END).alias("lines")).dropna()
    words = F.transform("lines", lambda line: F.size(F.array_remove(F.split(_bare(line), " "), "")))
    hashed = staged(named.select("id", F.transform("lines", lambda line: F.xxhash64(_bare(line))).alias("lines"), words.alias("words"))
                    .dropDuplicates(["id"]), "line-hashes")
    lines = hashed.select("id", "lines", "words").mapInArrow(lambda batches: _keys(batches, rare_words), "id bigint, line bigint")
    first = lines.groupBy("line").agg(F.min("id").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = lines.join(first, "line").where("earlier < id").select("id", "earlier").distinct()
    both = (pairs.join(hashed, "id")
            .join(hashed.select(F.col("id").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
            .select("id", "lines", "words", "earlier_lines"))
    gone = (both.mapInArrow(lambda batches: _align(batches, rare_words), "id bigint, place int")
            .groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("gone")))
    others = other_columns(docs, [text, "removed_lines"])
    rows = docs.select(F.struct(F.lit(None).alias("none"), *others).alias("row"), F.col(id_col).cast("bigint").alias("id"),
                       F.col(f"`{text}`").alias("body"))
    joined = rows.join(gone, "id", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("body", LINE_END)))
    shorter = F.coalesce(F.array_join(without_places("lines", "gone"), ""), "body")
    return joined.select(*(shorter.alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`")
                           for c in docs.columns if c.lower() != "removed_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
