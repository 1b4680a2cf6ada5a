"""Near-duplicate documents by MinHash with tensored banding, confirmed on full sets.

A table key of ordinary MinHash banding needs its own hashes. Here two small collections
of ``HALVES`` half keys are computed, and each pair of a first and a second half is the key
of a table: 100 tables from 40 hashes. Two documents with a Jaccard similarity of 0.85
share a table and pass the comparison below with a probability above 0.99999.

Texts with equal sets are one class from the start. Two classes of a bucket are candidates if a
sketch of 64 one-byte hashes finds them alike. Neighbours, ordered by a further half key so that
the most similar ones meet, are compared first, and candidates form loose groups. Most
buckets then lie within one group. In the others, such as those of texts that share a long
passage, all members of different groups are compared too.

Inside a loose group every document is compared with every other on its full set, within a
task. A large group or bucket is dealt in blocks, and each pair of blocks is one piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from curaflow.llm.common import other_columns, staged, unchanged
from curaflow.llm.components import connected_components
from curaflow.llm.shingles import mix, shingle_sets

HALVES, HALF_HASHES, SKETCH = 10, 2, 64
SIGNATURE = "id bigint, n_shingles int, set_hash string, first array<bigint>, second array<bigint>, sketch binary"
BLOCK_SHINGLES = 100_000
BLOCK_SKETCHES = 20_000


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, half keys and sketch of each text."""
    seeds = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        sizes, hashes, firsts, seconds, sketches = [], [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            hashes.append(xxhash.xxh3_128_hexdigest(found.tobytes()))
            least = np.full(SKETCH, ~np.uint64(0))
            for start in range(0, len(found), 8192):
                least = np.minimum(least, mix(found[start:start + 8192, None] * seeds[None, :]).min(axis=0))
            pairs = least[:2 * HALVES * HALF_HASHES].reshape(2 * HALVES, HALF_HASHES)
            halves = mix(mix(pairs[:, 0]) + pairs[:, 1]).view(np.int64)
            firsts.append(halves[:HALVES]), seconds.append(halves[HALVES:])
            sketches.append((least & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int32()), pa.array(hashes), pa.array(firsts, pa.list_(pa.int64())),
             pa.array(seconds, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "set_hash", "first", "second", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches agree in at least ``least`` places."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH)
                        for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(axis=1) >= least))


def link_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the position of the first set that it is linked to through any chain of similar sets."""
    sizes = np.array([len(s) for s in sets])
    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders = owner[np.argsort(inverse, kind="stable")]
    counts = np.bincount(inverse, minlength=len(values))
    begins = np.cumsum(counts) - counts
    bounds = np.r_[0, np.cumsum(sizes)]
    label = np.arange(len(sets))
    for i in range(1, len(sets)):
        own = inverse[bounds[i]:bounds[i + 1]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        lengths = counts[own]
        places = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(sets))[:i]
        # Whole percents, so that a pair exactly at the threshold counts.
        near = 100 * shared >= round(100 * similarity) * (sizes[:i] + sizes[i] - shared)
        if near.any():
            joined = np.unique(np.r_[label[:i][near], label[i]])
            label[:i + 1][np.isin(label[:i + 1], joined)] = joined[0]
    return label


def _confirm(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    group = group.sort_values("id")
    label = link_sets(list(shingle_sets(pa.array(group["text"], pa.large_string()))), similarity)
    ids = group["id"].to_numpy()
    other = label != np.arange(len(label))
    return pd.DataFrame({"a": ids[label[other]], "b": ids[other]})


def link_sketches(sketches: np.ndarray, groups: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Pairs of places that join all groups with sketches that agree in at least ``least`` places."""
    columns, groups, links = np.ascontiguousarray(sketches.T), groups.copy(), []
    for i in range(1, len(groups)):
        same = np.zeros(i, np.uint8)
        for column in columns:
            same += column[:i] == column[i]
        near = np.flatnonzero((same >= least) & (groups[:i] != groups[i]))
        if len(near):
            others, first = np.unique(groups[near], return_index=True)
            links += [(int(near[k]), i) for k in first]
            groups[np.isin(groups, others)] = groups[i]
    return links


def _link_bucket(members: pd.DataFrame, least: int) -> pd.DataFrame:
    sketches = np.frombuffer(b"".join(members["sketch"]), np.uint8).reshape(-1, SKETCH)
    ids = members["id"].to_numpy()
    links = np.array(link_sketches(sketches, members["component"].to_numpy(), least), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def _pairs_of_blocks(rows: DataFrame, node: str) -> DataFrame:
    """``rows`` once for each pair (low, high) of their group's ``blocks`` that the row's own block is part of."""
    own = F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "blocks"))


def _loose_groups(classes: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the classes that chains of candidates join."""
    def half(name: str, turn: int = 0) -> Column:
        return F.element_at(name, (F.col("i" if name == "first" else "j") + turn) % HALVES + 1)

    tables = (classes.select("id", "first", "second", F.explode(F.sequence(F.lit(0), F.lit(HALVES**2 - 1))).alias("table"))
              .withColumns({"i": F.floor(F.col("table") / HALVES).cast("int"), "j": F.col("table") % HALVES})
              .select("id", F.xxhash64("table", half("first"), half("second")).alias("key"), half("first", 1).alias("next")))
    bucket = Window.partitionBy("key").orderBy("next", "id")
    neighbours = staged(tables.select("key", F.lag("id").over(bucket).alias("a"), F.col("id").alias("b")).where("a is not null"),
                        "neighbours")
    pairs = neighbours.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketches = classes.select("id", "sketch")
    both = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b"))
    # 5 standard deviations below what a pair at the threshold has on average.
    least = int(SKETCH * similarity - 5 * (SKETCH * similarity * (1 - similarity)) ** 0.5)
    near = staged(both.mapInArrow(lambda batches: _alike(batches, least), "a bigint, b bigint"), "near-neighbours")
    groups = connected_components(near)

    members = (neighbours.select("key", F.explode(F.array("a", "b")).alias("id")).distinct()
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("key", "id", F.coalesce("component", "id").alias("component")))
    # A bucket of two has been compared, and the same members often meet in several tables.
    mixed = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("one"), F.max("component").alias("other"),
                                        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
             .where("n > 2 and one != other").groupBy("n", "who").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks")))
    more = (_pairs_of_blocks(members.join(mixed, "key"), "id").join(sketches, "id").groupBy("key", "low", "high")
            .applyInPandas(lambda bucket: _link_bucket(bucket, least), "a bigint, b bigint"))
    return connected_components(near.unionByName(more))


def near_groups(docs: DataFrame, similarity: float = 0.85, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``similarity``. ``component_id`` is the least id that links lead to, the own id
    included, and ``kept`` marks the row that has it. Texts that are null or have no words
    have an empty set and link with nothing. Ids are whole numbers. Rows that share an id
    count as one document and share its component; rows without an id have none and stay.
    An empty table gives no rows. Input columns named like an output are replaced.
    """
    outputs = ["n_shingles", "component_id", "kept"]
    named = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = staged(named.mapInArrow(_signatures, SIGNATURE), "signatures")
    classes = staged(signed.where("n_shingles > 0 and id is not null").groupBy("set_hash").agg(
        F.min(F.struct("id", "first", "second", "sketch", "n_shingles")).alias("one")).select("set_hash", "one.*"), "classes")

    loose = _loose_groups(classes, similarity)
    loads = loose.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = loads.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    work = _pairs_of_blocks(loose.join(blocks, "component"), "node")
    links = (work.withColumnRenamed("node", "id").join(named, "id")
             .groupBy("component", "low", "high")
             .applyInPandas(lambda group: _confirm(group, similarity), "a bigint, b bigint"))
    groups = connected_components(links).withColumnRenamed("node", "id")

    member = classes.select("set_hash", "id").join(groups, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component_id"))
    found = (signed.join(member, "set_hash", "left").groupBy("id")
             .agg(F.max("n_shingles").cast("long").alias("n_shingles"),
                  F.min(F.coalesce("component_id", "id")).alias("component_id")))
    rows = docs.select(F.struct(*other_columns(docs, outputs)).alias("row"), F.col(id_col).cast("bigint").alias("id"))
    return (rows.join(found, rows["id"].eqNullSafe(found["id"]), "left")
            .select("row.*", "n_shingles", "component_id",
                    rows["id"].eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``."""
    return unchanged(docs, ["n_shingles", "component_id", "kept"], lambda rows: near_groups(rows, **options).where("kept"))
