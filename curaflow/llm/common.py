"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F

from curaflow.session import scratch_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words as a long; 0 for null."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def other_columns(df: DataFrame, outputs: Iterable[str]) -> list[Column]:
    """The columns of ``df`` that an operator passes through.

    An input column that has the name of an output is replaced by that output,
    so it is left out here. Names compare without regard to case, as in Spark.
    """
    taken = {name.lower() for name in outputs}
    return [F.col(f"`{name}`") for name in df.columns if name.lower() not in taken]


def unchanged(docs: DataFrame, taken: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` keeps or repeats, with the columns of ``docs`` as they were.

    Columns that have one of the ``taken`` names, which ``work`` uses itself, get other names meanwhile.
    """
    taken = {name.lower() for name in taken}
    names = {name: f"held {k}" for k, name in enumerate(docs.columns) if name.lower() in taken}
    return work(docs.withColumnsRenamed(names)).select(*[F.col(f"`{names.get(name, name)}`").alias(name) for name in docs.columns])


def without_places(items: str, gone: str) -> Column:
    """The array column ``items`` without the places in ``gone``, which ascend from 0 and don't repeat.

    What lies between two of them is taken as a whole, so the work grows with the length and not with its square.
    """
    begin = lambda k: F.when(k == 0, F.lit(0)).otherwise(F.get(F.col(gone), k - 1) + 1)
    ends = F.concat(F.col(gone), F.array(F.size(items)))
    return F.flatten(F.transform(ends, lambda end, k: F.slice(items, begin(k) + 1, end - begin(k))))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the cluster's checkpoint folder and read back.

    It cuts the lineage, and a lost executor costs no more than a new read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
