"""Benchmark questions hidden in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into one placeholder each. Windows of
template words are hashed, and the documents' windows meet the benchmark's in a hash join.
Where a question is found, its placeholders must be filled consistently: each value of the
question always stands for the same value in the document, and the other way round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from curaflow.llm.common import staged, text_of

# Placeholders are letters without a lower case, so no ordinary word turns into one.
NUMBER, NAME, UNIT = "ℕ", "ℙ", "ℚ"
NUMBERS = r"\p{N}+(?:[.,]\p{N}+)*"
# A capitalised word inside a sentence.
NAMES = r"\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}+"
UNITS = (r"(?:mm|cm|m|km|miles?|feet|inch(?:es)?|mg|g|kg|tons?|pounds?|ml|l|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?"
         r"|months?|years?|dollars?|euros?|cents?|percent|degrees?)(?!\p{L})")


def template_words(text: Column) -> Column:
    """The text's words in lower case, with placeholders."""
    named = F.lower(F.regexp_replace(text, NAMES, NAME))
    measured = F.regexp_replace(named, f"{NUMBERS}( ?){UNITS}", f"{NUMBER}$1{UNIT}")
    return F.array_remove(F.split(F.regexp_replace(measured, NUMBERS, NUMBER), r"\P{L}+"), "")


def plain_words(text: Column) -> Column:
    """The words that ``template_words`` has, as they are written."""
    # Full stops and commas belong to a number if digits stand on both sides.
    return F.array_remove(F.split(text, r"(?:[^\p{L}\p{N}.,]|(?<!\p{N})[.,]|[.,](?!\p{N}))+"), "")


def _windows(texts: DataFrame, lengths: list[int], whole_below: int = 0) -> DataFrame:
    """Rows of (id, place, gram): a hash of every window of template words, for each of the ``lengths``.

    Windows of fewer than ``whole_below`` words count only where they are the whole text.
    """
    def grams(length: int) -> Column:
        fits = F.size("words") == length if length < whole_below else F.size("words") >= length
        places = F.when(fits, F.sequence(F.lit(0), F.size("words") - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda k: F.struct(k.alias("place"), F.xxhash64(F.slice("words", k + 1, length)).alias("gram")))

    words = texts.select("id", template_words(F.col("text")).alias("words"))
    return words.select("id", F.inline(F.concat(*map(grams, lengths)) if len(lengths) > 1 else grams(lengths[0])))


def _fillings(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """``places`` (id, place) with ``values``: each placeholder's position in the window, and what fills it."""
    words = texts.select("id", plain_words(F.col("text")).alias("plain"), template_words(F.col("text")).alias("words"))
    pairs = F.arrays_zip(F.slice("words", F.col("place") + 1, window).alias("word"),
                         F.slice("plain", F.col("place") + 1, window).alias("value"))
    return (places.join(words, "id").select("id", "place", F.posexplode(pairs).alias("slot", "pair"))
            .where(F.col("pair.word").isin(NUMBER, NAME, UNIT)).select("id", "place", "slot", F.lower("pair.value").alias("value")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, whole_below: int = 5, least_share: float = 0.5,
               text: str = "text", id_col: str = "doc_id", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows of (doc id, item id, ``share``): documents that hold a benchmark item.

    ``share`` is the part of the item's windows of ``window`` words that the document has; at
    least ``least_share`` counts as a leak. An item shorter than a window has one window of all
    its words, and is found wherever it stands. With fewer than ``whole_below`` words it is a common
    phrase, and is found only as a whole text. Null or empty texts hold nothing, and an empty table
    gives no rows; rows without an id are left out. Rows that share an id count as one document.
    Other columns of either table are not read, whatever their names.
    """
    questions = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text).alias("text")).where("id is not null")
    sizes = F.least(F.size(template_words(F.col("text"))), F.lit(window)).alias("n")
    lengths = sorted(r["n"] for r in questions.select(sizes).where("n > 0").distinct().collect()) or [window]
    # An item has windows of one length only: the longest that it can fill.
    found_at = [_windows(questions.where(F.least(F.size(template_words(F.col("text"))), F.lit(window)) == n), [n]) for n in lengths]
    items = staged(reduce(DataFrame.unionByName, found_at).toDF("item", "item_place", "gram"), "benchmark-windows")
    totals = items.groupBy("item").agg(F.countDistinct("item_place").alias("windows"))
    # The benchmark is a fixed set of questions; Spark broadcasts its windows while they are small.
    found = staged(_windows(texts, lengths, whole_below).join(items, "gram").select("id", "place", "item", "item_place"), "leaked-windows")
    # Written out, so that Spark knows how small these tables are before it joins texts with them.
    shares = staged(found.groupBy("id", "item").agg(F.countDistinct("item_place").alias("seen")).join(totals, "item")
              .withColumn("share", F.col("seen") / F.col("windows"))
              .where(F.col("share") >= least_share), "leak-shares")

    met = found.join(shares.select("id", "item"), ["id", "item"], "left_semi")
    holders = texts.join(shares, "id", "left_semi")
    given = _fillings(holders, met.select("id", "place").distinct(), window).withColumnRenamed("value", "given")
    asked = _fillings(questions, items.select(F.col("item").alias("id"), F.col("item_place").alias("place")), window)
    slots = (met.join(given, ["id", "place"])
             .join(asked.toDF("item", "item_place", "slot", "asked"), ["item", "item_place", "slot"])
             .select("id", "item", "asked", "given").distinct())
    clashes = slots.groupBy("id", "item").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("asked").alias("asked"), F.countDistinct("given").alias("given")
    ).where("pairs > asked or pairs > given")
    return (shares.join(clashes, ["id", "item"], "left_anti")
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id), "share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay."""
    leaks = staged(find_leaks(docs, benchmark, id_col=id_col, **options).select(id_col).distinct(), "leaks")
    return docs.join(leaks, id_col, "left_anti")
