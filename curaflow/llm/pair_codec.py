"""Byte-pair encoding of whole texts, and decoding of the ids.

The merges of a long word are found with a segment tree over its adjacent pairs. A leaf holds the rank
of the pair that starts there, the root the lowest rank and, among equal ones, the leftmost
place. A merge changes three leaves, so even a word of a million letters is encoded in
a number of steps proportional to its length times the logarithm of it.

Words are what white space separates. Each worker keeps a table of the words it has met, and
the new words of many texts are normalised and split together.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from curaflow.llm.common import other_columns

# The characters with Unicode's White_Space property. Python's own list has four control characters more.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORDS = re.compile(f"[^{SPACES}]+")
KNOWN_WORDS = 200_000
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 50_000
SHORT_WORD = 40
NO_PAIR = 1 << 62

Merges = dict[tuple[int, int], tuple[int, int]]


def _merge_few(symbols: list[int], merges: Merges) -> list[int]:
    """As ``merge_pairs``. Looking through all pairs of a short word is quicker than a tree of them."""
    symbols, none = symbols.copy(), (NO_PAIR, -1)
    pairs = [merges.get(pair, none) for pair in zip(symbols, symbols[1:])]
    while pairs and (least := min(pairs)) is not none:
        at = pairs.index(least)
        symbols[at:at + 2] = [least[1]]
        del pairs[at]
        if at < len(pairs):
            pairs[at] = merges.get((symbols[at], symbols[at + 1]), none)
        if at:
            pairs[at - 1] = merges.get((symbols[at - 1], symbols[at]), none)
    return symbols


def merge_pairs(symbols: list[int], merges: Merges) -> list[int]:
    """``symbols`` after all merges, lowest rank first and leftmost among equals.

    ``merges`` maps a pair of symbols to its rank and the symbol that replaces it.
    """
    n = len(symbols)
    if n <= SHORT_WORD:
        return _merge_few(symbols, merges)
    symbols = symbols.copy()
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))

    def key(at: int) -> int:
        """Rank and place of the pair that starts here, as one number."""
        found = merges.get((symbols[at], symbols[after[at]])) if after[at] < n else None
        return found[0] * n + at if found else NO_PAIR

    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * leaves + [key(at) for at in range(n)] + [NO_PAIR] * (leaves - n)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = leaves + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            value = value if value < other else other
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while (least := tree[1]) != NO_PAIR:
        at = least % n
        gone = after[at]
        symbols[at] = merges[symbols[at], symbols[gone]][1]
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        symbols[gone] = -1
        update(gone, NO_PAIR)
        update(at, key(at))
        if before[at] >= 0:
            update(before[at], key(before[at]))
    return [symbol for symbol in symbols if symbol >= 0]


class WordCodes(dict):
    """The ids of each word. It is filled as words are met and starts anew when it is full."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merged = ((self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"])
        self.merges: Merges = {(a, b): (rank, both) for rank, (a, b, both) in enumerate(merged)}
        self.special = {token["content"]: token["id"] for token in added}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if added else r"(?!)")
        library = Tokenizer.from_str(vocabulary)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pieces: dict[str, tuple[int, ...]] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Add the new ones among ``words``. A call of the library costs more than a word does, so they share it.

        Words with special tokens are left for when they are looked up.
        """
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.pieces) > KNOWN_WORDS:
            self.pieces.clear()
        new = [word for word in {*words} if word not in self and not self.marks.search(word)]
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[start:start + WORDS_AT_ONCE])

    def _learn(self, new: list[str]) -> None:
        plain = self.normalize(" ".join(new))
        ends = list(accumulate(len(word) + 1 for word in plain.split(" ")))
        if len(ends) != len(new):  # white space came or went
            return
        found: list[list[int]] = [[] for _ in new]
        at = 0
        for piece, (start, _) in self.split(plain):
            while start >= ends[at]:
                at += 1
            found[at] += self.pieces.get(piece) or self._encode(piece)
        self.update(zip(new, map(tuple, found)))

    def __missing__(self, word: str) -> tuple[int, ...]:
        found: list[int] = []
        for part in self.marks.split(word):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalize(part)):
                    found += self.pieces.get(piece) or self._encode(piece)
        self[word] = codes = tuple(found)
        return codes

    def _encode(self, piece: str) -> tuple[int, ...]:
        letters = [*piece[:-1], piece[-1] + self.end]
        self.pieces[piece] = codes = tuple(merge_pairs([self.ids[letter] for letter in letters], self.merges))
        return codes


def _refuse_others(vocabulary: str) -> None:
    spec = json.loads(vocabulary)
    model = spec["model"]
    library = Tokenizer.from_str(vocabulary)

    def split(text: str) -> list[str]:
        return [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]

    plain = not any(model[k] for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
    if (model["type"] != "BPE" or not plain or spec["decoder"] or not spec["normalizer"] or not spec["pre_tokenizer"]
            or split(" a \n b") != [*split("a"), *split("b")]
            or any(token[k] for token in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))):
        raise ValueError("only byte-pair vocabularies that drop white space and have no decoder of their own can be used")


_codes: dict[int, WordCodes] = {}  # of this worker; the next tasks find the words of earlier ones


def _worker_codes(vocabulary: str) -> WordCodes:
    key = hash(vocabulary)
    if key not in _codes:
        _codes.clear()
        _codes[key] = WordCodes(vocabulary)
    return _codes[key]


def encode_texts(texts: pa.Array, codes: WordCodes) -> pa.Array:
    """The ids of each text as a list; a null text has none."""
    flat, ends = array("i"), [0]
    collecting = gc.isenabled()
    gc.disable()  # nothing here refers to itself, and each collection would go through all known words
    try:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            words = [WORDS.findall(text or "") for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
            codes.learn(chain.from_iterable(words))
            for text in words:
                flat.extend(chain.from_iterable(map(codes.__getitem__, text)))
                ends.append(len(flat))
    finally:
        if collecting:
            gc.enable()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32) if flat else [], pa.int32()))


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids, joined by one space; a null list gives an empty text."""
    ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
    found = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), tokens.take(ids.flatten()))
    return pc.binary_join(found, pa.scalar(" ", pa.large_string())).cast(pa.string())


def pair_codec(spark: SparkSession, path: str) -> tuple[Callable[[str], Column], Callable[[str], Column]]:
    """Two functions from a column's name: a text's ``encode`` to ids, and the ids' ``decode`` to text.

    ``path`` is a vocabulary file of the ``tokenizers`` library, local to the driver. The results
    equal that library's without begin and end tokens. The strings of special tokens get
    their ids wherever they stand in a text.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    _refuse_others(vocabulary)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _worker_codes(shared.value)
        for texts in batches:
            yield encode_texts(texts, codes)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _worker_codes(shared.value)
        names = {**{i: token for token, i in codes.ids.items()}, **{i: token for token, i in codes.special.items()}}
        tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        for ids in batches:
            yield decode_ids(ids, tokens)

    for function in (encode, decode):
        function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    to_ids, to_text = F.arrow_udf(encode, ArrayType(IntegerType())), F.arrow_udf(decode, StringType())
    return lambda column: to_ids(F.col(column)), lambda column: to_text(F.col(column))


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the ``token_ids`` of its text and the text ``decoded`` from them.

    A null or empty text has no ids and decodes to an empty text. Repeated rows stay. An
    empty table gives no rows. Input columns named like an output are replaced.
    """
    encode, decode = pair_codec(docs.sparkSession, path)
    rows = docs.select(F.struct(*other_columns(docs, ["token_ids", "decoded"])).alias("row"), encode(text).alias("token_ids"))
    return rows.select("row", "token_ids", decode("token_ids").alias("decoded")).select("row.*", "token_ids", "decoded")
