"""Token counts of whole texts from counts per distinct pre-token.

No piece of the vocabulary joins a word to the space after it, so a text's tokens are the
tokens of its pre-tokens: a word with the spaces before it. Each task keeps a table of the
pre-tokens it has met and how many pieces each one has. A batch's new pre-tokens are
encoded once; each document then adds up the counts of its own. Token ids of documents
are never built.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F

from curaflow.llm.common import text_of

PRE_TOKEN = re.compile(r" (?: *[^ ]+| *$)")
TABLE_ENTRIES = 500_000
SPACE_PIECE = "▁"


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first space; the encoder adds that one."""
    text = text.replace(SPACE_PIECE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [unit[1:] for unit in PRE_TOKEN.findall(" " + text)]
    return text.split(" ")


class PieceCounts:
    """How many pieces each pre-token has. The table starts anew when it is full."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}

    def of_texts(self, texts: list[str]) -> Iterator[int]:
        for start in range(0, len(texts), 256):
            units = [pre_tokens(text) for text in texts[start:start + 256]]
            if len(self.known) > TABLE_ENTRIES:
                self.known.clear()
            new = list(set().union(*units) - self.known.keys())
            self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1))))
            self.known[""] = 1  # a lone space at the end of a text
            for found in units:
                yield sum(map(self.known.__getitem__, found))


def token_counter(spark: SparkSession, model_path: str) -> Callable[[str], Column]:
    """A function from a text column's name to its number of tokens as a long.

    Counts are those of the SentencePiece BPE model at ``model_path`` (a local file of the
    driver, sent to the tasks) without begin or end tokens. The model must keep spaces as
    they are and have no piece that goes on after a word's end; any other is refused. A
    null or empty text has no tokens.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i).strip(SPACE_PIECE) if encoder.id_to_piece(i).startswith(SPACE_PIECE)
              else encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    if any(SPACE_PIECE in piece for piece in pieces) or len(encoder.encode("a   b ")) == len(encoder.encode("a b")):
        raise ValueError("this model joins words or drops spaces, so pre-tokens can't be counted apart")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(shared.value)
        for texts in batches:
            yield pd.Series(list(counts.of_texts(texts.tolist())), dtype="int64")

    return lambda column: count(text_of(column))
