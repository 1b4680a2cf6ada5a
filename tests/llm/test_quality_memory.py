"""Measuring texts takes little memory, however many come at once."""

import tracemalloc

import pyarrow as pa

from curaflow.llm.quality import measure


def test_measures_of_many_texts_take_bounded_memory():
    texts = pa.array(["some words of a text " * 100] * 6000)
    tracemalloc.start()
    try:
        measures = measure(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(measures) == 6000 and (measures == measures[0]).all()
    assert peak < 80 << 20
