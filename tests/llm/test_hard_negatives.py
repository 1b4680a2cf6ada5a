"""Hard negatives against a search over all pairs, on vectors made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from curaflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, vector string, rank int"


def mined(rows, positives, negatives, least, most):
    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    sound = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    out = []
    for anchor, vector, label in {r[0]: r for r in sound if r[0] % 10 == 0}.values():
        others = sorted((-score(vector, v), i, kind) for i, v, kind in sound if i != anchor)
        for s, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and least * -s <= 100 * -o[0] <= most * -s][:negatives]
            out += [(anchor, positive, k + 1, i, -s, -n) for k, (n, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    # Multiples of 1/8 are exact in any float, and make many ties.
    out = [(k, [round(8 * (c + rng.gauss(0, 0.7))) / 8 for c in rng.choice(centres)], rng.choice([0, 0, 1, 2])) for k in range(700)]
    out += [(k, out[3][1], k % 2) for k in range(700, 800)]
    out += [(800, [0.0] * 6, 1), (810, None, 1), (820, [1.0, None], 1), (830, [float("nan")] * 6, 1), (840, [float("inf")] * 6, 2),
            (850, out[0][1], None), (860, [1.0, 0.5], 1), (870, [], 2), (880, [-900.0] * 6, 2), (890, [1.0] * 6, 7)]
    return out + out[11:15]


@pytest.mark.parametrize("options", [{}, {"members": 5, "block_rows": 30, "least_blocks": 3}])
def test_negatives_equal_a_full_search(spark, rows, options):
    vectors = spark.createDataFrame([(*r, "c", "v", 0) for r in rows], SCHEMA).repartition(6)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=7, **options)
    expected = mined(rows, 4, 7, 30, 90)
    assert len(expected) > 1000
    assert sorted(map(tuple, found.collect())) == expected


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 10 == 0).isEmpty()
    alone = spark.createDataFrame([(0, [1.0], 1, "", "", 0), (1, [1.0], 2, "", "", 0)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).isEmpty()
