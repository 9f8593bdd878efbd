import random

import numpy as np
import pytest

from listingflow.llm import hard_negatives as module
from listingflow.llm.hard_negatives import PackedVectors, hard_negatives


@pytest.mark.parametrize("peak", [0, 3, 150, 10_000, 2**25])
def test_packed_products_are_exact(peak):
    draw = np.random.default_rng(peak)
    for n in (1, 2, 7, 130):
        anchors, rows = draw.integers(-peak, peak + 1, (5, 9)), draw.integers(-peak, peak // 2 + 1, (n, 9))
        packed = PackedVectors(rows, anchors.min(), anchors.max())
        assert packed.fields > 1
        assert (packed.scores(anchors) == anchors @ rows.T).all()


def brute_force(points, anchors, positives, negatives, percent):
    rows = {}
    for i, label, vector in points:
        if i is not None and label is not None and vector is not None and None not in vector:
            rows[i] = min(rows.get(i, (label, vector + [0] * (3 - len(vector)))), (label, vector + [0] * (3 - len(vector))))
    found = set()
    for a in anchors & set(rows):
        score = {i: int(np.dot(rows[a][1], v)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:positives]:
            near = [i for i in order if rows[i][0] != rows[a][0] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)}
    return found


def test_negatives_equal_brute_force_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 60)
    monkeypatch.setattr(module, "BLOCK", 7)
    draw = random.Random(2)
    points = [(i, draw.choice([0, 1, 1, 1, None]), [draw.randint(-4, 9) for _ in range(3)]) for i in range(220)]
    points += [(i, 1, [5, 5, 5]) for i in range(300, 420)]  # many equal rows
    points += [*points[:20], (5, 2, [1, 1, 1]), (None, 1, [1, 1, 1]), (500, 1, None), (501, 0, [1, None, 3]), (502, 0, [7]), (503, 1, [])]
    table = spark.createDataFrame([(*p, "x") for p in points], "vec_id long, label int, vector array<long>, score string")
    found = hard_negatives(table, table.filter("vec_id % 10 = 0 or vec_id > 500"), 4, 3, 70).collect()
    want = brute_force(points, {p[0] for p in points if p[0] is not None and (p[0] % 10 == 0 or p[0] > 500)}, 4, 3, 70)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_tables_without_rows_or_anchors_have_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    one = spark.createDataFrame([(1, 1, [2])], none.schema)
    assert hard_negatives(none, none).count() == hard_negatives(one, none).count() == hard_negatives(one, one).count() == 0
