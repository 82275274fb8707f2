"""Hard negatives against a search over all pairs in whole numbers, on invented vectors."""

import math
import random

import numpy as np

from tablelab.llm import hard_negatives as hn


def test_products_are_exact_at_any_size():
    draw = np.random.default_rng(1)
    for top, size in ((1, 1), (200, 64), (2**15, 333), (2**27, 100), (2**31 - 1, 1)):
        a, b = draw.integers(-top, top + 1, (9, size)), draw.integers(-top, top + 1, (7, size))
        assert hn.exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]


def mined_by_hand(rows, anchors):
    """Rows as the operator returns them, by comparing everything with everything."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for anchor in anchors:
        label, own = whole[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, (_, v) in whole.items() if i != anchor and len(v) == len(own))
        for positive, i in [(-s, i) for s, i in scores if whole[i][0] == label][:5]:
            near = [(-s, j) for s, j in scores if whole[j][0] != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            out += [(anchor, i, rank, j, positive, score) for rank, (score, j) in enumerate(near, 1)]
    return sorted(out)


def test_mined_rows_match_a_search_over_all_pairs(spark, monkeypatch):
    for name, size in (("ANCHOR_BLOCK", 20), ("VECTOR_BLOCK", 70), ("TILE", 7)):
        monkeypatch.setattr(hn, name, size)
    draw = random.Random(3)
    rows = [(n, draw.choice([0, 0, 0, 1, 2]), [draw.choice([-0.5, 0.25, 0.3, 1.0]) for _ in range(5)]) for n in range(300)]
    rows += [(300, 7, [1.0] * 5), (301, 1, [2.0, 1.0]), (302, 1, [2.0, 1.5]), (303, 0, [1.8, 1.0]), (304, 2, [0.0] * 5)]
    unused = [(400, None, [1.0] * 5), (401, 0, None), (402, 0, [1.0, None, 1.0, 1.0, 1.0]), (403, 0, [math.nan] * 5),
              (404, 0, [math.inf] * 5), (405, 0, []), (None, 0, [1.0] * 5), (406, 0, [1e30] * 5)]
    vectors = spark.createDataFrame([(*row, "x") for row in [*rows, *unused, rows[0]]], "vec_id long, label int, embedding array<double>, size string")
    found = hn.hard_negatives(vectors, vectors.where("vec_id % 3 = 0 or vec_id > 298"))
    expected = mined_by_hand(rows, [i for i, _, _ in rows if i % 3 == 0 or i > 298])
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(none, none).count() == 0
