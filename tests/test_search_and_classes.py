"""Searches by several words and classes of points, on small tables and against held-out labels."""

import math
from collections import Counter

import oracle
from tablelab.plans.classification import class_probabilities, classify_points

POINTS = "point_id long, label double, features array<double>"


def test_classes_beat_the_shares_of_the_labels(spark):
    base = oracle.data_dir("sf0.01")
    rows = classify_points(spark, base).collect()
    points = {r.point_id: r for r in spark.read.parquet(f"{base}/feature_points.parquet").collect()
              if r.features and len(r.features) == 6 and all(map(math.isfinite, r.features))}
    assert sorted(r.point_id for r in rows) == sorted(k for k, r in points.items() if r.label is None or k % 10 >= 8)
    shares = Counter(r.label for k, r in points.items() if r.label is not None and k % 10 < 8)
    total = sum(shares.values())
    assert all(r.predicted in shares and (r.p_label is None) == (r.label is None) for r in rows)
    known = [r for r in rows if r.label in shares]
    loss = sum(-math.log(r.p_label) for r in known) / len(known)
    assert loss < sum(-math.log(shares[r.label] / total) for r in known) / len(known)


def test_classes_of_odd_training_tables(spark):
    points = spark.createDataFrame([(1, 5.0, [0.0, 1.0]), (2, None, [3.0, 1.0]), (3, 7.0, [1.0, 1.0])], POINTS)

    def classes(rows):
        found = class_probabilities(spark.createDataFrame(rows, POINTS), points).orderBy("point_id").collect()
        return [(r.predicted, r.p_label) for r in found]

    assert classes([]) == [(None, 0.0), (None, None), (None, 0.0)]
    assert classes([(9, 5.0, [1.0, 2.0]), (8, 5.0, [2.0, 2.0])]) == [(5.0, 1.0), (5.0, None), (5.0, 0.0)]
