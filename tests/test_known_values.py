"""Operators on small inputs whose results are known."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.functions.distributions import chi2_sf
from tablelab.operators import aggregates, relational, stats
from tablelab.plans import text_jobs

# Ratings of ten films by five users; None where a user didn't rate.
MATRIX = [
    [2, 1, None, 4, None, None, None, 5, 2, 2],
    [None, 3, None, 5, 2, None, 3, 2, None, 4],
    [4, 5, 3, None, 2, None, 4, None, 3, None],
    [4, None, 3, 5, 4, None, None, None, 2, 4],
    [3, None, 4, 2, 5, 3, None, None, None, 5],
]
USER_COSINE = {
    (0, 1): 0.8226366627527562, (0, 2): 0.8956685895029601, (0, 3): 0.9678678369916546, (0, 4): 0.7947194142390264,
    (1, 2): 0.9852446755537787, (1, 3): 0.9675031670065175, (1, 4): 0.8114408259335794, (2, 3): 0.9431191251430152,
    (2, 4): 0.8928837434461133, (3, 4): 0.9194142866202886,
}


@pytest.fixture(scope="module")
def profile(spark):
    rows = [(user, film, float(x)) for user, own in enumerate(MATRIX) for film, x in enumerate(own) if x]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double").cache()


@pytest.fixture(scope="module")
def second(spark):
    return spark.createDataFrame([(1,)], "user_id long")


def test_inverted_index_and_its_lines(spark):
    texts = {"id1": "hello world\nhello hadoop\nhadoop love\nlove cat\ncat love rabbit",
             "id2": "hello spark\nthe spark app for you\nI love you\nyou are a cat",
             "id3": "hello cat\nhello rabbit\ncat is doing spark\ncat is the world\nspark is good",
             "id4": "spark is better than hadoop\nI love hadoop\nyou love spark\ncat and rabbit love app",
             "id5": "hadoop is good in world\nspark is very famous in world\nI am rabbit\nyou are cat"}
    docs = spark.createDataFrame([(f"some/{name}", text) for name, text in texts.items()], "path string, content string")
    lines = {r.word: r.line for r in text_jobs.index_lines(text_jobs.postings(text_jobs.document_term_frequency(docs))).collect()}
    assert len(lines) == 24
    assert lines["cat"] == "cat\tid2:1\tid4:1\tid5:1\tid1:2\tid3:3"
    assert lines["love"] == "love\tid2:1\tid1:3\tid4:3"
    assert lines["spark"] == "spark\tid5:1\tid2:2\tid3:2\tid4:2"


def test_sets_and_groups_of_pairs(spark):
    def pairs(*rows):
        return spark.createDataFrame(rows, "k string, v long")

    left = pairs(("a", 1), ("b", 4), ("b", 5), ("a", 3))
    assert sorted(map(tuple, relational.subtract_rows(left, pairs(("a", 3), ("c", None))).collect())) == [("a", 1), ("b", 4), ("b", 5)]
    groups = relational.cogroup({"x": (pairs(("a", 1), ("b", 4)), ["v"]), "y": (pairs(("a", 2)), ["v"])}, "k")
    assert sorted(map(tuple, groups.collect())) == [("a", [1], [2]), ("b", [4], [])]


def test_histograms(spark):
    numbers = spark.range(51)
    even = aggregates.histogram_even(numbers, "id", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in even] == [(0, 25, 25), (25, 50, 26)]
    assert [r.n for r in aggregates.histogram_edges(numbers, "id", [0, 5, 25, 50]).orderBy("bin").collect()] == [5, 20, 26]
    letters = spark.createDataFrame([(x,) for x in ("ab", "ac", "b", "bd", "ef")], "s string")
    assert [r.n for r in aggregates.histogram_edges(letters, "s", ["a", "b", "c"]).orderBy("bin").collect()] == [2, 2]


def test_column_statistics_and_correlations(spark):
    points = spark.createDataFrame([([1.0, 10.0, 100.0],), ([2.0, 20.0, 200.0],), ([3.0, 30.0, 300.0],)], "f array<double>")
    found = [(r["mean"], r.variance, r.num_nonzeros) for r in stats.column_stats(points, "f").orderBy("dim").collect()]
    assert found == [(2, 1, 3), (20, 100, 3), (200, 10000, 3)]
    pairs = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 3.0, 5.0], [11.0, 22.0, 33.0, 33.0, 555.0], strict=True)), "x double, y double")
    assert stats.corr_pair(pairs, F.col("x"), F.col("y")).first()["corr"] == pytest.approx(0.8500286768773004)


def test_chi_square_tests(spark):
    weights = spark.createDataFrame(list(enumerate([0.1, 0.15, 0.2, 0.3, 0.25])), "c int, w double")
    fit = stats.chisq_goodness_of_fit(weights, F.col("c"), list(range(5)), F.col("w")).first()
    assert tuple(fit) == pytest.approx((0.125, 4, 0.998126379239318))
    cells = spark.createDataFrame([(r, c, float(1 + 2 * r + c)) for r in range(3) for c in range(2)], "r int, c int, n double")
    assert tuple(stats.chisq_independence(cells, [], "r", "c").first()) == pytest.approx((0.14141414141414144, 2, 0.931734784568187))


def test_upper_tail_at_any_number_of_degrees():
    for dof in (2, 10, 400, 19_998, 20_002, 60_000):
        for deviations in (-6, -1, 0, 0.3, 2, 9):
            x = (dof + deviations * math.sqrt(2 * dof)) / 2
            if x > 0:
                # For even degrees the tail is a sum of Poisson probabilities.
                terms = np.cumsum(np.concatenate([[0.0], np.log(x / np.arange(1, dof // 2))])) - x
                assert chi2_sf(2 * x, dof) == pytest.approx(math.fsum(np.exp(terms)), rel=1e-8, abs=1e-13)
    # Near its mean the distribution is all but normal.
    assert chi2_sf(1e13 + 2 * math.sqrt(2e13), 1e13) == pytest.approx(0.5 * math.erfc(math.sqrt(2)), rel=1e-5)
    assert chi2_sf(math.inf, 5) == 0


def test_distribution_against_expected_shares(spark):
    shares = spark.createDataFrame([(1.0, 0.5), (2.0, 0.3), (3.0, 0.2)], "v double, share double")
    rows = [("a", 1.0, 10), ("a", 2.0, 2), ("b", 3.0, 4), ("c", 1.0, 5), ("c", 9.0, 1)]
    found = {r.g: tuple(r)[1:] for r in stats.chisq_against_shares(spark.createDataFrame(rows, "g string, v double, n long"), shares, "g", "v").collect()}
    for group, counts in {"a": [10, 2, 0], "b": [0, 0, 4]}.items():
        n = sum(counts)
        expected = sum((o - n * p) ** 2 / (n * p) for o, p in zip(counts, (0.5, 0.3, 0.2), strict=True))
        assert found[group] == pytest.approx((n, expected, 2, math.exp(-expected / 2)))
    assert found["c"] == (6, math.inf, 2, 0.0)
    one = stats.chisq_against_shares(spark.createDataFrame([("a", 1.0, 3)], "g string, v double, n long"), shares.where("v = 1").withColumn("share", F.lit(1.0)), "g", "v")
    assert tuple(one.first()) == ("a", 3, 0.0, 0, 1.0)


def test_spearman_with_heavy_ties(spark):
    draw = np.random.default_rng(2)
    values = np.stack([draw.choice([0.0, 0.0, 0.0, 1.0, 7.0], 900), draw.normal(size=900), draw.integers(0, 3, 900), np.full(900, 2.0)], axis=1)
    values[:, 1] += values[:, 0]
    values[:300, 1] = -0.0
    found = stats.spearman_matrix(spark.createDataFrame([(row.tolist(),) for row in values], "f array<double>").repartition(5), "f", 4)
    expected = pd.DataFrame(values).rank().corr().to_numpy()
    for row in found.collect():
        assert row["corr"] is None if 3 in (row.i, row.j) else row["corr"] == pytest.approx(expected[row.i, row.j])


def test_constants_have_no_correlation_however_they_are_dealt(spark):
    for rows in (3, 103, 213):
        df = spark.range(0, 5 * rows, 1, 5).selectExpr("array(450.5D, cast(id as double)) as f")
        assert {(r.i, r.j): r["corr"] for r in stats.corr_matrix(df, "f", 2).collect()} == {(0, 0): None, (0, 1): None, (1, 0): None, (1, 1): 1.0}
        assert stats.corr_pair(df, F.col("f")[0], F.col("f")[1]).first()["corr"] is None
