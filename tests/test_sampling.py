"""Samples are fixed by their seed alone, have the right sizes, and draw fairly."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import oracle
from tablelab.operators import sampling
from tablelab.plans import rating_reports
from tablelab.sources import tables

JOBS = ["sample_ratings_fraction", "stratified_rating_sample", "random_split_ratings", "movie_rater_panel", "movie_mean_bootstrap"]


@pytest.mark.parametrize("job", JOBS)
def test_reading_in_more_pieces_gives_the_same_rows(spark, tmp_path, job):
    tables.ratings(spark, oracle.data_dir("odd")).coalesce(1).write.option("parquet.block.size", 65536).parquet(f"{tmp_path}/ratings.parquet")
    run = getattr(rating_reports, job)
    whole = sorted(map(repr, run(spark, str(tmp_path)).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.parquet(f"{tmp_path}/ratings.parquet").rdd.getNumPartitions() > 5
        assert sorted(map(repr, run(spark, str(tmp_path)).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(repr, run(spark, str(tmp_path), seed=1).collect())) != whole


def test_resampling_repeats_rows_at_the_given_rate(spark):
    rows = spark.range(4000)
    for rate in (0.5, 3.0):
        found = Counter(r.id for r in sampling.resample(rows, rate, 5, ["id"]).collect())
        counts = np.array([found[n] for n in range(4000)])
        assert abs(counts.mean() - rate) < 5 * math.sqrt(rate / 4000) and abs(counts.var() - rate) < 0.15 * rate


def test_drawing_an_exact_number_of_rows(spark):
    rows = spark.range(0, 50, 1, 4)
    found = [r.id for r in sampling.draw_rows(rows, 5000, 5).collect()]
    assert len(found) == 5000 and set(found) == set(range(50)) and max(Counter(found).values()) < 160
    assert sampling.draw_rows(rows.where("id < 0"), 10, 5).count() == 0


def test_panels_are_full_and_fair(spark, monkeypatch):
    monkeypatch.setattr(sampling, "HELD_ROWS", 40)
    rows = [(0, n % 30) for n in range(90)] + [(1, n) for n in range(3)] + [(2, 5), (None, 1), (3, None)]
    ratings = spark.createDataFrame(rows, "movie_id long, user_id long").repartition(5)
    drawn = Counter()
    for seed in range(40):
        panel = sampling.panel_per_group(ratings, "movie_id", "user_id", 6, seed).collect()
        assert Counter((r.movie_id, r["size"]) for r in panel) == {(0, 30): 6, (1, 3): 3, (2, 1): 1}
        assert len({(r.movie_id, r.user_id) for r in panel}) == len(panel)
        drawn.update(r.user_id for r in panel if r.movie_id == 0)
    # Each of 30 raters is drawn at a rate of 1 in 5.
    assert len(drawn) == 30 and max(drawn.values()) <= 20


def test_a_partial_panel_can_be_joined_with_further_rows():
    schema = pa.schema([pa.field(name, pa.int64(), name != "size") for name in ("movie_id", "user_id", "_draw", "size")])
    rows = pa.table([[1, 1, 1], [7, 8, 9], [3, 1, 2], [1, 1, 1]], schema=schema)
    more = pa.table([[1, 2], [5, 5], [0, 4], [1, 1]], schema=schema)
    panel = sampling.smallest_draws(pa.concat_tables([sampling.smallest_draws(rows, 2), more]), 2)
    assert panel.to_pylist() == [{"movie_id": 1, "user_id": 5, "_draw": 0, "size": 4}, {"movie_id": 1, "user_id": 8, "_draw": 1, "size": 0},
                                 {"movie_id": 2, "user_id": 5, "_draw": 4, "size": 1}]


def test_bootstrap_errors_lie_near_theory(spark):
    draw = np.random.default_rng(4)
    rows = [(m, float(x)) for m, n in ((1, 10), (2, 100), (3, 5000)) for x in draw.choice([1.0, 2.5, 4.0, 5.0], n)]
    rows += [(4, 3.5)] * 7 + [(5, 2.0), (6, None)]
    found = {r.m: r for r in sampling.bootstrap_means(spark.createDataFrame(rows, "m long, x double"), "m", "x").collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for movie, row in found.items():
        own = np.array([x for m, x in rows if m == movie])
        error = own.std() / math.sqrt(len(own))
        assert row.n == len(own) and math.isclose(row.mean, own.mean())
        if error:
            assert abs(row.std_error - error) < 0.4 * error
            assert 0.5 * error < row.mean - row.low < 6 * error and 0.5 * error < row.high - row.mean < 6 * error
        else:
            assert (row.std_error, row.low, row.high) == (0, row.mean, row.mean)


def test_totals_of_a_sample_lie_within_their_bounds(spark):
    rows = spark.range(20_000).withColumn("x", F.col("id") % 5 + 1.0)
    sample = sampling.bernoulli_sample(rows, 0.1, 3, ["id"])
    assert abs(sample.count() - 2000) < 220
