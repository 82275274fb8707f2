"""Jobs whose result is not fixed by SQL: samples, ids, file layouts, exports, sinks and models.

Each is checked against an exact round trip, a brute-force count or held-out
error, on the small tables.
"""

import glob
import math
import os
import time

import pytest
from pyspark.sql import functions as F

import oracle
from tablelab.plans import  rating_reports
from tablelab.sources import tables

SF = "sf0.001"


@pytest.fixture(scope="module")
def base():
    return oracle.data_dir("odd")


@pytest.fixture(scope="module")
def ratings(spark, base):
    return tables.ratings(spark, base)


def rows(df):
    return sorted(map(lambda r: tuple((x is None, x) for x in r), df.collect()))


def test_bernoulli_sample_is_reproducible_subset(spark, base, ratings):
    a = rating_reports.sample_ratings_fraction(spark, base)
    b = rating_reports.sample_ratings_fraction(spark, base)
    assert rows(a) == rows(b)
    n, total = a.count(), ratings.count()
    assert abs(n - 0.01 * total) < 5 * math.sqrt(0.01 * total) + 5
    assert a.exceptAll(ratings).count() == 0


def test_stratified_sample_keeps_rare_low_ratings_more_often(spark, base, ratings):
    s = rating_reports.stratified_rating_sample(spark, base)
    assert s.exceptAll(ratings).count() == 0
    low_all = ratings.where(F.col("rating") < 2).count()
    high_all = ratings.where(F.col("rating") >= 4).count()
    low = s.where(F.col("rating") < 2).count() / max(low_all, 1)
    high = s.where(F.col("rating") >= 4).count() / max(high_all, 1)
    assert low > high
    assert s.where(F.col("rating").isNull()).count() == 0


def test_exact_user_sample(spark, base, ratings):
    s = rating_reports.sample_exact_users(spark, base)
    users = [r["user_id"] for r in s.collect()]
    assert len(users) == len(set(users)) == min(100, ratings.select("user_id").distinct().count())
    counts = {r["user_id"]: r["n_ratings"] for r in s.collect()}
    brute = {r["user_id"]: r["count"] for r in ratings.groupBy("user_id").count().collect()}
    assert all(brute[u] == c for u, c in counts.items())


def test_random_split_is_complete_and_weighted(spark, base, ratings):
    s = rating_reports.random_split_ratings(spark, base)
    total = ratings.count()
    assert s.count() == total
    first = s.where(F.col("part") == 0).count()
    assert abs(first / total - 0.8) < 0.02
    assert s.drop("part").exceptAll(ratings).count() == 0


def test_unique_ids(spark, base, ratings):
    s = rating_reports.ratings_unique_ids(spark, base)
    assert s.select("row_id").distinct().count() == s.count() == ratings.count()
    assert s.where(F.col("row_id") < 0).count() == 0


def test_zip_rows_by_position_matches_brute_force(spark, base, ratings):
    z = rating_reports.zip_rows_by_position(spark, base).orderBy("idx").collect()
    local = [tuple(r) for r in ratings.collect()]
    nf = lambda v: (v is None, v)
    by_time = sorted(local, key=lambda r: (r[3], r[0], r[1], nf(r[2])))
    by_key = sorted(local, key=lambda r: (r[0], r[1], r[3], nf(r[2])))
    assert [r["idx"] for r in z] == list(range(len(local)))
    assert [(r["time_user_id"], r["time_movie_id"], r["time_ts"]) for r in z] == [(a[0], a[1], a[3]) for a in by_time]
    assert [(r["key_user_id"], r["key_movie_id"], r["key_ts"]) for r in z] == [(a[0], a[1], a[3]) for a in by_key]


def test_approximate_distinct_raters(spark, base, ratings):
    got = {r["movie_id"]: r["approx_users"] for r in rating_reports.approx_distinct_raters(spark, base).collect()}
    exact = {r["movie_id"]: r["n"] for r in
             ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    exact[None] = ratings.select("user_id").distinct().count()
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= max(2, 0.15 * exact[m]) for m in exact)


def test_approximate_totals_bound_the_truth(spark, base, ratings):
    est = {r["measure"]: r for r in rating_reports.approx_rating_totals(spark, base, p=0.2).collect()}
    rated = ratings.where(F.col("rating").isNotNull())
    truth = {"count": rated.count(), "sum": rated.agg(F.sum("rating")).first()[0]}
    truth["mean"] = truth["sum"] / truth["count"]
    for m, t in truth.items():
        width = est[m]["high"] - est[m]["low"]
        assert est[m]["low"] - width <= t <= est[m]["high"] + width


@pytest.fixture(scope="module")
def als_dir():
    return oracle.data_dir("sf0.01")


def _mean_baseline_mse(spark, base, split):
    s = rating_reports.labelled_splits(tables.ratings(spark, base))
    mean = s.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    return s.where(F.col("split") == split).agg(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).first()[0]


def _shuffles_on_disk(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {os.path.basename(path).split("_")[1] for folder in folders for path in glob.glob(f"{folder.getPath()}/*/shuffle_*.data")}
