"""Operators on small hand-made tables, checked against brute force in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablelab.functions.distributions import chi2_sf
from tablelab.functions.parsing import strip_ascii
from tablelab.operators import aggregates as agg
from tablelab.operators import relational, sampling, windows
from tablelab.sources import catalogue as cat
from tablelab.sources import rating_files as rf


def test_chi2_upper_tail_known_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 4) == 1.0
    assert chi2_sf(10.0, 0) == 1.0
    for x, k in [(1.5, 2), (40.0, 6), (300.0, 270)]:
        even = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
        assert chi2_sf(x, k) == pytest.approx(even, rel=1e-9)


def test_rating_line_parsing_odd_lines(spark):
    # Made-up incoming lines, including the kinds of damage real deliveries carry.
    values = ["1::2::4.5::100", " 1::2::4::100\r", "﻿1::2::4::100", "user::movie::rating::ts",
              "1::2::NaN::100", "1:2:4:100", "1::2::4", "1::2::4.0::100::extra", "", "   ",
              "+7::-3::.5::-20", "1::2::4e1::100", "1::2::12x::100", "99999999999999999999::1::1::1"]
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")
    got = {r["line_no"]: r for r in rf.parse_rating_lines(lines).collect()}
    valid = {n for n, r in got.items() if r["reason"] is None}
    assert valid == {1, 2, 8, 11}
    assert (got[11]["user_id"], got[11]["movie_id"], got[11]["rating"], got[11]["ts"]) == (7, -3, 0.5, -20)
    assert rf.quarantined_lines(lines).count() + rf.valid_rating_rows(lines).count() == len(values)


def test_catalogue_last_listing_wins(spark):
    # Made-up catalogue lines: a revised title listed later, a header and an id alone.
    rows = [("a", 1, "1::Old Title (1990)::Drama"), ("b", 1, "1::New Title (1990)::Drama|Crime\t"),
            ("a", 2, "movieId::title::genres"), ("a", 3, "2::Solo (2000)::(unknown)"), ("a", 4, "3")]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in cat.catalogue(lines).collect()}
    assert got == {1: ("New Title (1990)", ["Drama", "Crime"]), 2: ("Solo (2000)", [])}


def test_subtract_rows_is_null_safe_and_keeps_repeats(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, 3.0), (2, 3.0), (4, 1.0)], "a int, b double")
    right = spark.createDataFrame([(1, None), (4, 2.0)], "a int, b double")
    got = sorted(tuple(r) for r in relational.subtract_rows(left, right).collect())
    assert got == [(2, 3.0), (2, 3.0), (4, 1.0)]


def test_cogroup_gathers_every_side(spark):
    a = spark.createDataFrame([(1, 5), (1, None), (1, 3), (2, 7)], "k int, v int")
    b = spark.createDataFrame([(3, "x")], "k int, w string")
    got = {r["k"]: (r["a"], r["b"]) for r in relational.cogroup({"a": (a, ["v"]), "b": (b, ["w"])}, "k").collect()}
    assert got == {1: ([None, 3, 5], []), 2: ([7], []), 3: ([], ["x"])}


def test_gap_free_index_and_zip(spark):
    vals = [5, 3, 3, 9, 1, 7, 7, 2]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(vals)], "v int, i int")
    got = [(r["idx"], r["v"], r["i"]) for r in
           windows.gap_free_index(df, [F.col("v"), F.col("i")], "idx", n_ranges=3).orderBy("idx").collect()]
    want = [(n, v, i) for n, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(vals)))]
    assert got == want
    other = spark.createDataFrame([(i,) for i in range(len(vals))], "j int")
    z = windows.zip_rows(df, other, [F.col("v"), F.col("i")], [F.col("j")]).orderBy("idx").collect()
    assert [(r["left"]["v"], r["right"]["j"]) for r in z] == [(v, n) for (n, v, _) in want]
    shorter = spark.createDataFrame([(1,)], "j int")
    with pytest.raises(Exception):
        windows.zip_rows(df, shorter, [F.col("v"), F.col("i")], [F.col("j")]).collect()


def test_scan_positions_are_gap_free(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") * 2)
    pos = sorted(r["pos"] for r in windows.scan_positions(df, "pos").collect())
    assert pos == list(range(1000))


def test_histogram_even_edges(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (9,), (None,)], "x bigint")
    got = {r["bin"]: r["n"] for r in agg.histogram_even(df, "x", 2).collect()}
    assert got == {0: 1, 1: 3}
    single = spark.createDataFrame([(3,), (3,)], "x bigint")
    assert [r["n"] for r in agg.histogram_even(single, "x", 4).collect()] == [2]


def test_exact_key_sample_size(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "k int, v int")
    chosen = sampling.sample_exact_keys(df, "k", 10, seed=3)
    keys = [r["k"] for r in chosen.collect()]
    assert len(keys) == len(set(keys)) == 10
    assert sorted(keys) == sorted(r["k"] for r in sampling.sample_exact_keys(df, "k", 10, seed=3).collect())
    assert sampling.sample_exact_keys(df, "k", 100, seed=3).count() == 37


def test_strip_ascii_keeps_a_space_before_a_final_unicode_line_break(spark):
    row = spark.createDataFrame([("\t a \u0085",)], "v string").select(strip_ascii(F.col("v")).alias("v")).first()
    assert row["v"] == "a \u0085"
