"""Aggregations that add semantics to Spark's built-ins.

Histograms keep empty bins, two-level totals take an explicit group column,
and sample-based estimates carry confidence bounds. Only one-row summaries
(a minimum and maximum, say) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: n, mean, population and sample variance and deviation, min, max of non-null values."""
    x = F.col(col)
    return df.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"),
        F.var_pop(x).alias("var_pop"), F.stddev_pop(x).alias("stddev_pop"),
        F.var_samp(x).alias("var_samp"), F.stddev_samp(x).alias("stddev_samp"),
        F.min(x).alias("min"), F.max(x).alias("max"))


def group_stats(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per key over non-null values: n, total, mean, var_pop, min, max (partial aggregates only)."""
    x = F.col(col)
    return df.where(x.isNotNull()).groupBy(key).agg(
        F.count(x).alias("n"), F.sum(x).alias("total"), F.avg(x).alias("mean"),
        F.var_pop(x).alias("var_pop"), F.min(x).alias("min"), F.max(x).alias("max"))


def two_level_total(df: DataFrame, group: str, col: str, floor: float = 0.0) -> DataFrame:
    """Per group the largest value, floored at ``floor`` (``floor`` when the group has none), summed."""
    per_group = df.groupBy(group).agg(
        F.greatest(F.coalesce(F.max(col), F.lit(floor)), F.lit(floor)).alias("m"))
    return per_group.agg(F.count(F.lit(1)).alias("n_groups"), F.sum("m").alias("total"))


def _bins(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("bin"))


def histogram_even(df: DataFrame, col: str, n_bins: int) -> DataFrame:
    """Counts in ``n_bins`` equal-width bins from min to max: ``bin, lower, upper, n``.

    Bins are [lower, upper) except the last, which also holds the maximum.
    Nulls and NaN are skipped; constant data gives one bin [lo, lo]. Integral
    columns are binned with exact integer arithmetic. Empty bins appear with 0.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    spark = df.sparkSession
    x = F.col(col)
    values = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan(F.col("x").cast("double")))
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return _bins(spark, n_bins).select(
            "bin", F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    if lo == hi:
        return values.agg(F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"),
                          F.lit(float(hi)).alias("upper"), F.count(F.lit(1)).alias("n"))
    integral = isinstance(df.schema[col].dataType, INTEGRAL_TYPES)
    if integral:
        span = int(hi) - int(lo)
        raw = F.expr(f"(CAST(x AS DECIMAL(38,0)) - {int(lo)}) * {n_bins} div {span}")
    else:
        width = (float(hi) - float(lo)) / n_bins
        raw = F.floor((F.col("x").cast("double") - F.lit(float(lo))) / F.lit(width))
    binned = values.select(F.least(raw.cast("int"), F.lit(n_bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    width = (float(hi) - float(lo)) / n_bins
    edges = _bins(spark, n_bins).select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def histogram_edges(df: DataFrame, col: str, edges: list) -> DataFrame:
    """Counts between sorted, unique edges: ``bin, lower, upper, n``; the last bin is closed.

    Values outside [edges[0], edges[-1]] and nulls are skipped. Works for
    numbers and strings alike; the edge list is part of the plan, not data.
    """
    if len(edges) < 2 or sorted(set(edges)) != list(edges):
        raise ValueError("edges must be sorted, unique and at least two")
    spark = df.sparkSession
    x = F.col(col)
    edge_arr = F.array(*[F.lit(e) for e in edges])
    inside = df.where(x.isNotNull() & (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1])))
    bin_of = F.least(F.size(F.filter(edge_arr, lambda e: e <= x)) - 1, F.lit(len(edges) - 2))
    counts = inside.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spec = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
        T.StructType([T.StructField("bin", T.IntegerType()),
                      T.StructField("lower", df.schema[col].dataType),
                      T.StructField("upper", df.schema[col].dataType)]))
    return (spec.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def sample_totals(sample: DataFrame, col: str, p: float, confidence: float = 0.95) -> DataFrame:
    """Estimates of count, sum and mean of ``col`` from a Bernoulli sample taken at rate ``p``.

    count ≈ n/p ± z·√(n(1−p))/p, sum ≈ Σx/p ± z·√((1−p)Σx²)/p and
    mean ≈ x̄ ± z·s·√((1−p)/n), with z the two-sided normal quantile.
    """
    z = _normal_quantile(0.5 + confidence / 2)
    x = F.col(col)
    s = sample.where(x.isNotNull()).agg(
        F.count(x).cast("double").alias("n"), F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"), F.stddev_samp(x).alias("sd"))
    q = F.lit(1.0 - p)
    count_est = F.col("n") / F.lit(p)
    count_se = F.sqrt(F.col("n") * q) / F.lit(p)
    sum_est = F.col("sx") / F.lit(p)
    sum_se = F.sqrt(q * F.col("sxx")) / F.lit(p)
    mean_est = F.try_divide(F.col("sx"), F.col("n"))
    mean_se = F.col("sd") * F.sqrt(F.try_divide(q, F.col("n")))

    def row(name: str, est: Column, se: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), est.alias("estimate"),
                        (est - F.lit(z) * se).alias("low"), (est + F.lit(z) * se).alias("high"))

    rows = s.select(F.explode(F.array(row("count", count_est, count_se),
                                      row("sum", sum_est, sum_se),
                                      row("mean", mean_est, mean_se))).alias("r"))
    return rows.select("r.*")


def _normal_quantile(prob: float) -> float:
    """Inverse of the standard normal CDF by bisection on ``math.erf``."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < prob:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
