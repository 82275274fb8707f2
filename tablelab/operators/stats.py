"""Column statistics, correlations and chi-square tests over DataFrame columns.

Vectors are ``array<double>`` columns. Moments are Spark aggregates (one
pass, partial aggregation); only the final per-test rows, whose number is
fixed by the number of dimensions, are small enough to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.distributions import chi2_sf_udf
from tablelab.session import ensure_checkpoint_dir


def column_stats(df: DataFrame, vector_col: str) -> DataFrame:
    """Per position ``dim``: n, mean, sample variance, non-zeros, min, max over non-null vectors."""
    long = df.where(F.col(vector_col).isNotNull()).select(F.posexplode(vector_col).alias("dim", "x"))
    return (long.groupBy(F.col("dim").cast("int").alias("dim"))
            .agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                 F.var_samp("x").alias("variance"),
                 F.count_if(F.col("x") != 0).alias("num_nonzeros"),
                 F.min("x").alias("min"), F.max("x").alias("max")))


def varies(x: Column) -> Column:
    """Whether a column has different values. The deviation can't tell: that of a constant may be slightly above 0 when its parts are merged."""
    return F.min(x) < F.max(x)


def pearson(x: Column, y: Column) -> Column:
    """Population-moment correlation; null for a constant column or fewer than two rows."""
    return F.when(varies(x) & varies(y), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def corr_pair(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """One row: ``n`` rows used and their Pearson correlation."""
    return df.agg(F.count(F.lit(1)).alias("n"), pearson(x, y).alias("corr"))


def corr_matrix(df: DataFrame, vector_col: str, dims: int) -> DataFrame:
    """Pearson correlation of every ordered pair of positions as ``i, j, corr`` (dims² rows).

    All pair moments come from one aggregate; the diagonal is exactly 1 for
    a non-constant position and null for a constant one.
    """
    v = F.col(vector_col)
    rows = df.where(v.isNotNull())
    exprs = []
    for i in range(dims):
        for j in range(dims):
            if i == j:
                c = F.when(varies(v[i]) & (F.stddev_pop(v[i]) > 0), F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                c = pearson(v[a], v[b])
            exprs.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), c.alias("corr")))
    return rows.agg(F.array(*exprs).alias("m")).select(F.explode("m").alias("r")).select("r.*")


def spearman_matrix(df: DataFrame, vector_col: str, dims: int) -> DataFrame:
    """Spearman rank correlation of every ordered pair of positions as ``i, j, corr``.

    It is the Pearson correlation of the values' ranks, in which tied values share their mean
    position. Each position's ranks are joined to the rows; a short list of them, as for values
    with many ties, is broadcast by Spark.
    """
    rows = df.where(F.col(vector_col).isNotNull()).select(*[F.col(vector_col)[d].alias(f"x{d}") for d in range(dims)])
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(f"x{d}").alias("x")) for d in range(dims)])).alias("v"))
    ranks = mean_ranks(long.select("v.dim", "v.x"), "dim", "x")
    for d in range(dims):
        rows = rows.join(ranks.where(F.col("dim") == d).select(F.col("x").alias(f"x{d}"), F.col("rank").alias(f"r{d}")), f"x{d}")
    return corr_matrix(rows.select(F.array(*[f"r{d}" for d in range(dims)]).alias("ranks")), "ranks", dims)


def mean_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, value, rank`` of every distinct value: the mean of its rows' positions (from 1) in its group.

    Equal values are counted first. The counts are added up within ranges of values, to which the
    totals of the ranges before them are added, so that no task sees a whole group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(group, value)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    before = [Window.unboundedPreceding, -1]
    totals = (counts.groupBy(group, "_range").agg(F.sum("_n").alias("_total"))
              .withColumn("_offset", F.sum("_total").over(Window.partitionBy(group).orderBy("_range").rowsBetween(*before))))
    inside = F.sum("_n").over(Window.partitionBy(group, "_range").orderBy(value).rowsBetween(*before))
    return (counts.withColumn("_inside", inside).join(totals, [group, "_range"])
            .select(group, value, (F.coalesce("_offset", F.lit(0)) + F.coalesce("_inside", F.lit(0)) + (F.col("_n") + 1) / 2).alias("rank")))


def chisq_goodness_of_fit(df: DataFrame, category: Column, categories: list,
                          weight: Column | None = None) -> DataFrame:
    """Test that ``categories`` are equally frequent: statistic, dof = k − 1, p_value.

    Categories without rows count 0; rows outside the list are ignored.
    ``weight`` allows fractional frequencies.
    """
    w = weight if weight is not None else F.lit(1.0)
    k = len(categories)
    observed = [F.sum(F.when(category == F.lit(c), w).otherwise(F.lit(0.0))) for c in categories]
    totals = df.agg(*[o.alias(f"o{i}") for i, o in enumerate(observed)])
    total = sum((F.col(f"o{i}") for i in range(k)), F.lit(0.0))
    expected = total / F.lit(float(k))
    stat = sum((F.pow(F.col(f"o{i}") - expected, 2) for i in range(k)), F.lit(0.0))
    stat = F.try_divide(stat, expected)
    result = totals.select(stat.alias("statistic"), F.lit(k - 1).alias("dof"))
    return result.select("statistic", "dof", chi2_sf_udf("statistic", "dof").alias("p_value"))


def chisq_independence(cells: DataFrame, group: list[str], row_key: str, col_key: str,
                       count_col: str = "n") -> DataFrame:
    """Pearson independence test per ``group`` from long-form cell counts.

    statistic = N·(Σ O²/(R·C) − 1) over the non-empty cells, which equals
    the sum over all cells, empty ones included; dof = (rows − 1)(cols − 1).
    One label or one category gives statistic 0, dof 0 and p_value 1.
    """
    if not group:
        tagged = cells.withColumn("_all", F.lit(0))
        return chisq_independence(tagged, ["_all"], row_key, col_key, count_col).drop("_all")
    o = F.col(count_col).cast("double")
    row_tot = cells.groupBy(*group, row_key).agg(F.sum(o).alias("_r"))
    col_tot = cells.groupBy(*group, col_key).agg(F.sum(o).alias("_c"))
    joined = cells.join(row_tot, [*group, row_key]).join(col_tot, [*group, col_key])
    part = joined.groupBy(*group).agg(
        F.sum(o * o / (F.col("_r") * F.col("_c"))).alias("_q"), F.sum(o).alias("_n"))
    n_rows = row_tot.groupBy(*group).agg(F.count(F.lit(1)).alias("_nr"))
    n_cols = col_tot.groupBy(*group).agg(F.count(F.lit(1)).alias("_nc"))
    res = part.join(n_rows, group).join(n_cols, group)
    dof = ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("int")
    stat = F.when(dof == 0, F.lit(0.0)).otherwise(F.col("_n") * (F.col("_q") - F.lit(1.0)))
    out = res.select(*group, stat.alias("statistic"), dof.alias("dof"))
    return out.select(*group, "statistic", "dof", chi2_sf_udf("statistic", "dof").alias("p_value"))


def chisq_against_shares(observed: DataFrame, shares: DataFrame, group: str, category: str) -> DataFrame:
    """Test for each group whether its categories are distributed as ``shares`` says.

    ``observed`` has group, category and ``n`` (rows of that category), ``shares`` each category once
    with its expected ``share``; the shares add up to 1. Returns group, n, statistic, dof and p_value.
    Categories that a group lacks count 0. A group with a category that ``shares`` lacks can't come
    from there: its statistic is infinite and its p_value 0. With one category, dof is 0 and p_value 1.
    Groups meet only the categories they have; the rest is what is missing from 1 in their shares.
    """
    total = observed.groupBy(group).agg(F.sum("n").alias("_total"))
    expected = F.col("_total") * F.col("share")
    parts = (observed.join(total, group).join(shares.select(category, "share"), category, "left").groupBy(group)
             .agg(F.max("_total").alias("n"), F.count_if(F.col("share").isNull() & (F.col("n") > 0)).alias("_new"),
                  F.sum(F.pow(F.col("n") - expected, 2) / expected).alias("_own"), F.sum("share").alias("_share"))
             .crossJoin(F.broadcast(shares.agg((F.count(F.lit(1)) - 1).cast("int").alias("dof")))))
    missing = F.greatest(1 - F.col("_share"), F.lit(0.0)) * F.col("n")
    statistic = F.when(F.col("_new") > 0, F.lit(float("inf"))).when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_own") + missing)
    return (parts.select(group, "n", statistic.alias("statistic"), "dof")
            .withColumn("p_value", F.when(F.col("statistic") == float("inf"), F.lit(0.0)).otherwise(chi2_sf_udf("statistic", "dof"))))
