"""Sampling: single rows, strata, exact sizes, panels per group and resampling with replacement.

Every draw is a hash of the seed and of what is drawn: a key, or a row's place in its file.
So the seed alone fixes a sample, however the rows are split, ordered or read. Repeated rows have places of
their own and are drawn independently. ``sources.tables.placed_ratings`` gives rows their place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.draws import uniform_draw, whole_draw
from tablelab.operators.windows import scan_positions

# Partial samples of a task are passed on when they reach this many rows.
HELD_ROWS = 1 << 20


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, place: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``; ``place`` names the columns that tell rows apart."""
    if fraction < 0:
        raise ValueError("fraction must be non-negative")
    return df.where(uniform_draw(seed, *map(F.col, place)) < fraction)


def stratified_sample(df: DataFrame, stratum: Column, rates: dict, seed: int, place: list[str]) -> DataFrame:
    """Keep each row with the rate of its stratum; rows of unlisted or null strata are dropped."""
    if any(r < 0 or r > 1 for r in rates.values()):
        raise ValueError("rates must lie in [0, 1]")
    rate = F.coalesce(*[F.when(stratum == F.lit(name), F.lit(float(r))) for name, r in rates.items()])
    return df.where(uniform_draw(seed, *map(F.col, place)) < rate)


def sample_exact_keys(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """min(k, U) distinct values of ``key``, every subset of that size equally likely.

    Each distinct key gets a hash draw; the k smallest draws win. Spark runs
    this as a per-partition top-k followed by one small merge.
    """
    keys = df.select(key).distinct()
    drawn = keys.withColumn("_u", uniform_draw(seed, F.col(key)))
    return drawn.orderBy("_u", key).limit(k).drop("_u")


def weighted_split(df: DataFrame, weights: list[float], seed: int, place: list[str], part_col: str = "part") -> DataFrame:
    """Label each row with a part index drawn with the normalised weights; parts are disjoint and complete."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u, label, bound = uniform_draw(seed, *map(F.col, place)), F.lit(len(weights) - 1), total
    for i in reversed(range(len(weights) - 1)):
        bound -= weights[i + 1]
        label = F.when(u < F.lit(bound / total), F.lit(i)).otherwise(label)
    return df.withColumn(part_col, label.cast("int"))


def resample(df: DataFrame, rate: float, seed: int, place: list[str]) -> DataFrame:
    """Sample with replacement: each row comes back as often as a Poisson(``rate``) draw says."""
    u, cdf, p, times = uniform_draw(seed, *map(F.col, place)), 0.0, math.exp(-rate), []
    # Draws have 32 bits, so no larger count can come up.
    while cdf < 1 - 2.0**-33 and len(times) < 10 * rate + 50:
        cdf += p
        times.append(F.when(u >= F.lit(cdf), F.lit(1)).otherwise(0))
        p = p * rate / len(times)
    return df.withColumn("_copies", sum(times, F.lit(0))).withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop("_copies")


def draw_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` draws from the rows, with replacement, all rows equally likely; none if there are no rows.

    ``df`` must read the same rows in the same order each time, as a scan of files does.
    """
    rows = scan_positions(df, "_pos")
    size = df.count()
    drawn = (df.sparkSession.range(n if size else 0).select(F.pmod(whole_draw(seed, F.col("id")), F.lit(max(size, 1))).alias("_pos"))
             .groupBy("_pos").agg(F.count(F.lit(1)).cast("int").alias("_copies")))
    return (rows.join(drawn, "_pos").withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .drop("_pos", "_copies"))


def smallest_draws(rows: pa.Table, k: int) -> pa.Table:
    """One state from several: of each group the ``k`` members of the smallest draw, and on the first its size so far.

    Columns are group, member, draw and size, the first three being whole numbers.
    """
    groups, members, draws, sizes = (column.to_numpy() for column in rows.columns)
    order = np.lexsort((members, draws, groups))
    groups = groups[order]
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    total = np.zeros(len(groups), dtype=np.int64)
    total[starts] = np.add.reduceat(sizes[order], starts)
    kept = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < k
    return pa.table([groups[kept], members[order][kept], draws[order][kept], total[kept]], schema=rows.schema)


def panel_per_group(df: DataFrame, group: str, member: str, k: int, seed: int) -> DataFrame:
    """min(k, U) of the U distinct members of each group, drawn at random: group, member and ``size``, which is U.

    Both columns are whole numbers; rows with a null in one are ignored. Every subset of that size
    is equally likely, and groups are drawn independently. Each task first reduces its
    members to a partial state, at most ``k`` of them a group and their number, and only
    those states are shuffled by group, so that a large group costs no more than a small one.
    """
    members = (df.select(F.col(group).cast("long"), F.col(member).cast("long")).where(F.col(group).isNotNull() & F.col(member).isNotNull())
               .distinct().select(group, member, whole_draw(seed, F.col(group), F.col(member)).alias("_draw"), F.lit(1).cast("long").alias("size")))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, since = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(pa.table(batch))
                since += batch.num_rows
            if since >= HELD_ROWS:
                held, since = [smallest_draws(pa.concat_tables(held), k)], 0
                if held[0].num_rows >= HELD_ROWS:
                    yield from held.pop().to_batches()
        if held:
            yield from smallest_draws(pa.concat_tables(held), k).to_batches()

    whole = Window.partitionBy(group)
    return (members.mapInArrow(reduce, members.schema)
            .withColumns({"_rank": F.row_number().over(whole.orderBy("_draw", member)), "size": F.sum("size").over(whole)})
            .where(F.col("_rank") <= k).select(group, member, "size"))


def bootstrap_means(df: DataFrame, key: str, value: str, resamples: int = 200, seed: int = 42, tail: int = 5) -> DataFrame:
    """How far each key's mean can be trusted, from resamples of its values with replacement.

    Rows with a null value are ignored. Returns key, n, mean, std_error (the deviation of the
    resamples' means), low and high (the ``tail``-th smallest and largest of them). A resample is drawn as how
    often each distinct value comes up, so the work doesn't grow with n but with the
    distinct values, which should be few, as ratings are. Seed and key fix the draws.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    keys = counts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(value).cast("double").alias("value"), "n"))).alias("v"))
    rows = keys.select(key, F.xxhash64(key).alias("_hash"), F.col("v.value").alias("value"), F.col("v.n").alias("n"))
    names = ["n", "mean", "std_error", "low", "high"]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, values, times in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True):
                values, times = np.array(values), np.array(times, dtype=np.int64)
                size = int(times.sum())
                drawn = np.random.default_rng([seed, own % 2**64]).multinomial(size, times / size, resamples)
                means = np.sort(drawn @ values / size)
                out.append((size, float(times @ values / size), float(means.std(ddof=1)), float(means[tail - 1]), float(means[-tail])))
            if out:
                yield pa.record_batch([batch.column(0), *(pa.array(c) for c in zip(*out, strict=True))], names=[key, *names])

    kind = keys.schema[key].dataType.simpleString()
    return rows.mapInArrow(draw, f"`{key}` {kind}, n long, mean double, std_error double, low double, high double")
