"""Relational operators that add semantics to a plain Spark call.

Null keys match each other (``eqNullSafe``), ``subtract`` removes every
copy of a matched row and keeps the other duplicates, and ``cogroup``
gathers any number of inputs per key with one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` that equal no row of ``right`` (nulls equal); left duplicates are kept."""
    keys = left.columns
    r = right.select(*keys).distinct()
    return left.join(r, null_safe_condition(left, r, keys), "left_anti")


def rows_in_both(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key tuples present on both sides."""
    return left.select(*keys).distinct().join(right.select(*keys).distinct(), keys, "left_semi")


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """All rows whose ``key`` equals ``value`` (a null value finds null keys)."""
    return df.where(F.col(key).eqNullSafe(F.lit(value)))


def cogroup(sides: dict[str, tuple[DataFrame, list[str]]], key: str) -> DataFrame:
    """One row per key found on any side, with one sorted list per side (empty when absent).

    ``sides`` maps an output column to (DataFrame, value columns). The inputs
    are tagged and unioned so a single ``groupBy`` gathers every side: one
    shuffle however many inputs there are. A list of one column holds plain
    values, nulls included, otherwise structs of the value columns.
    """
    tagged = []
    for i, (name, (df, cols)) in enumerate(sides.items()):
        tagged.append(df.select(F.col(key), F.lit(i).alias("_side"), F.struct(*cols).alias(f"_v{i}")))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    lists = [F.sort_array(F.collect_list(F.when(F.col("_side") == i, F.col(f"_v{i}")))) for i in range(len(sides))]
    return union.groupBy(key).agg(*[(values[cols[0]] if len(cols) == 1 else values).alias(name)
                                    for values, (name, (_, cols)) in zip(lists, sides.items(), strict=True)])

