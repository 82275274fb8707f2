"""Order-dependent operators: top-k per group, gap-free positions, unique ids, zipping.

A DataFrame has no row order, so every operator here takes explicit ordering
columns. Global positions never use an unpartitioned window (that would move
every row into one task): rows are range-partitioned on the order, numbered
within their range, and shifted by the total of the ranges before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import ensure_checkpoint_dir

POSITION_BITS = (1 << 33) - 1


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (include a unique tie-break)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` ranked 1..k (include a unique tie-break).

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move; the final numbering sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top_k_per_group(top.withColumn("_g", F.lit(0)), ["_g"], order, k, rank_col).drop("_g")


def gap_free_index(df: DataFrame, order: list[Column], index_col: str = "idx",
                   n_ranges: int | None = None) -> DataFrame:
    """Number rows 0..N-1 in ``order`` without gaps and without a single-task window.

    The range-partitioned, sorted rows are checkpointed to the shared folder,
    so the counting pass and the numbering pass see the same ranges even if
    an executor is lost in between. Only one count per range reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_BITS))))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r["_range"], r["n"]) for r in
                    ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for rng, cnt in counts:
        offsets.append((rng, total))
        total += cnt
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_range int, _offset bigint")) if offsets \
        else spark.createDataFrame([], "_range int, _offset bigint")
    return (ranged.join(offset_df, "_range")
            .withColumn(index_col, F.col("_offset") + F.col("_pos"))
            .drop("_range", "_pos", "_offset"))


def scan_positions(df: DataFrame, index_col: str = "pos") -> DataFrame:
    """Number rows 0..N-1 in the order a deterministic scan yields them, with no shuffle.

    One counting pass sends one count per input partition to the driver; the
    numbering pass adds each partition's offset (a broadcast of one row per
    partition) to the row's place within its partition. ``df`` must read the
    same rows into the same partitions on every evaluation, as a file scan does.
    """
    spark = df.sparkSession
    tagged = (df.withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_BITS))))
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    return (tagged.join(F.broadcast(offset_df), "_part")
            .withColumn(index_col, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def unique_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """A unique non-negative 64-bit id per row (partition number in the high bits); gaps allowed."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def zip_rows(left: DataFrame, right: DataFrame, left_order: list[Column],
             right_order: list[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``; unequal lengths raise an error.

    Both sides are numbered with :func:`gap_free_index` and joined on the
    position; a position found on only one side fails the job.
    """
    li = gap_free_index(left, left_order, "idx")
    ri = gap_free_index(right, right_order, "idx")
    lcols = [c for c in li.columns if c != "idx"]
    rcols = [c for c in ri.columns if c != "idx"]
    l2 = li.select("idx", F.struct(*lcols).alias("left"))
    r2 = ri.select("idx", F.struct(*rcols).alias("right"))
    joined = l2.join(r2, "idx", "full")
    checked = joined.withColumn(
        "_ok", F.when(F.col("left").isNull() | F.col("right").isNull(),
                      F.raise_error(F.lit("zip_rows: the two tables have different lengths")))
        .otherwise(F.lit(True)))
    return checked.where(F.col("_ok")).select("idx", "left", "right")
