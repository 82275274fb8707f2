"""Shared steps of the near-duplicate operators: stored tables, row filters and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import run_folder

FILTER_SLOTS = 1 << 23


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it as read back.

    Later steps then survive the loss of any executor without recomputing it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IdFilter:
    """A fixed-size bitmap of hashed ids: says "surely not" or "maybe", never a false no.

    It is at most 1 MiB whatever the number of ids, so it can be broadcast. It only
    spares rows a shuffle; an exact join always follows.
    """

    def __init__(self, ids: DataFrame):
        slot = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(FILTER_SLOTS))
        words = (ids.select(slot.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
        bits = np.zeros(FILTER_SLOTS // 64, dtype=np.int64)
        for word, value in words.collect():
            bits[word] = value
        self.bits = ids.sparkSession.sparkContext.broadcast(bits)

    def split(self, rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """The rows that may carry one of the ids, and those that surely do not."""
        slot = F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_SLOTS)).cast("int")
        marked = rows.withColumn("__slot", slot)

        def keep(wanted: bool):
            bits = self.bits

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                table = bits.value
                for batch in batches:
                    at = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
                    hit = (table[at >> 6] >> (at & 63)) & 1 == 1
                    yield batch.filter(pa.array(hit == wanted)).select(range(batch.num_columns - 1))

            return marked.mapInArrow(run, rows.schema)

        return keep(True), keep(False)


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Distributed union-find: each linked node with the smallest node of its component.

    ``links`` has two long columns. Returns (node, root) for every node that has a
    link to another node, the root included; links with a null end and links to itself say nothing and
    are ignored. Each turn points a node's larger neighbours, then its smaller ones,
    at the smallest of them, until the links form stars. Neighbours are reduced with
    ``min`` and joined back, so that a hub's neighbours never meet in one row.
    """
    a, b = links.columns
    current = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                     .distinct(), name)
    mark = None
    while True:
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u != v").distinct())
        current = stored(small, name)
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            stars = current.union(current.select("v", "v").distinct())
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = seen


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table below a folder of tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").select(*columns)
