"""Readers for folders of text files, giving the same columns as the stored tables of lines and documents.

Files may lie in folders below the given ones. Paths come back as they are named on storage, without
percent-encoding. A byte-order mark that starts a file is no part of its text. Spark doesn't list files
of no bytes at all, so they give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true")


def _file_path() -> Column:
    """The path of the file that a row comes from. Decoding would turn a plus sign into a space."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_plain_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """path and value of every line, in no order; only a line feed ends a line."""
    return (_reader(spark).option("lineSep", "\n").text(list(paths))
            .select(_file_path().alias("path"), "value"))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """path, line_no (from 1) and value of every line; only a line feed ends a line.

    Large files are read in several pieces. A line's number is its place in its piece plus
    the lines of the file's earlier pieces, so that only one row per piece is sorted.
    """
    lines = (_reader(spark).option("lineSep", "\n").text(list(paths))
             .select(_file_path().alias("path"), F.col("_metadata.file_block_start").alias("_piece"), "value")
             .withColumn("_id", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("path", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return (lines.join(pieces, ["path", "_piece"])
            .select("path", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "value"))


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """path and content of every file as a whole."""
    return (_reader(spark).text(list(paths), wholetext=True)
            .select(_file_path().alias("path"), F.regexp_replace("value", r"^\x{FEFF}", "").alias("content")))
