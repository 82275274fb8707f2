"""Readers for the Parquet tables of the rating service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating history: user_id, movie_id, rating (nullable), ts."""
    return read_table(spark, base_dir, "ratings").select("user_id", "movie_id", "rating", "ts")


# The columns that tell the rows of ``placed_ratings`` apart.
PLACE = ["file", "row"]


def placed_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating history with each row's file name and number in the file, which don't depend on how it is read."""
    return read_table(spark, base_dir, "ratings").select(
        "user_id", "movie_id", "rating", "ts", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw incoming rating lines: path, line_no, value, arrived_at."""
    return read_table(spark, base_dir, "rating_lines")


def movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw catalogue lines: path, line_no, value."""
    return read_table(spark, base_dir, "movie_lines")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of text files: path, line_no, value."""
    return read_table(spark, base_dir, "text_lines")


def text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole documents: path, content."""
    return read_table(spark, base_dir, "text_files")


def feature_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature vectors: point_id, label, features."""
    return read_table(spark, base_dir, "feature_points")


def target_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation requests: user_id, requested_at."""
    return read_table(spark, base_dir, "target_users")
