"""The current rating profile every recommender starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_ratings(ratings: DataFrame, keys: tuple[str, str] = ("user_id", "movie_id")) -> DataFrame:
    """One row per pair of ``keys`` among non-null ratings: the latest ``ts``, then the highest rating.

    ``max(struct(ts, rating))`` is a partial aggregate, so repeated pairs are
    combined before the shuffle and exact repeats simply collapse.
    """
    best = (ratings.where(F.col("rating").isNotNull())
            .groupBy(*keys)
            .agg(F.max(F.struct("ts", "rating")).alias("_b")))
    return best.select(*keys, F.col("_b.rating").alias("rating"), F.col("_b.ts").alias("ts"))


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null rating, repeats kept."""
    return ratings.where(F.col("rating").isNotNull())
