"""Jobs that relate the incoming rating batch and the requests to the rating history:
stacking, set differences, co-grouping, rating changes and per-key rating lists.

The batch is the valid incoming lines parsed as ``user_id::movie_id::rating::ts``.
Where a job needs only per-key totals, each side is aggregated on its keys
before the join, so repeated keys and hot users meet as one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.profiles import latest_ratings, rated
from tablelab.operators.relational import cogroup, rows_in_both, subtract_rows
from tablelab.plans.ingest_jobs import BATCH_LINES_CTE
from tablelab.plans.recommend import CLEAN_RATINGS_CTE
from tablelab.sources import rating_files as rf
from tablelab.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.ratings(spark, base_dir)


def _batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.batch_ratings(tables.rating_lines(spark, base_dir))


def ratings_union_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history row and every batch row, tagged with its source; nothing removed."""
    h = _history(spark, base_dir).select(*RATING_COLUMNS, F.lit("history").alias("source"))
    b = _batch(spark, base_dir).select(*RATING_COLUMNS, F.lit("batch").alias("source"))
    return h.unionByName(b)


RATINGS_UNION_BATCH_SQL = f"""WITH {BATCH_LINES_CTE}
SELECT user_id, movie_id, rating, ts, 'history' AS source FROM ratings
UNION ALL SELECT user_id, movie_id, rating, ts, 'batch' AS source FROM batch_lines"""


def pairs_in_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user_id, movie_id) present in the history (any rating) and in the batch."""
    return rows_in_both(_history(spark, base_dir), _batch(spark, base_dir), ["user_id", "movie_id"])


PAIRS_IN_BOTH_SQL = f"""WITH {BATCH_LINES_CTE}
SELECT user_id, movie_id FROM ratings INTERSECT SELECT user_id, movie_id FROM batch_lines"""


def new_batch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows equal to no history row; batch repeats are kept."""
    return subtract_rows(_batch(spark, base_dir), _history(spark, base_dir))


NEW_BATCH_ROWS_SQL = f"""WITH {BATCH_LINES_CTE}
SELECT user_id, movie_id, rating, ts FROM batch_lines b
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = b.user_id AND r.movie_id = b.movie_id
                  AND r.rating IS NOT DISTINCT FROM b.rating AND r.ts = b.ts)"""


def rating_change_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: matched (history, batch) row pairs of the same user and their summed rating change.

    Every history row meets every batch row of its (user, movie), so with
    h history rows (sum H) and b batch rows (sum B) a pair contributes
    h*b matches and h*B - b*H change. Both sides are reduced to those
    per-pair totals before the join.
    """
    keys = ["user_id", "movie_id"]
    h = rated(_history(spark, base_dir)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("h_n"), F.sum("rating").alias("h_sum"))
    b = _batch(spark, base_dir).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("b_n"), F.sum("rating").alias("b_sum"))
    joined = h.join(b, keys)
    return joined.groupBy("movie_id").agg(
        F.sum(F.col("h_n") * F.col("b_n")).alias("n_matches"),
        F.sum(F.col("h_n") * F.col("b_sum") - F.col("b_n") * F.col("h_sum")).alias("total_change"))


RATING_CHANGE_BY_MOVIE_SQL = f"""WITH {BATCH_LINES_CTE}
SELECT r.movie_id, count(*) AS n_matches, sum(b.rating - r.rating) AS total_change
FROM ratings r JOIN batch_lines b ON r.user_id = b.user_id AND r.movie_id = b.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id"""


def user_activity_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: history, batch and request lists side by side, gathered with one shuffle."""
    triple = ["movie_id", "rating", "ts"]
    return cogroup({
        "history": (_history(spark, base_dir), triple),
        "batch": (_batch(spark, base_dir), triple),
        "requests": (tables.target_users(spark, base_dir), ["requested_at"]),
    }, "user_id")


USER_ACTIVITY_COGROUP_SQL = f"""WITH {BATCH_LINES_CTE},
ids AS (SELECT user_id FROM ratings UNION SELECT user_id FROM batch_lines UNION SELECT user_id FROM target_users),
h AS (SELECT user_id, list({{'movie_id': movie_id, 'rating': rating, 'ts': ts}}
                          ORDER BY movie_id, rating NULLS FIRST, ts) AS l FROM ratings GROUP BY 1),
b AS (SELECT user_id, list({{'movie_id': movie_id, 'rating': rating, 'ts': ts}}
                          ORDER BY movie_id, rating, ts) AS l FROM batch_lines GROUP BY 1),
q AS (SELECT user_id, list(requested_at ORDER BY requested_at) AS l FROM target_users GROUP BY 1)
SELECT ids.user_id, coalesce(h.l, []) AS history, coalesce(b.l, []) AS batch, coalesce(q.l, []) AS requests
FROM ids LEFT JOIN h USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN q USING (user_id)"""


def requests_with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with the user's number of rating rows and latest rating time (null if unknown).

    Only the requesting users' history rows are aggregated: the history is
    semi-joined to the distinct requesters first, so the work follows the
    requests rather than the whole history.
    """
    requests = tables.target_users(spark, base_dir)
    askers = requests.select("user_id").distinct()
    per_user = (_history(spark, base_dir).join(askers, "user_id", "left_semi").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"), F.max("ts").alias("last_ts")))
    return requests.join(per_user, "user_id", "left").select("user_id", "requested_at", "n_ratings", "last_ts")


REQUESTS_WITH_HISTORY_SQL = """
SELECT t.user_id, t.requested_at, h.n_ratings, h.last_ts FROM target_users t
LEFT JOIN (SELECT user_id, count(*) AS n_ratings, max(ts) AS last_ts FROM ratings GROUP BY 1) h
  ON t.user_id = h.user_id"""


def target_user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows of users with at least one request (a semi-join: asking twice adds nothing)."""
    return _history(spark, base_dir).join(tables.target_users(spark, base_dir).select("user_id"),
                                          "user_id", "left_semi")


TARGET_USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings WHERE user_id IN (SELECT user_id FROM target_users)"""


def ratings_by_movie_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie, its current raters as (user_id, rating) in user order."""
    clean = latest_ratings(_history(spark, base_dir))
    return clean.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("raters"))


RATINGS_BY_MOVIE_LISTS_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, list({{'user_id': user_id, 'rating': rating}} ORDER BY user_id) AS raters
FROM clean GROUP BY movie_id"""


def ratings_by_user_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, their current ratings as (movie_id, rating) in movie order."""
    clean = latest_ratings(_history(spark, base_dir))
    return clean.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("movies"))


RATINGS_BY_USER_LISTS_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT user_id, list({{'movie_id': movie_id, 'rating': rating}} ORDER BY movie_id) AS movies
FROM clean GROUP BY user_id"""
