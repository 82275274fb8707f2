"""Neighbourhood recommendation jobs: profiles, co-ratings, similarities, neighbours, top lists.

Each job reads the tables below ``base_dir`` and returns a DataFrame. The
SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators import neighborhood as nb
from tablelab.operators.profiles import latest_ratings, rated
from tablelab.operators.windows import gap_free_index
from tablelab.sources import tables
from tablelab.sources.catalogue import CATALOGUE_CTE, catalogue
from tablelab.sources.sinks import write_and_reload

# Current profile: non-null ratings, one per (user, movie), latest ts then highest rating.
CLEAN_RATINGS_CTE = """
clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT user_id, movie_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1)"""


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_ratings(tables.ratings(spark, base_dir))


def stored_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile written once to the shared folder and read back.

    The neighbourhood jobs read the profile several times (hot-key counts,
    both sides of the pair join, the seen-movie filter); reading a written
    table replaces re-aggregating the whole history each time and cuts the
    lineage for executor loss.
    """
    return write_and_reload(spark, profile(spark, base_dir).select("user_id", "movie_id", "rating"), "profile")


def dedupe_ratings_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per user and movie."""
    return profile(spark, base_dir).select("user_id", "movie_id", "rating", "ts")


DEDUPE_RATINGS_LATEST_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating, ts FROM clean"


def user_corating_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both ratings of every movie rated by both users of a pair (user_a < user_b)."""
    pairs = nb.corating_pairs(stored_profile(spark, base_dir), "user_id", "movie_id")
    return pairs.select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"),
                        "movie_id", "rating_a", "rating_b")


USER_CORATING_PAIRS_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT a.user_id AS user_a, b.user_id AS user_b, a.movie_id, a.rating AS rating_a, b.rating AS rating_b
FROM clean a JOIN clean b ON a.movie_id = b.movie_id AND a.user_id < b.user_id"""


def item_corating_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both ratings from every user who rated both movies of a pair (movie_a < movie_b)."""
    pairs = nb.corating_pairs(stored_profile(spark, base_dir), "movie_id", "user_id")
    return pairs.select(F.col("movie_id_a").alias("movie_a"), F.col("movie_id_b").alias("movie_b"),
                        "user_id", "rating_a", "rating_b")


ITEM_CORATING_PAIRS_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.user_id, a.rating AS rating_a, b.rating AS rating_b
FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id < b.movie_id"""


def user_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of every user pair over the movies both rated."""
    sims = nb.cosine_similarity(stored_profile(spark, base_dir), "user_id", "movie_id")
    return sims.select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"),
                       "n_common", "sim")


def _cosine_sql(entity: str, via: str, a: str, b: str) -> str:
    return f"""WITH {CLEAN_RATINGS_CTE}
SELECT x.{entity} AS {a}, y.{entity} AS {b}, count(*) AS n_common,
       coalesce(sum(x.rating * y.rating)
                / nullif(sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)), 0), 0) AS sim
FROM clean x JOIN clean y ON x.{via} = y.{via} AND x.{entity} < y.{entity}
GROUP BY 1, 2"""


USER_COSINE_SQL = _cosine_sql("user_id", "movie_id", "user_a", "user_b")


def item_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of every movie pair over the users who rated both."""
    sims = nb.cosine_similarity(stored_profile(spark, base_dir), "movie_id", "user_id")
    return sims.select(F.col("movie_id_a").alias("movie_a"), F.col("movie_id_b").alias("movie_b"),
                       "n_common", "sim")


ITEM_COSINE_SQL = _cosine_sql("movie_id", "user_id", "movie_a", "movie_b")


def item_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every movie pair over the users who rated both."""
    sims = nb.pearson_similarity(stored_profile(spark, base_dir), "movie_id", "user_id")
    return sims.select(F.col("movie_id_a").alias("movie_a"), F.col("movie_id_b").alias("movie_b"),
                       "n_common", "corr")


ITEM_PEARSON_SQL = f"""WITH {CLEAN_RATINGS_CTE},
s AS (
  SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, count(*)::DOUBLE AS n,
         sum(x.rating) AS sx, sum(y.rating) AS sy, sum(x.rating * y.rating) AS sxy,
         sum(x.rating * x.rating) AS sxx, sum(y.rating * y.rating) AS syy
  FROM clean x JOIN clean y ON x.user_id = y.user_id AND x.movie_id < y.movie_id
  GROUP BY 1, 2)
SELECT movie_a, movie_b, n::BIGINT AS n_common,
       coalesce((n * sxy - sx * sy)
                / nullif(sqrt(greatest(n * sxx - sx * sx, 0)) * sqrt(greatest(n * syy - sy * sy, 0)), 0),
                0) AS corr
FROM s"""


def user_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each user, every user sharing a movie, ranked from most to least similar."""
    sims = nb.cosine_similarity(stored_profile(spark, base_dir), "user_id", "movie_id")
    directed = nb.both_directions(sims, "user_id_a", "user_id_b", "user_id")
    return nb.rank_neighbors(directed, "user_id").select("user_id", "neighbor_id", "sim", "rank")


def _neighbors_sql(entity: str, via: str) -> str:
    return f"""WITH {CLEAN_RATINGS_CTE},
d AS (
  SELECT x.{entity} AS id, y.{entity} AS neighbor_id,
         coalesce(sum(x.rating * y.rating)
                  / nullif(sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)), 0), 0) AS sim
  FROM clean x JOIN clean y ON x.{via} = y.{via} AND x.{entity} <> y.{entity}
  GROUP BY 1, 2)
SELECT id AS {entity}, neighbor_id, sim,
       CAST(row_number() OVER (PARTITION BY id ORDER BY round(sim, 12) DESC, neighbor_id) AS INTEGER) AS rank
FROM d"""


USER_NEIGHBORS_SQL = _neighbors_sql("user_id", "movie_id")


def item_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each movie, every movie sharing a rater, ranked from most to least similar."""
    sims = nb.cosine_similarity(stored_profile(spark, base_dir), "movie_id", "user_id")
    directed = nb.both_directions(sims, "movie_id_a", "movie_id_b", "movie_id")
    return nb.rank_neighbors(directed, "movie_id").select("movie_id", "neighbor_id", "sim", "rank")


ITEM_NEIGHBORS_SQL = _neighbors_sql("movie_id", "user_id")


def user_cf_recommend(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Unseen movies for each requesting user from its k most similar users; writes the table."""
    recs = nb.user_cf_recommend(stored_profile(spark, base_dir), tables.target_users(spark, base_dir), k=k)
    return write_and_reload(spark, recs, "user_cf_recommend")


USER_CF_RECOMMEND_SQL = f"""WITH {CLEAN_RATINGS_CTE},
t AS (SELECT DISTINCT user_id FROM target_users),
s AS (
  SELECT x.user_id, y.user_id AS neighbor_id,
         coalesce(sum(x.rating * y.rating)
                  / nullif(sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)), 0), 0) AS sim
  FROM clean x JOIN clean y ON x.movie_id = y.movie_id AND x.user_id <> y.user_id
  WHERE x.user_id IN (SELECT user_id FROM t)
  GROUP BY 1, 2),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(sim, 12) DESC, neighbor_id) AS r
    FROM s) WHERE r <= 3),
sc AS (
  SELECT top.user_id, c.movie_id, avg(top.sim * c.rating) AS score
  FROM top JOIN clean c ON c.user_id = top.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM clean m WHERE m.user_id = top.user_id AND m.movie_id = c.movie_id)
  GROUP BY 1, 2)
SELECT user_id, movie_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS INTEGER) AS rank
FROM sc"""


def item_cf_recommend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every unseen candidate movie scored for each requesting user by its k nearest movies; writes the table."""
    recs = nb.item_cf_recommend(stored_profile(spark, base_dir), tables.target_users(spark, base_dir), k=k)
    return write_and_reload(spark, recs, "item_cf_recommend")


ITEM_CF_RECOMMEND_SQL = f"""WITH {CLEAN_RATINGS_CTE},
t AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IN (SELECT user_id FROM clean)),
s AS (
  SELECT x.movie_id, y.movie_id AS neighbor_id,
         coalesce(sum(x.rating * y.rating)
                  / nullif(sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)), 0), 0) AS sim
  FROM clean x JOIN clean y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
  GROUP BY 1, 2),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(sim, 12) DESC, neighbor_id) AS r
    FROM s) WHERE r <= 10),
cand AS (SELECT DISTINCT movie_id FROM top),
ev AS (
  SELECT c.user_id, top.movie_id, sum(top.sim * c.rating) AS num, sum(c.rating) AS den
  FROM top JOIN clean c ON c.movie_id = top.neighbor_id
  WHERE c.user_id IN (SELECT user_id FROM t)
  GROUP BY 1, 2),
g AS (
  SELECT t.user_id, cand.movie_id FROM t CROSS JOIN cand
  WHERE NOT EXISTS (SELECT 1 FROM clean m WHERE m.user_id = t.user_id AND m.movie_id = cand.movie_id)),
sc AS (
  SELECT g.user_id, g.movie_id, coalesce(ev.num / nullif(ev.den, 0), 0) AS score
  FROM g LEFT JOIN ev ON ev.user_id = g.user_id AND ev.movie_id = g.movie_id)
SELECT user_id, movie_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS INTEGER) AS rank
FROM sc"""


def requester_similarities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of each requesting user to every other user sharing a movie.

    The bounded part of user-based recommendation: only pairs that touch a
    requester are formed, so the size grows with the requesters' ratings
    rather than with the square of a hot movie's raters.
    """
    sims = nb.user_similarities_for(stored_profile(spark, base_dir), tables.target_users(spark, base_dir))
    return sims.select("user_id", "neighbor_id", "sim")


REQUESTER_SIMILARITIES_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT x.user_id, y.user_id AS neighbor_id,
       coalesce(sum(x.rating * y.rating)
                / nullif(sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)), 0), 0) AS sim
FROM clean x JOIN clean y ON x.movie_id = y.movie_id AND x.user_id <> y.user_id
WHERE x.user_id IN (SELECT user_id FROM target_users)
GROUP BY 1, 2"""


def item_top_neighbors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar movies of each movie by cosine, ranked; the input of item-based scores.

    A movie's search ends once ``k`` movies are found that no other can precede, so
    most pairs of movies are never compared.
    """
    ratings = stored_profile(spark, base_dir)
    return nb.top_neighbors(ratings, ratings, "movie_id", "user_id", k).select(
        "movie_id", "neighbor_id", "sim", F.col("rank").cast("int").alias("rank"))


ITEM_TOP_NEIGHBORS_SQL = f"SELECT * FROM ({_neighbors_sql('movie_id', 'user_id')}) WHERE rank <= 10"


def item_cf_scores_for_rated(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Item-based scores of the unseen movies that a requesting user rated a near movie of."""
    return nb.item_cf_scores(stored_profile(spark, base_dir), tables.target_users(spark, base_dir), k)


ITEM_CF_SCORES_FOR_RATED_SQL = f"""WITH {CLEAN_RATINGS_CTE},
top AS ({ITEM_TOP_NEIGHBORS_SQL}),
mine AS (SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM target_users)),
sc AS (SELECT mine.user_id, top.movie_id, sum(top.sim * mine.rating) / sum(mine.rating) AS score
       FROM top JOIN mine ON mine.movie_id = top.neighbor_id GROUP BY 1, 2)
SELECT user_id, movie_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS INTEGER) AS rank
FROM sc WHERE NOT EXISTS (SELECT 1 FROM mine WHERE mine.user_id = sc.user_id AND mine.movie_id = sc.movie_id)"""


def most_rated_first(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id and position (from 0) of ``movies`` by their number of distinct raters, ties by smaller movie_id."""
    raters = ratings.select("movie_id", "user_id").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    counted = movies.select("movie_id").join(raters, "movie_id", "left").select("movie_id", F.coalesce("n", F.lit(0)).alias("n"))
    return gap_free_index(counted, [F.desc("n"), F.asc("movie_id")], "position").select("movie_id", "position")


def recommendations_for_every_request(spark: SparkSession, base_dir: str, length: int = 50) -> DataFrame:
    """Up to ``length`` unseen catalogue movies for every requesting user, known or not; writes the table.

    First come those that similar users recommend (source 'similar'), then the most rated ones ('popular').
    """
    ratings = tables.ratings(spark, base_dir)
    users = tables.target_users(spark, base_dir).select("user_id").distinct()
    titles = write_and_reload(spark, catalogue(tables.movie_lines(spark, base_dir)).select("movie_id", "title"), "titles")
    seen = ratings.join(users, "user_id", "left_semi").select("user_id", "movie_id").distinct()
    similar = (nb.user_cf_recommend(stored_profile(spark, base_dir), users).join(titles, "movie_id", "left_semi")
               .join(seen, ["user_id", "movie_id"], "left_anti")
               .withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))).where(F.col("rank") <= length))
    similar = write_and_reload(spark, similar.select("user_id", "movie_id", "rank"), "similar_first")
    known = similar.groupBy("user_id").agg(F.max("rank").alias("_known"))
    popular = nb.first_unseen(users, seen.unionByName(similar.drop("rank")), most_rated_first(titles, rated(ratings)), length)
    rest = (popular.join(known, "user_id", "left").withColumn("rank", F.col("rank") + F.coalesce("_known", F.lit(0)))
            .where(F.col("rank") <= length).select("user_id", "movie_id", "rank", F.lit("popular").alias("source")))
    both = similar.withColumn("source", F.lit("similar")).unionByName(rest).join(titles, "movie_id")
    return write_and_reload(spark, both.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "source"),
                            "recommendations")


RECOMMENDATIONS_FOR_EVERY_REQUEST_SQL = f"""WITH {CATALOGUE_CTE},
cf AS ({USER_CF_RECOMMEND_SQL}),
n AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
cand AS (SELECT u.user_id, c.movie_id, c.title, coalesce(n.n, 0) AS n, cf.rank AS cf_rank
         FROM (SELECT DISTINCT user_id FROM target_users) u CROSS JOIN catalogue c LEFT JOIN n USING (movie_id)
              LEFT JOIN cf ON cf.user_id = u.user_id AND cf.movie_id = c.movie_id
         WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY cf_rank NULLS LAST, n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, CASE WHEN cf_rank IS NULL THEN 'popular' ELSE 'similar' END AS source
FROM cand QUALIFY rank <= 50"""
