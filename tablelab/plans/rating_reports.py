"""Reports over the rating history: per-movie and per-user statistics, totals, histograms,
skew profiles, rankings, samples and positional numbering.

Every job reads the ``ratings`` table below ``base_dir``. Repeated rows and
null ratings are kept unless a job says otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.splits import split_label, utc_year
from tablelab.operators import aggregates as agg
from tablelab.operators import sampling, windows
from tablelab.operators.profiles import latest_ratings, rated
from tablelab.plans.recommend import CLEAN_RATINGS_CTE
from tablelab.sources import tables

log = logging.getLogger("tablelab")

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.ratings(spark, base_dir)


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie over non-null ratings: n, total, mean, population variance, min, max."""
    return agg.group_stats(_ratings(spark, base_dir), "movie_id", "rating")


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS n, sum(rating) AS total, avg(rating) AS mean,
       var_pop(rating) AS var_pop, min(rating) AS min, max(rating) AS max
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user over non-null ratings: n, mean, sample deviation, first and last ts."""
    r = rated(_ratings(spark, base_dir))
    return r.groupBy("user_id").agg(
        F.count("rating").alias("n"), F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev_samp"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


USER_RATING_STATS_SQL = """
SELECT user_id, count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev_samp,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"""


def rating_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct star value, null included."""
    return _ratings(spark, base_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def repeated_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows occurring more than once (nulls equal), with their number of copies."""
    return (_ratings(spark, base_dir).groupBy(*RATING_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2"""


def rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of whole-table totals."""
    r = _ratings(spark, base_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total"), F.avg("rating").alias("mean"),
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("movie_id").alias("n_movies"))


RATING_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(rating) AS n_rated, coalesce(sum(rating), 0) AS total,
       avg(rating) AS mean, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings"""


def sum_of_user_max_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's best rating, floored at zero, summed over users."""
    t = agg.two_level_total(_ratings(spark, base_dir), "user_id", "rating", 0.0)
    return t.select(F.col("n_groups").alias("n_users"), "total")


SUM_OF_USER_MAX_RATINGS_SQL = """
SELECT count(*) AS n_users, sum(m) AS total FROM (
  SELECT user_id, greatest(coalesce(max(rating), 0), 0) AS m FROM ratings GROUP BY user_id)"""


def first_last_rating_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's earliest and latest rated movie (ties: movie id, then rating)."""
    r = rated(_ratings(spark, base_dir))
    g = r.groupBy("user_id").agg(
        F.min(F.struct("ts", "movie_id", "rating")).alias("f"),
        F.max(F.struct("ts", "movie_id", "rating")).alias("l"))
    return g.select("user_id",
                    F.col("f.movie_id").alias("first_movie_id"), F.col("f.rating").alias("first_rating"),
                    F.col("f.ts").alias("first_ts"),
                    F.col("l.movie_id").alias("last_movie_id"), F.col("l.rating").alias("last_rating"),
                    F.col("l.ts").alias("last_ts"))


FIRST_LAST_RATING_PER_USER_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) AS fr,
            row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS lr
  FROM ratings WHERE rating IS NOT NULL)
SELECT f.user_id, f.movie_id AS first_movie_id, f.rating AS first_rating, f.ts AS first_ts,
       l.movie_id AS last_movie_id, l.rating AS last_rating, l.ts AS last_ts
FROM r f JOIN r l ON f.user_id = l.user_id AND f.fr = 1 AND l.lr = 1"""


def rating_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, population and sample spread, min and max of all non-null ratings."""
    return agg.summary_stats(_ratings(spark, base_dir), "rating")


RATING_SUMMARY_STATS_SQL = """
SELECT count(rating) AS n, avg(rating) AS mean, var_pop(rating) AS var_pop, stddev_pop(rating) AS stddev_pop,
       var_samp(rating) AS var_samp, stddev_samp(rating) AS stddev_samp, min(rating) AS min, max(rating) AS max
FROM ratings WHERE rating IS NOT NULL"""


def rating_time_histogram(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """All rows counted in equal-width bins of ts between the earliest and latest ts."""
    return agg.histogram_even(_ratings(spark, base_dir), "ts", n_bins)


RATING_TIME_HISTOGRAM_SQL = """
WITH b AS (SELECT min(ts) AS lo, max(ts) AS hi FROM ratings),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i)),
c AS (SELECT CAST(least((ts - lo) * 10 // (hi - lo), 9) AS INTEGER) AS bin, count(*) AS n
      FROM ratings, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 10.0) AS lower, lo + (bins.bin + 1) * ((hi - lo) / 10.0) AS upper,
       coalesce(c.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin"""

# Activity bands: users with c rated movies fall in [edge[b], edge[b+1]); the last band is closed.
ACTIVITY_EDGES = [1, 2, 5, 10, 20, 50, 100, 1000, 100000]


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users counted by how many distinct movies they rated, in fixed activity bands."""
    r = rated(_ratings(spark, base_dir))
    per_user = r.groupBy("user_id").agg(F.countDistinct("movie_id").cast("bigint").alias("c"))
    h = agg.histogram_edges(per_user, "c", ACTIVITY_EDGES)
    return h.select(F.col("lower").cast("bigint").alias("lower"), F.col("upper").cast("bigint").alias("upper"),
                    F.col("n").alias("n_users"))


USER_ACTIVITY_HISTOGRAM_SQL = """
WITH e(lower, upper) AS (VALUES (1, 2), (2, 5), (5, 10), (10, 20), (20, 50), (50, 100), (100, 1000), (1000, 100000)),
u AS (SELECT user_id, count(DISTINCT movie_id) AS c FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT CAST(e.lower AS BIGINT) AS lower, CAST(e.upper AS BIGINT) AS upper,
       count(u.user_id) AS n_users
FROM e LEFT JOIN u ON u.c >= e.lower AND (u.c < e.upper OR (e.upper = 100000 AND u.c = 100000))
GROUP BY 1, 2"""


def hot_movie_report(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all rows, with the user pairs each one creates."""
    r = _ratings(spark, base_dir)
    total = r.count()
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.countDistinct("user_id").alias("n_users"))
    hot = per_movie.where(F.col("n_rows") >= F.lit(min_share * total))
    return hot.select("movie_id", "n_rows", "n_users",
                      (F.col("n_rows") / F.lit(float(total))).alias("share"),
                      F.expr("n_users * (n_users - 1) div 2").alias("pairs"))


HOT_MOVIE_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM ratings)
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(*) / max(t.n) AS share,
       CAST(count(DISTINCT user_id) * (count(DISTINCT user_id) - 1) // 2 AS BIGINT) AS pairs
FROM ratings, t GROUP BY movie_id HAVING count(*) >= 0.01 * max(t.n)"""


def rating_shard_profile(spark: SparkSession, base_dir: str, n_shards: int = 64) -> DataFrame:
    """Rows, users and key range per user shard (user_id mod n), and each shard's share."""
    r = _ratings(spark, base_dir)
    total = r.count()
    g = (r.withColumn("shard", F.pmod(F.col("user_id"), F.lit(n_shards)).cast("int"))
         .groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"),
                               F.min("user_id").alias("min_user"), F.max("user_id").alias("max_user")))
    return g.withColumn("share", F.col("n_rows") / F.lit(float(total)))


RATING_SHARD_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM ratings)
SELECT CAST(((user_id % 64) + 64) % 64 AS INTEGER) AS shard, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, min(user_id) AS min_user, max(user_id) AS max_user,
       count(*) / max(t.n) AS share
FROM ratings, t GROUP BY 1"""


def ratings_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct raters and mean rating per UTC calendar year of ts."""
    r = _ratings(spark, base_dir)
    return (r.groupBy(utc_year(F.col("ts")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating")))


RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1"""


def median_rating_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of each movie's current ratings (mean of the middle two for even n).

    ``median`` keeps a count per distinct value, and star ratings take few
    values, so even a blockbuster's state stays tiny.
    """
    p = latest_ratings(_ratings(spark, base_dir))
    return p.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.median("rating").alias("median"))


MEDIAN_RATING_PER_MOVIE_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, count(*) AS n, median(rating) AS median FROM clean GROUP BY movie_id"""


def movies_by_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rated movies in a total order by mean rating (best first), with position 1..M."""
    p = latest_ratings(_ratings(spark, base_dir))
    per_movie = p.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    order = [F.round("mean", 12).desc(), F.col("n").desc(), F.col("movie_id").asc()]
    indexed = windows.gap_free_index(per_movie, order, "idx")
    return indexed.select((F.col("idx") + 1).alias("pos"), "movie_id", "n", "mean")


MOVIES_BY_MEAN_RATING_SQL = f"""WITH {CLEAN_RATINGS_CTE},
m AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM clean GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY round(mean, 12) DESC, n DESC, movie_id) AS pos, movie_id, n, mean FROM m"""


def top_movies_by_count(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most non-null ratings, ties by smaller id."""
    per_movie = rated(_ratings(spark, base_dir)).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return windows.top_k_global(per_movie, [F.col("n").desc(), F.col("movie_id").asc()], k) \
        .select(F.col("rank").cast("int").alias("rank"), "movie_id", "n")


TOP_MOVIES_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n FROM (
  SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
  ORDER BY n DESC, movie_id LIMIT 20)"""


def earliest_ratings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k oldest rows (ties: user, movie, rating with nulls first), ranked 1..k."""
    order = [F.col("ts").asc(), F.col("user_id").asc(), F.col("movie_id").asc(), F.col("rating").asc_nulls_first()]
    return windows.top_k_global(_ratings(spark, base_dir), order, k) \
        .select(F.col("rank").cast("int").alias("rank"), *RATING_COLUMNS)


EARLIEST_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, user_id, movie_id, rating NULLS FIRST) AS INTEGER) AS rank,
       user_id, movie_id, rating, ts
FROM (SELECT * FROM ratings ORDER BY ts, user_id, movie_id, rating NULLS FIRST LIMIT 10)"""


def ratings_of_user(spark: SparkSession, base_dir: str, user_id: int = 1) -> DataFrame:
    """Every row of one user, repeats and null ratings kept."""
    return _ratings(spark, base_dir).where(F.col("user_id") == user_id).select("movie_id", "rating", "ts")


RATINGS_OF_USER_SQL = "SELECT movie_id, rating, ts FROM ratings WHERE user_id = 1"

# The year 2020 in epoch seconds: [2020-01-01, 2021-01-01).
PERIOD_FROM = 1577836800
PERIOD_TO = 1609459200


def high_ratings_in_period(spark: SparkSession, base_dir: str, start: int = PERIOD_FROM,
                           end: int = PERIOD_TO, min_rating: float = 4.0) -> DataFrame:
    """Ratings of at least ``min_rating`` with start <= ts < end; the range reaches the Parquet scan."""
    r = _ratings(spark, base_dir)
    return r.where((F.col("ts") >= start) & (F.col("ts") < end) & (F.col("rating") >= min_rating))


HIGH_RATINGS_IN_PERIOD_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE ts >= 1577836800 AND ts < 1609459200 AND rating >= 4.0"""


def user_mean_centered_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current rating minus its user's mean current rating."""
    p = latest_ratings(_ratings(spark, base_dir))
    means = p.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    joined = p.join(means, "user_id")
    return joined.select("user_id", "movie_id", "rating", "user_mean",
                         (F.col("rating") - F.col("user_mean")).alias("centered"))


USER_MEAN_CENTERED_RATINGS_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM clean"""


def user_top_rated_movies(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each user's k highest current ratings (ties: newer first, then smaller movie id).

    The rank filter lets Spark keep only k rows per user on each partition
    before the shuffle, so a very active user costs no more than k rows.
    """
    p = latest_ratings(_ratings(spark, base_dir))
    top = windows.top_k_per_group(p, ["user_id"], [F.col("rating").desc(), F.col("ts").desc(),
                                                   F.col("movie_id").asc()], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating")


USER_TOP_RATED_MOVIES_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, ts DESC, movie_id)
         AS INTEGER) AS rank, movie_id, rating FROM clean) WHERE rank <= 5"""


def distinct_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history with exact repeated rows removed (null equals null)."""
    return _ratings(spark, base_dir).distinct()


DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"


def labelled_splits(ratings: DataFrame) -> DataFrame:
    """Non-null rows labelled train / validation / test by the last digit of ts."""
    return rated(ratings).withColumn("split", split_label(F.col("ts")))


def ratings_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null row with its split label; logs the row count of each split."""
    labelled = labelled_splits(_ratings(spark, base_dir))
    counts = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("split counts: %s", counts)
    return labelled


RATINGS_SPLIT_SQL = """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ((ts % 10) + 10) % 10 <= 5 THEN 'train'
            WHEN ((ts % 10) + 10) % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
FROM ratings WHERE rating IS NOT NULL"""


def ratings_gap_free_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row numbered 0..N-1 in (ts, user, movie, rating nulls first) order."""
    order = [F.col("ts").asc(), F.col("user_id").asc(), F.col("movie_id").asc(), F.col("rating").asc_nulls_first()]
    return windows.gap_free_index(_ratings(spark, base_dir), order, "idx").select("idx", *RATING_COLUMNS)


RATINGS_GAP_FREE_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating NULLS FIRST) - 1 AS idx,
       user_id, movie_id, rating, ts FROM ratings"""


def ratings_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with a unique non-negative 64-bit id."""
    return windows.unique_ids(_ratings(spark, base_dir), "row_id").select("row_id", *RATING_COLUMNS)


def approx_distinct_raters(spark: SparkSession, base_dir: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie, plus a null-movie row for the whole table."""
    r = _ratings(spark, base_dir)
    return (r.rollup("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
            .select("movie_id", "approx_users"))


def approx_rating_totals(spark: SparkSession, base_dir: str, p: float = 0.01, seed: int = 42,
                         confidence: float = 0.95) -> DataFrame:
    """Row count, rating sum and mean of non-null ratings estimated from a p-sample, with bounds."""
    sample = sampling.bernoulli_sample(rated(tables.placed_ratings(spark, base_dir)), p, seed, tables.PLACE)
    return agg.sample_totals(sample, "rating", p, confidence)


def sample_ratings_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the rows."""
    return sampling.bernoulli_sample(tables.placed_ratings(spark, base_dir), fraction, seed, tables.PLACE).select(RATING_COLUMNS)


# Sampling rates per star band: below 2.0, 2.0 up to 3.5, 4.0 and above.
STRATUM_RATES = {"low": 0.5, "mid": 0.1, "high": 0.02}


def stratified_rating_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Rows kept with a rate per star band so rare low ratings are kept more often."""
    r = F.col("rating")
    stratum = (F.when(r.isNull(), F.lit(None)).when(r < 2.0, F.lit("low"))
               .when(r < 4.0, F.lit("mid")).otherwise(F.lit("high")))
    sample = sampling.stratified_sample(tables.placed_ratings(spark, base_dir), stratum, STRATUM_RATES, seed, tables.PLACE)
    return sample.select(RATING_COLUMNS)


def sample_exact_users(spark: SparkSession, base_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(k, U) distinct users chosen uniformly, with their number of rating rows."""
    r = _ratings(spark, base_dir)
    chosen = sampling.sample_exact_keys(r, "user_id", k, seed)
    counts = r.join(F.broadcast(chosen), "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    return counts


def random_split_ratings(spark: SparkSession, base_dir: str, weights=(8, 2), seed: int = 42) -> DataFrame:
    """Every row labelled part 0 or 1 with probabilities of the normalised weights."""
    parts = sampling.weighted_split(tables.placed_ratings(spark, base_dir), list(weights), seed, tables.PLACE, "part")
    return parts.select(*RATING_COLUMNS, "part")


def movie_mean_bootstrap(spark: SparkSession, base_dir: str, resamples: int = 200, seed: int = 42) -> DataFrame:
    """Each movie's mean rating with its standard error and range, from resampled ratings."""
    found = sampling.bootstrap_means(_ratings(spark, base_dir), "movie_id", "rating", resamples, seed)
    return found.withColumnsRenamed({"n": "n_ratings", "mean": "mean_rating"})


def movie_rater_panel(spark: SparkSession, base_dir: str, k: int = 50, seed: int = 42) -> DataFrame:
    """A random panel of up to ``k`` raters for every movie, with the movie's number of raters."""
    panel = sampling.panel_per_group(rated(_ratings(spark, base_dir)), "movie_id", "user_id", k, seed)
    return panel.withColumnRenamed("size", "n_raters")


def zip_rows_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The i-th row of the history in time order beside the i-th row in (user, movie) order.

    Both orders cover the same rows, so lengths agree; a length mismatch fails the job.
    """
    r = _ratings(spark, base_dir)
    by_time = [F.col("ts").asc(), F.col("user_id").asc(), F.col("movie_id").asc(), F.col("rating").asc_nulls_first()]
    by_key = [F.col("user_id").asc(), F.col("movie_id").asc(), F.col("ts").asc(), F.col("rating").asc_nulls_first()]
    z = windows.zip_rows(r, r, by_time, by_key)
    return z.select("idx",
                    F.col("left.user_id").alias("time_user_id"), F.col("left.movie_id").alias("time_movie_id"),
                    F.col("left.ts").alias("time_ts"),
                    F.col("right.user_id").alias("key_user_id"), F.col("right.movie_id").alias("key_movie_id"),
                    F.col("right.ts").alias("key_ts"))
