"""Statistics over the labelled feature vectors and the rating history: column summaries,
Pearson and Spearman correlations and Pearson chi-square tests.

Rows whose vector is null are dropped; repeated rows count each time. Every
test is one or two aggregates over the data; only results whose size is
fixed by the number of dimensions or categories leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.splits import utc_year
from tablelab.operators import stats
from tablelab.operators.profiles import rated
from tablelab.sources import tables
from tablelab.sources.rating_files import valid_rating_rows

FEATURE_DIMS = 6
LABELS = [0.0, 1.0, 2.0]


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.feature_points(spark, base_dir).where(F.col("features").isNotNull())


def feature_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension: n, mean, sample variance, non-zero count, min and max."""
    return stats.column_stats(_points(spark, base_dir), "features")


FEATURE_COLUMN_STATS_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS dim, count(*) AS n, avg(x) AS mean, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS num_nonzeros, min(x) AS min, max(x) AS max
FROM (SELECT unnest(features) AS x, unnest(generate_series(1, len(features))) AS pos
      FROM feature_points WHERE features IS NOT NULL)
GROUP BY pos"""


def feature_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """n and the Pearson correlation of dimensions 0 and 1."""
    v = F.col("features")
    return stats.corr_pair(_points(spark, base_dir), v[0], v[1])


FEATURE_PAIR_CORRELATION_SQL = """
SELECT count(*) AS n, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS corr
FROM (SELECT features[1] AS x, features[2] AS y FROM feature_points WHERE features IS NOT NULL)"""


def feature_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of dimensions (36 rows)."""
    return stats.corr_matrix(_points(spark, base_dir), "features", FEATURE_DIMS)


FEATURE_CORRELATION_MATRIX_SQL = """
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j,
       CASE WHEN a.i = b.j THEN CASE WHEN stddev_pop(features[a.i + 1]) > 0 THEN 1.0 END
            ELSE covar_pop(features[a.i + 1], features[b.j + 1])
                 / nullif(stddev_pop(features[a.i + 1]) * stddev_pop(features[b.j + 1]), 0) END AS corr
FROM feature_points, range(6) a(i), range(6) b(j)
WHERE features IS NOT NULL
GROUP BY a.i, b.j"""


def feature_spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of dimensions (36 rows)."""
    return stats.spearman_matrix(_points(spark, base_dir), "features", FEATURE_DIMS)


FEATURE_SPEARMAN_MATRIX_SQL = """
WITH pts AS (SELECT row_number() OVER () AS rid, features FROM feature_points WHERE features IS NOT NULL),
longf AS (SELECT rid, unnest(features) AS x, unnest(generate_series(0, len(features) - 1)) AS dim FROM pts),
ranked AS (SELECT rid, dim, (rank() OVER (PARTITION BY dim ORDER BY x)
                              + (count(*) OVER (PARTITION BY dim, x) - 1) / 2.0) AS r FROM longf)
SELECT CAST(a.dim AS INTEGER) AS i, CAST(b.dim AS INTEGER) AS j,
       CASE WHEN a.dim = b.dim THEN CASE WHEN stddev_pop(a.r) > 0 THEN 1.0 END
            ELSE covar_pop(a.r, b.r) / nullif(stddev_pop(a.r) * stddev_pop(b.r), 0) END AS corr
FROM ranked a JOIN ranked b ON a.rid = b.rid
GROUP BY a.dim, b.dim"""


def label_goodness_of_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test that labels 0, 1 and 2 are equally frequent (null labels dropped)."""
    points = tables.feature_points(spark, base_dir).where(F.col("label").isNotNull())
    return stats.chisq_goodness_of_fit(points, F.col("label"), LABELS)


# With two degrees of freedom the chi-square upper tail is exp(-x / 2).
LABEL_GOODNESS_OF_FIT_SQL = """
WITH o AS (SELECT count(*) FILTER (WHERE label = 0) AS o0, count(*) FILTER (WHERE label = 1) AS o1,
                  count(*) FILTER (WHERE label = 2) AS o2 FROM feature_points WHERE label IS NOT NULL),
s AS (SELECT ((o0 - e) ^ 2 + (o1 - e) ^ 2 + (o2 - e) ^ 2) / e AS statistic
      FROM (SELECT *, (o0 + o1 + o2) / 3.0 AS e FROM o))
SELECT statistic, 2 AS dof, exp(-statistic / 2) AS p_value FROM s"""


def rating_year_independence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson independence test of star value against the UTC year of the rating."""
    r = rated(tables.ratings(spark, base_dir))
    cells = r.groupBy("rating", utc_year(F.col("ts")).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    return stats.chisq_independence(cells, [], "rating", "year", "n")


def rating_file_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incoming file with a valid line: chi-square test of its star values against those of the history.

    Probabilities below 1e-12 are given as 0. Every delivery is tested by itself, also a repeated one.
    """
    history = rated(tables.ratings(spark, base_dir)).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    shares = history.crossJoin(F.broadcast(history.agg(F.sum("n").alias("all")))).select("rating", (F.col("n") / F.col("all")).alias("share"))
    lines = valid_rating_rows(tables.rating_lines(spark, base_dir), keep=("path",))
    tests = stats.chisq_against_shares(lines.groupBy("path", "rating").agg(F.count(F.lit(1)).alias("n")), shares, "path", "rating")
    p_value = F.when(F.col("p_value") < 1e-12, F.lit(0.0)).otherwise(F.col("p_value"))
    return tests.select("path", F.col("n").alias("n_valid"), "statistic", "dof", p_value.alias("p_value"))


def _even_dof_upper_tail_sql(stat: str, dof: str) -> str:
    """Chi-square upper tail for an even number of degrees of freedom k = 2m:
    exp(-x/2) * sum_{i<m} (x/2)^i / i!, summed in log space; 1 when dof is 0."""
    return f"""CASE WHEN {dof} = 0 THEN 1.0 WHEN {dof} % 2 = 1 THEN NULL
      ELSE (SELECT sum(exp(-{stat} / 2 + i * ln(greatest({stat} / 2, 1e-300)) - lgamma(i + 1)))
            FROM range(CAST({dof} / 2 AS BIGINT)) t(i)) END"""


# Independence test from long-form counts: statistic = N * (sum O^2 / (R * C) - 1).
_INDEPENDENCE_SQL = """
rt AS (SELECT {g} r, sum(n) AS rn FROM cells GROUP BY {g} r),
ct AS (SELECT {g} c, sum(n) AS cn FROM cells GROUP BY {g} c),
tests AS (
  SELECT {tsel} sum(cells.n) AS tot, sum(cells.n * cells.n / (rt.rn * ct.cn)) AS q
  FROM cells JOIN rt ON {rjoin} JOIN ct ON {cjoin} GROUP BY {gsel2}),
shape AS (
  SELECT {gsel} (SELECT count(*) FROM rt WHERE {rsub}) AS nr, (SELECT count(*) FROM ct WHERE {csub}) AS nc
  FROM tests),
res AS (
  SELECT {gsel3} CASE WHEN (nr - 1) * (nc - 1) = 0 THEN 0.0 ELSE tot * (q - 1) END AS statistic,
         CAST((nr - 1) * (nc - 1) AS INTEGER) AS dof
  FROM tests JOIN shape ON {sjoin})"""


RATING_YEAR_INDEPENDENCE_SQL = (
    "WITH cells AS (SELECT rating AS r, year(make_timestamp(ts * 1000000)) AS c, count(*) AS n "
    "FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),"
    + _INDEPENDENCE_SQL.format(g="", gsel="", gsel2="ALL", gsel3="", tsel="", rjoin="cells.r = rt.r",
                               cjoin="cells.c = ct.c", rsub="true", csub="true", sjoin="true")
    + f"\nSELECT statistic, dof, {_even_dof_upper_tail_sql('statistic', 'dof')} AS p_value FROM res")


def feature_label_chisq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension: Pearson independence test of the dimension's distinct values against the label."""
    points = _points(spark, base_dir).where(F.col("label").isNotNull())
    long = points.select(F.posexplode("features").alias("dim", "value"), "label")
    cells = long.groupBy(F.col("dim").cast("int").alias("dim"), "value", "label").agg(
        F.count(F.lit(1)).alias("n"))
    return stats.chisq_independence(cells, ["dim"], "value", "label", "n")


FEATURE_LABEL_CHISQ_SQL = (
    "WITH longf AS (SELECT unnest(features) AS r, unnest(generate_series(0, len(features) - 1)) AS dim, "
    "label AS c FROM feature_points WHERE features IS NOT NULL AND label IS NOT NULL),"
    "\ncells AS (SELECT CAST(dim AS INTEGER) AS dim, r, c, count(*) AS n FROM longf GROUP BY 1, 2, 3),"
    + _INDEPENDENCE_SQL.format(g="dim,", gsel="dim,", gsel2="cells.dim", gsel3="tests.dim,", tsel="cells.dim,",
                               rjoin="cells.dim = rt.dim AND cells.r = rt.r",
                               cjoin="cells.dim = ct.dim AND cells.c = ct.c",
                               rsub="rt.dim = tests.dim", csub="ct.dim = tests.dim",
                               sjoin="tests.dim = shape.dim")
    + f"\nSELECT dim, statistic, dof, {_even_dof_upper_tail_sql('statistic', 'dof')} AS p_value FROM res")

