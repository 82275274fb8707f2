"""Parsing of ``movie_id::title::Genre|Genre`` catalogue lines.

After edge ASCII white space is removed a line is split on ``::``. It is valid
when it has at least two fields and field 1, trimmed, is a decimal integer.
The title is field 2 unchanged (a title containing ``::`` is therefore cut
there), and the genres are field 3 split on ``|``; ``(unknown)`` or a missing
field 3 means no genres. When an id is listed more than once, the line that
comes last in ``(path, line_no)`` order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.parsing import is_integer, strip_ascii

UNKNOWN_GENRE = "(unknown)"

# The catalogue in SQL: the last valid line of each movie id in (path, line_no) order.
CATALOGUE_CTE = r"""
cat_split AS (
  SELECT path, line_no, value,
         string_split(regexp_replace(value, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g'), '::') AS f
  FROM movie_lines),
cat_valid AS (
  SELECT path, line_no, CAST(trim_id AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genre_field FROM (
    SELECT *, regexp_replace(f[1], '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS trim_id FROM cat_split)
  WHERE len(f) >= 2 AND regexp_full_match(trim_id, '[+-]?[0-9]+') AND TRY_CAST(trim_id AS BIGINT) IS NOT NULL),
catalogue AS (
  SELECT movie_id, title, genre_field,
         CASE WHEN genre_field IS NULL OR genre_field = '(unknown)' THEN []::VARCHAR[]
              ELSE string_split(genre_field, '|') END AS genres
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) AS rn
        FROM cat_valid) WHERE rn = 1)"""


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, ``reason``, ``movie_id``, ``title`` and raw ``genre_field``."""
    fields = F.split(strip_ascii(F.col("value")), "::", -1)
    staged = lines.withColumn("_f", fields)
    id_text = strip_ascii(F.get(F.col("_f"), 0))
    reason = (F.when(strip_ascii(F.col("value")) == "", F.lit("blank"))
              .when(F.size("_f") < 2, F.lit("too_few_fields"))
              .when(~is_integer(id_text), F.lit("bad_movie_id")))
    valid = reason.isNull()
    return (staged
            .withColumn("reason", reason)
            .withColumn("movie_id", F.when(valid, id_text.try_cast("bigint")))
            .withColumn("title", F.when(valid, F.get(F.col("_f"), 1)))
            .withColumn("genre_field", F.when(valid, F.get(F.col("_f"), 2)))
            .drop("_f"))


def valid_catalogue_lines(lines: DataFrame) -> DataFrame:
    """All valid lines, repeated ids included: path, line_no, movie_id, title, genre_field."""
    return (parse_catalogue_lines(lines).where(F.col("reason").isNull())
            .select("path", "line_no", "movie_id", "title", "genre_field"))


def genre_list(genre_field) -> F.Column:
    """Genres of field 3 in listed order; empty when absent or ``(unknown)``."""
    g = F.col(genre_field) if isinstance(genre_field, str) else genre_field
    return (F.when(g.isNull() | (g == UNKNOWN_GENRE), F.array().cast("array<string>"))
            .otherwise(F.split(g, r"\|", -1)))


def catalogue(lines: DataFrame) -> DataFrame:
    """One row per movie: ``movie_id, title, genres``; the last listing of an id wins.

    ``max_by`` over ``(path, line_no)`` is a partial aggregate, so a movie
    listed many times never gathers its lines in one place.
    """
    valid = valid_catalogue_lines(lines)
    latest = (valid.groupBy("movie_id")
              .agg(F.max_by(F.struct("title", "genre_field"), F.struct("path", "line_no")).alias("w")))
    return latest.select("movie_id", F.col("w.title").alias("title"),
                         genre_list(F.col("w.genre_field")).alias("genres"))


def catalogue_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid catalogue lines with path, line_no, raw value and reason."""
    return (parse_catalogue_lines(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "value", "reason"))


def repeated_listing_count(lines: DataFrame) -> DataFrame:
    """One row: how many movie ids are listed on more than one valid line."""
    per_id = valid_catalogue_lines(lines).groupBy("movie_id").count()
    return per_id.agg(F.count_if(F.col("count") > 1).alias("n_repeated_ids"))
