"""Parsing of incoming ``user_id::movie_id::rating::ts`` lines.

A line is valid when, after removing edge ASCII white space, splitting on
``::`` gives at least four fields (extra fields are ignored); fields 1, 2 and
4, trimmed, are signed decimal integers in 64-bit range and field 3, trimmed,
is a finite decimal number without exponent. Everything else, a byte-order
mark, ``NaN`` or a header included, is invalid and is kept with a reason so a
bad line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.parsing import is_decimal_number, is_integer, strip_ascii

PARSED_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _field(fields: Column, i: int) -> Column:
    return strip_ascii(F.get(fields, i))


def parse_rating_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``user_id, movie_id, rating, ts`` (null unless valid) and ``reason`` (null when valid)."""
    fields = F.split(strip_ascii(F.col(value_col)), "::", -1)
    staged = lines.withColumn("_f", fields)
    f1, f2, f3, f4 = (_field(F.col("_f"), i) for i in range(4))
    reason = (F.when(strip_ascii(F.col(value_col)) == "", F.lit("blank"))
              .when(F.size("_f") < 4, F.lit("too_few_fields"))
              .when(~is_integer(f1), F.lit("bad_user_id"))
              .when(~is_integer(f2), F.lit("bad_movie_id"))
              .when(~is_decimal_number(f3), F.lit("bad_rating"))
              .when(~is_integer(f4), F.lit("bad_ts")))
    valid = reason.isNull()
    return (staged
            .withColumn("reason", reason)
            .withColumn("user_id", F.when(valid, f1.try_cast("bigint")))
            .withColumn("movie_id", F.when(valid, f2.try_cast("bigint")))
            .withColumn("rating", F.when(valid, f3.try_cast("double")))
            .withColumn("ts", F.when(valid, f4.try_cast("bigint")))
            .drop("_f"))


def valid_rating_rows(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Typed rating rows of the valid lines, with the chosen source columns in front."""
    parsed = parse_rating_lines(lines)
    return parsed.where(F.col("reason").isNull()).select(*keep, *PARSED_COLUMNS)


def batch_ratings(lines: DataFrame) -> DataFrame:
    """The valid incoming lines as plain rating rows ``user_id, movie_id, rating, ts``."""
    return valid_rating_rows(lines, keep=())


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with ``path, line_no, value`` and the first failed check as ``reason``."""
    parsed = parse_rating_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
