"""Jobs that start from folders of text files: word counts, a weekly movie chart and document keywords.

Files may lie in any folders below the given one, and a folder may hold deliveries that
overlap. Every job takes the folders it reads, so that it runs on new deliveries as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.windows import top_k_per_group
from tablelab.plans.text_jobs import space_token_counts
from tablelab.session import run_folder
from tablelab.sources.catalogue import catalogue
from tablelab.sources.rating_files import batch_ratings
from tablelab.sources.sinks import write_and_reload, write_text_lines
from tablelab.sources.text_files import read_documents, read_lines, read_plain_lines
from tablelab.functions.text import base_name, whitespace_tokens

WEEK_SECONDS = 7 * 86400
# The first Monday after 1970-01-01 00:00 UTC, in epoch seconds.
FIRST_MONDAY = 4 * 86400


def count_words_of_folder(spark: SparkSession, folder: str, lines_path: str | None = None) -> DataFrame:
    """word and count of every single-space token in the files of ``folder``.

    The counts are written once, and from there as text, one line per word: the word, a tab, its
    count. The text goes to ``lines_path``, or to a new folder below the shared one.
    """
    counts = write_and_reload(spark, space_token_counts(read_plain_lines(spark, folder)), "folder_word_count")
    lines = counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))
    write_text_lines(lines, "line", lines_path or run_folder(spark, "folder_word_count_text"))
    return counts


def weekly_chart(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with most raters of each week: week_start, rank, movie_id, title, n_raters.

    ``ratings`` has user_id, movie_id and ts (epoch seconds), ``movies`` movie_id and title. A week starts on
    Monday 00:00 UTC. A user counts once for a movie and week, so files that were sent
    twice change nothing. Ties go to the smaller movie_id; a movie that isn't listed has no title.
    """
    week = F.try_subtract("ts", F.pmod(F.pmod("ts", F.lit(WEEK_SECONDS)) - FIRST_MONDAY, F.lit(WEEK_SECONDS)))
    raters = (ratings.select(week.alias("week_start"), "movie_id", "user_id").where("week_start is not null").distinct()
              .groupBy("week_start", "movie_id").agg(F.count(F.lit(1)).alias("n_raters")))
    top = top_k_per_group(raters, ["week_start"], [F.desc("n_raters"), F.asc("movie_id")], k)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("week_start", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_raters"))


def chart_of_folders(spark: SparkSession, rating_folder: str, catalogue_folder: str) -> DataFrame:
    """The weekly chart of folders of ``::`` rating files and catalogue files; bad lines are left out."""
    return weekly_chart(batch_ratings(read_plain_lines(spark, rating_folder)), catalogue(read_lines(spark, catalogue_folder)))


def keywords(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that tell each document best from the others: path, rank, word, tf, df, weight.

    ``docs`` has path (unique) and content. Words are runs of characters that aren't white space.
    The weight is tf * ln(N / df), with tf the word's occurrences in the document, df the documents
    that have it and N all documents. Weights are compared after rounding to 9 decimals; ties go
    to the word that sorts first. Documents without words give no rows but count for N.
    """
    # Documents without words stay as a row without a word, so that the documents are read only once.
    terms = (docs.select("path", F.explode_outer(whitespace_tokens(F.col("content"))).alias("word"))
             .groupBy("path", "word").agg(F.count(F.lit(1)).alias("tf")))
    terms = write_and_reload(docs.sparkSession, terms, "document_terms")
    n, tf = terms.select("path").distinct().count(), terms.where("word is not null")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weighted = tf.join(df, "word").withColumn("weight", F.col("tf") * F.log(F.lit(float(n)) / F.col("df")))
    top = top_k_per_group(weighted, ["path"], [F.round("weight", 9).desc(), F.asc("word")], k)
    return top.select("path", F.col("rank").cast("int").alias("rank"), "word", "tf", "df", "weight")


def keywords_of_folder(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The keywords of each file of ``folder``, named by the last part of its path."""
    found = keywords(read_documents(spark, folder), k)
    return found.select(base_name(F.col("path")).alias("doc_id"), "rank", "word", "tf", "df", "weight")
