"""Text jobs: single-space word counts, a word-to-documents inverted index and its lookups.

Two tokenisations are used, each chosen by the job that needs it:

* word counts split a line on the space character U+0020 only, so empty
  tokens (blank lines, double and edge spaces) are counted as tokens;
* the inverted index takes maximal runs of non White_Space characters.

Counting explodes tokens and aggregates with a partial (map-side) count, so
a very frequent token such as the empty one reaches the shuffle as one row
per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import NON_SPACE_RUN, base_name, space_tokens, whitespace_tokens
from tablelab.operators import windows
from tablelab.session import run_folder
from tablelab.sources import tables
from tablelab.sources.sinks import write_and_reload, write_text_lines


def space_token_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """word, count: occurrences of every single-space token of ``column``."""
    tokens = lines.select(F.explode(space_tokens(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every single-space token of the text lines and write the counts as a table."""
    counts = space_token_counts(tables.text_lines(spark, base_dir))
    return write_and_reload(spark, counts, "word_count")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word"""


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent single-space tokens, ties by code-point order, ranked 1..k."""
    counts = space_token_counts(tables.text_lines(spark, base_dir))
    return (windows.top_k_global(counts, [F.col("count").desc(), F.col("word").asc()], k, "rank")
            .select(F.col("rank").cast("int").alias("rank"), "word", "count"))


TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word)
QUALIFY rank <= 100"""


def word_count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-space token counts over whole documents split into lines at LF (CR kept)."""
    docs = tables.text_files(spark, base_dir)
    lines = docs.select(F.explode(F.split(F.col("content"), "\n", -1)).alias("value"))
    return space_token_counts(lines)


WORD_COUNT_DOCUMENTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM (SELECT unnest(string_split(content, chr(10))) AS line FROM text_files))
GROUP BY word"""


def document_term_frequency(docs: DataFrame) -> DataFrame:
    """word, doc_id, tf for every White_Space-delimited token of every document."""
    tokens = docs.select(base_name(F.col("path")).alias("doc_id"),
                         F.explode(whitespace_tokens(F.col("content"))).alias("word"))
    return tokens.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token in each document (the long form of the index)."""
    return document_term_frequency(tables.text_files(spark, base_dir)).select("word", "doc_id", "tf")


_TF_CTE = f"""
tokens AS (
  SELECT regexp_extract(path, '[^/]*$') AS doc_id,
         unnest(regexp_extract_all(content, '{NON_SPACE_RUN}')) AS word
  FROM text_files),
tf AS (SELECT word, doc_id, count(*) AS tf FROM tokens GROUP BY word, doc_id)"""

TERM_FREQUENCY_SQL = f"WITH {_TF_CTE} SELECT word, doc_id, tf FROM tf"


def postings(tf: DataFrame) -> DataFrame:
    """word, postings: every (doc_id, tf) of a word, ordered by tf then doc_id."""
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("tf", "doc_id"))).alias("_p")
    ).select("word", F.transform("_p", lambda p: F.struct(p["doc_id"].alias("doc_id"),
                                                          p["tf"].alias("tf"))).alias("postings"))


def index_lines(index: DataFrame) -> DataFrame:
    """One text line per word: the word, then doc_id:tf per posting, tab separated."""
    cells = F.transform("postings", lambda p: F.concat(p["doc_id"], F.lit(":"), p["tf"].cast("string")))
    return index.select("word", F.concat_ws("\t", F.col("word"), F.array_join(cells, "\t")).alias("line"))


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the index, write it as a table and as tab-separated text lines in word order.

    The postings table is written first and read back; the text export is
    made from the written table, so the index is computed once.
    """
    tf = document_term_frequency(tables.text_files(spark, base_dir))
    index = write_and_reload(spark, postings(tf), "inverted_index")
    lines = index_lines(index).orderBy("word").select("line")
    write_text_lines(lines, "line", run_folder(spark, "inverted_index_text"))
    return index


INVERTED_INDEX_SQL = f"""WITH {_TF_CTE}
SELECT word, list({{'doc_id': doc_id, 'tf': tf}} ORDER BY tf, doc_id) AS postings
FROM tf GROUP BY word"""


def inverted_index_lookup(spark: SparkSession, base_dir: str, word: str | None = None) -> DataFrame:
    """Documents holding ``word`` (default: the corpus's most frequent token) numbered by tf, doc_id.

    The default word is found by a global top-1 over per-word totals and is
    joined in as a one-row table, so nothing is collected.
    """
    tf = document_term_frequency(tables.text_files(spark, base_dir))
    if word is None:
        totals = tf.groupBy("word").agg(F.sum("tf").alias("total"))
        chosen = windows.top_k_global(totals, [F.col("total").desc(), F.col("word").asc()], 1, "_r")
        hits = tf.join(F.broadcast(chosen.select("word")), "word", "left_semi")
    else:
        hits = tf.where(F.col("word") == F.lit(word))
    numbered = windows.gap_free_index(hits.select("doc_id", "tf"), [F.col("tf").asc(), F.col("doc_id").asc()],
                                      "idx")
    return numbered.select((F.col("idx") + 1).alias("pos"), "doc_id", "tf")


INVERTED_INDEX_LOOKUP_SQL = f"""WITH {_TF_CTE},
top AS (SELECT word FROM tf GROUP BY word ORDER BY sum(tf) DESC, word LIMIT 1)
SELECT row_number() OVER (ORDER BY tf, doc_id) AS pos, doc_id, tf
FROM tf WHERE word = (SELECT word FROM top)"""
