"""Text files written by the test, read back and handed to the parsers and the word count."""

import math
from collections import Counter

import pytest

from tablelab.plans import file_jobs
from tablelab.plans.text_jobs import space_token_counts
from tablelab.sources.catalogue import catalogue
from tablelab.sources.rating_files import batch_ratings
from tablelab.sources.text_files import read_documents, read_lines


def test_lines_are_numbered_across_the_pieces_of_a_file(spark, tmp_path):
    texts = {"a.txt": "".join(f"line {n}  x\r\n" for n in range(3000)), "b.txt": "one\n\nlast without an end"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, str(tmp_path))
        found = {(r.path.rsplit("/", 1)[1], r.line_no): r.value for r in lines.collect()}
        counts = {r.word: r["count"] for r in space_token_counts(lines).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    split = {name: text.removesuffix("\n").split("\n") for name, text in texts.items()}
    assert found == {(name, n): line for name, own in split.items() for n, line in enumerate(own, 1)}
    assert counts == Counter(word for own in split.values() for line in own for word in line.split(" "))
    assert {r.path.rsplit("/", 1)[1]: r.content for r in read_documents(spark, str(tmp_path)).collect()} == texts


def test_rating_and_catalogue_files_are_parsed(spark, tmp_path):
    # Made-up deliveries; the last listing of a movie wins.
    (tmp_path / "ratings.dat").write_text("1::2::4.5::100\nbroken\n3::2::1::101\r\n")
    (tmp_path / "movies.dat").write_text("2::Old title::Drama\n2::New title::Drama|War\n")
    ratings = batch_ratings(read_lines(spark, str(tmp_path / "ratings.dat")))
    assert sorted(map(tuple, ratings.collect())) == [(1, 2, 4.5, 100), (3, 2, 1.0, 101)]
    movies = catalogue(read_lines(spark, str(tmp_path / "movies.dat")))
    assert [tuple(r) for r in movies.collect()] == [(2, "New title", ["Drama", "War"])]


def test_names_and_byte_order_marks_of_nested_files(spark, tmp_path):
    names = ["a b é.txt", "c+d%41.txt", "below/one/plain.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\ufefffirst \ufeff\nlast", encoding="utf-8")
    documents = {r.path.removeprefix(f"file:{tmp_path}/").lstrip("/"): r.content for r in read_documents(spark, str(tmp_path)).collect()}
    assert {name.rsplit("//", 1)[-1]: text for name, text in documents.items()} == dict.fromkeys(documents, "first \ufeff\nlast")
    assert {name.rsplit("/", 1)[-1] for name in documents} == {name.rsplit("/", 1)[-1] for name in names}
    assert {(r.path.rsplit("/", 1)[-1], r.line_no, r.value) for r in read_lines(spark, str(tmp_path)).collect()} == {
        (name.rsplit("/", 1)[-1], n, text) for name in names for n, text in ((1, "first \ufeff"), (2, "last"))}


def test_word_counts_are_written_as_lines(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.txt").write_text("one  two\n\n")
    (tmp_path / "in/deep/b.txt").write_text("two\r\nOne")
    counts = {r.word: r["count"] for r in file_jobs.count_words_of_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert counts == {"one": 1, "": 2, "two": 1, "two\r": 1, "One": 1}
    assert sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{tmp_path}/out").collect()) == sorted(
        f"{word}\t{count}" for word, count in counts.items())


def test_keywords_match_their_formula(spark, tmp_path):
    # Made-up documents: one without words, two equal, a word found everywhere, and ties between words.
    texts = {"a": "all red red blue", "b": "all red green green", "c": "all red green green", "d": " \n", "e": "all " + " ".join(f"w{n:02}" for n in range(30))}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    words = {name: Counter(text.split()) for name, text in texts.items()}
    expected = []
    for name, own in words.items():
        weights = {word: tf * math.log(len(texts) / sum(word in w for w in words.values())) for word, tf in own.items()}
        best = sorted(weights, key=lambda word: (-round(weights[word], 9), word))[:10]
        expected += [(name, rank, word, own[word], round(weights[word], 9)) for rank, word in enumerate(best, 1)]
    found = file_jobs.keywords_of_folder(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.rank, r.word, r.tf, round(r.weight, 9)) for r in found) == sorted(expected)


def test_weekly_chart_counts_each_rater_once_and_starts_on_monday(spark):
    monday = 1_767_571_200  # 2026-01-05 00:00 UTC
    rows = [(1, 7, monday), (1, 7, monday + 5), (2, 7, monday + 604_799), (3, 8, monday), (4, 9, monday), (1, 9, monday - 1), (1, 7, -1)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, ts long")
    movies = spark.createDataFrame([(7, "Seven")], "movie_id long, title string")
    found = sorted(map(tuple, file_jobs.weekly_chart(ratings, movies, k=2).collect()))
    assert found == [(-259_200, 1, 7, "Seven", 1), (monday - 604_800, 1, 9, None, 1), (monday, 1, 7, "Seven", 2), (monday, 2, 8, None, 1)]


def test_keywords_read_documents_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([("a", "x y x"), ("b", "y"), ("c", ""), ("d", None)], "path string, content string")
    found = {(r.path, r.word): (r["rank"], r.weight) for r in file_jobs.keywords(docs.mapInArrow(counted, docs.schema)).collect()}
    assert found == {("a", "x"): (1, pytest.approx(2 * math.log(4))), ("a", "y"): (2, pytest.approx(math.log(2))), ("b", "y"): (1, pytest.approx(math.log(2)))}
    assert read.value == 4
