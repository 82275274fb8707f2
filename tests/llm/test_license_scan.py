"""Licence templates on invented texts: exact mandatory wording, optional and replaceable regions."""

import re

import pyarrow as pa
import pytest

from tablelab.llm.license_scan import Scanner, licensed_documents, licence_wording
from tablelab.llm.license_templates import TEMPLATES, Template

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found(templates, *texts):
    return [[(x["label"], x["start"], x["stop"]) for x in row] for row in Scanner(templates).find(pa.array(texts, pa.string()))[1]]


def test_regions_of_a_template():
    template = [Template("t", 1.0, "one [[two [[deep]]]] three {{1-3}} end [[last]]")]
    accepted = ["One, three x end", "one two three x end", "one two deep three x y z END. last"]
    refused = ["one deep three x end", "one three end", "one three a b c d end", "one two three x", "one", "", None]
    assert found(template, *accepted, *refused) == [[("t", 0, 4)], [("t", 0, 5)], [("t", 0, 9)], *[[]] * len(refused)]


def test_rows_do_not_run_into_each_other():
    assert found([Template("t", 1.0, "one two")], "one", "two one", "two", "x one two one two") == [[], [], [], [("t", 1, 3), ("t", 3, 5)]]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda t: f"{t.label}-{len(t.wording)}")
def test_each_template_accepts_its_own_wording_and_no_other(template):
    full = re.sub(r"\{\{\d+-\d+\}\}", "Somebody", template.wording.replace("[[", "").replace("]]", ""))
    least = re.sub(r"\{\{\d+-\d+\}\}", "Somebody", re.sub(r"\[\[[^\[\]]*\]\]", "", re.sub(r"\[\[[^\[\]]*\]\]", "", template.wording)))
    changed = [re.sub(r"\w+", "changed", least, count=1), least.rsplit(None, 1)[0]]
    assert [len(x) > 0 for x in found([template], full, f"Before. {least} After.", *changed)] == [True, True, False, False]


def test_licensed_documents_match_a_search_by_hand(spark, tmp_path):
    # Made-up documents.
    texts = [None, "", "mit", "MIT-License and the Apache License; MIT license", "é mit license", "émit license", "gnu General Public\nLicense v3",
             "Released under the MIT License.", "mit license " * 5000, "general public", "apache licenses"]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [(2, "mit license", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    expected = []
    for doc_id, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        places = [(at, label) for at in range(len(words)) for label, phrase in phrases.items() if words[at:at + len(phrase)] == phrase]
        expected.append((doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                         ",".join(sorted({label for _, label in places}))))
    result = licensed_documents(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:6] for r in result) == sorted(expected)
    assert {r.doc_id: (r.labels, r.score) for r in result if r.doc_id in (1, 7)} == {1: ("", 0.0), 7: ("mit,mit-notice", 0.9)}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in result)


def test_no_documents_and_no_templates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licence_wording(none).count() == 0
    assert licence_wording(spark.createDataFrame([(1, "mit license")], "doc_id int, text string"), []).first().found == []
