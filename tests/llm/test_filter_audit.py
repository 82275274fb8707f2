"""The filter audit against a direct count over every order, on small invented documents."""

import random
import re
from itertools import permutations

import pyarrow as pa

from tablelab.llm.filter_audit import filter_effects, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts(draw: random.Random) -> list[str | None]:
    """Made-up texts: empty, long, shouting, repetitive and copied ones, with all kinds of white space."""
    texts = [None, "", "", " \n", "é ж中 é", "A#", "same word " * 80, "x" * 41 + " " + "x" * 40 + "y " + "x" * 41]
    for n in range(60):
        words = ["".join(draw.choices("abcdeéж" if n % 3 else "ABcd$", k=draw.randint(1, 20))) for _ in range(draw.choice([5, 99, 100, 400]))]
        texts += [draw.choice([" ", "\n", "\x0b"]).join(words)] * draw.choice([1, 1, 3])
    draw.shuffle(texts)
    return texts


def failed(text: str) -> set[str]:
    words = WORD.findall(text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def test_measures_match_a_count_by_hand():
    texts = [text or "" for text in invented_texts(random.Random(1))]
    found = measure(pa.array(["skipped", *texts]).slice(1))
    for n, text in enumerate(texts):
        words = WORD.findall(text)
        assert [int(found[key][n]) for key in ("words", "distinct_words", "capitals", "characters", "symbols")] == [
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_every_order_matches_a_direct_count(spark, tmp_path):
    draw = random.Random(2)
    rows = [(n, text, draw.choice(["en", "de", None]), "more") for n, text in enumerate(invented_texts(draw))]
    rows.append(rows[-1])
    labels = {n: (draw.choice([0, 1, None]), draw.choice([0, 1])) for n in range(0, len(rows), 2)}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, *x) for n, x in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first = {}
    for doc_id, text, _, _ in rows:
        first.setdefault(text or "", doc_id)
    documents = [(lang or "", failed(text or "") | ({"E"} if first[text or ""] < doc_id else set()), *labels.get(doc_id, (0, 0)))
                 for doc_id, text, lang, _ in rows]
    expected, shapley = {}, {}
    for part in {d[0] for d in documents}:
        own = [d for d in documents if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = [d for d in own if name in d[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(out)
                expected[part, "".join(order), step] = [len(left), len(out), len(fails) - len(out), sum(d[1] == {name} for d in own),
                                                        sum(d[2] == 1 for d in out), sum(d[3] == 1 for d in out)]
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
             for r in filter_effects(spark, str(tmp_path)).collect()}
    assert found == {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in expected.items()}


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_effects(spark, str(tmp_path)).count() == 0
