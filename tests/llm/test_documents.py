"""Operators on documents against brute-force versions, on small invented texts."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from tablelab.llm import decontaminate, graph, line_dedup, ngram_join, packing, repeats, toxicity
from tablelab.llm.fm_index import FMIndex
from tablelab.llm.scan import mix

SCHEMA = "doc_id long, text string, root string, key string, items string"


def invented_texts() -> list[tuple]:
    """Made-up texts with near copies, shared passages, repeats, nulls, blanks and one long text."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefghiéж", k=draw.randint(2, 9))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    texts = [None, "", "  \n\t ", "one", "one", "Two words", "two WORDS"]
    for n in range(25):
        words = draw.choices(vocabulary, k=draw.choice([8, 60, 200]))
        text = "\n".join(" ".join(words[k:k + 20]) for k in range(0, len(words), 20))
        texts += [text, text] if n % 5 == 0 else [text]
        for edits in range(n % 4):
            copy = text.split(" ")
            for _ in range(edits + 1):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
        if n % 3 == 0:
            texts.append(f"{draw.choice(vocabulary)} {passage} {draw.choice(vocabulary)}")
    texts.append(" ".join(draw.choices(vocabulary, k=20_000)))
    draw.shuffle(texts)
    return [(n * 3 + 1, text, "x", "y", "z") for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "a row without an id", "x", "y", "z")], SCHEMA).repartition(3).cache()


def components(nodes, linked):
    """Smallest node reached from each, by trying every pair."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if top(a) != top(b) and linked(a, b):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {n: top(n) for n in nodes}


def test_connected_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + [(k, k + 1) for k in range(300, 340)]
    found = graph.connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    nodes = sorted({n for link in links if link[0] != link[1] for n in link})
    edges = {frozenset(link) for link in links}
    expected = components(nodes, lambda a, b: frozenset((a, b)) in edges)
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_ngram_components(docs, rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    def linked(a, b):
        return bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])

    expected = components(sorted(sets), linked)
    found = ngram_join.ngram_components(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id} == {
        n: (len(sets[n]), root) for n, root in expected.items()}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_benchmark_items_keep_the_type_of_their_ids(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id int, text string")
    found = decontaminate.benchmark_hits(docs, items)
    assert found.schema["item_ids"].dataType.simpleString() == "array<int>"
    assert {r.doc_id: r.item_ids for r in found.collect()} == {1: [7], 2: []}


def test_tiles_find_links_that_no_pivot_shows():
    base = np.arange(100, dtype=np.uint64) * np.uint64(7919)
    sets = [np.sort(mix(np.concatenate([base[k:], base[:k] + np.uint64(1)]))) for k in (0, 4, 8, 60)]
    pairs = set(ngram_join.tile_pairs(np.arange(4), np.full(4, 100), np.arange(4), np.ones(4, bool), np.zeros(4, int),
                                      [ngram_join.bitmap(x) for x in sets], 90))
    assert {(0, 1), (1, 2)} <= pairs and not any(3 in pair for pair in pairs)


def test_line_dedup_keeps_one_line_of_each_group(spark):
    draw, rows = random.Random(9), []
    vocabulary = ["".join(draw.choices("abcdefghiéж", k=draw.randint(3, 9))) for _ in range(300)]
    lines = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(30)] + ["", " ", "ok", "OK", "tiny"]
    for doc_id in range(1, 80):
        own = draw.choices(lines, k=draw.randint(0, 6))
        own = [x[:150] + "q" + x[150:] if draw.random() < 0.3 else x for x in own]
        rows.append((doc_id, "\n".join(own) if doc_id % 9 else None, "x", "y", "z"))
    docs = spark.createDataFrame([*rows, (None, lines[0], "x", "y", "z")], SCHEMA).repartition(3)
    first = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                first.setdefault(line, doc_id)
    lines = sorted(first)
    shingles = {x: {x.lower()[k:k + 5] for k in range(len(x) - 4)} for x in lines}
    group = components(lines, lambda a, b: 100 * len(shingles[a] & shingles[b]) >= 80 * max(1, len(shingles[a] | shingles[b])))
    keeper = {}
    for line in lines:
        keeper[group[line]] = min(keeper.get(group[line], 10**9), first[line])
    expected = {}
    for doc_id, text, *_ in rows:
        kept, done = [], set()
        for line in (text or "").split("\n"):
            if not line.strip() or (keeper[group[line]] == doc_id and group[line] not in done):
                kept.append(line)
            done.add(group.get(line))
        expected[doc_id] = None if text is None else "\n".join(kept)
    found = line_dedup.without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found if r.doc_id} == expected
    assert all((r.root, r.key, r.items) == ("x", "y", "z") for r in found)


@pytest.mark.parametrize("part_lines", [2048, 5])
def test_line_dedup_follows_a_chain_of_similar_lines(spark, monkeypatch, part_lines):
    monkeypatch.setattr(line_dedup, "PART_LINES", part_lines)
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(300)]
    chain = [" ".join(words[2 * k:2 * k + 60]) for k in range(100)]
    docs = spark.createDataFrame([*enumerate(chain), (200, "another line altogether")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs.repartition(4)).collect()}
    assert {doc_id for doc_id, text in found.items() if text} == {0, 200}


def test_line_dedup_sees_one_changed_character_and_replaces_its_own_columns(spark):
    line = "Please read the notice on the door before you come inside."
    docs = spark.createDataFrame([(1, line, "x"), (2, line.replace("door", "doer"), "y"), (2, "another text", "z"),
                                  (3, "Quite a different line.", None)], "doc_id long, text string, n_lines string")
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found.collect()) == [
        (1, line, 0), (2, "", 1), (2, "another text", 0), (3, "Quite a different line.", 0)]


@pytest.mark.parametrize("bucket_rows", [8192, 2])
def test_repeated_windows_are_cut(docs, rows, bucket_rows):
    window, first, expected = 20, {}, {}
    words = {doc_id: (text or "").encode().split() for doc_id, text, *_ in rows}
    for doc_id in sorted(words):
        for k in range(len(words[doc_id]) - window + 1):
            first.setdefault(tuple(words[doc_id][k:k + window]), doc_id)
    for doc_id, own in words.items():
        gone = {n for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < doc_id for n in range(k, k + window)}
        expected[doc_id] = (len(own), len(gone), b" ".join(w for n, w in enumerate(own) if n not in gone).decode())
    found = repeats.without_repeats(docs, window, bucket_rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found if r.doc_id} == expected


def test_benchmark_hits_and_removal(spark, docs, rows):
    sources = [text for _, text, *_ in rows if text and len(text.split()) > 50]
    items = [(1, " ".join(sources[0].split()[5:30])), (2, "TWO words"), (3, None), (4, "!!"), (None, sources[1][:90]), (5, "nowhere at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))

    expected = {}
    for doc_id, text, *_ in rows:
        own, hit, names = split(text), set(), set()
        for item_id, item in items:
            words = split(item)
            size = min(10, len(words))
            windows = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()
            for k in range(len(own) - size + 1 if size else 0):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= {item_id} - {None}
        expected[doc_id] = (len(own), hit, sorted(names))
    found = decontaminate.benchmark_hits(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, {n for s in r.spans for n in range(s.start, s.stop)}, r.item_ids) for r in found if r.doc_id} == expected
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_benchmark(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        own, hit = split(text), expected[doc_id][1]
        assert split(cleaned[doc_id]) == [w for n, w in enumerate(own) if n not in hit]
        assert hit or cleaned[doc_id] == text


def test_fm_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    text = draw.integers(1, 5, 400)
    phrases = np.array([[0, 2, 3], [1, 1, 2], [4, 4, 4], [0, 0, 9]])
    number, place = FMIndex(text).find(phrases)
    expected = {(n, k) for n, p in enumerate(phrases) for k in range(400)
                if (q := p[p > 0]).tolist() == text[k:k + len(q)].tolist()}
    assert set(zip(number.tolist(), place.tolist(), strict=True)) == expected and len(number) == len(expected)


def test_packing_is_a_gapless_partition_of_all_ids(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, 256).collect()
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t, *_ in rows}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id is not None:
            part = ids[p.doc_id][p.start:p.start + p.length]
            assert (p.length, p.doc_tokens) == (len(part), len(ids[p.doc_id]))
            assert p.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
            by_doc.setdefault(p.doc_id, []).append((p.start, p.length))
    for groups, ends in ((by_doc, {d: len(x) for d, x in ids.items()}), (by_sequence, {})):
        for name, parts in groups.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == ends.get(name, at) and (groups is by_doc or at <= 256)
    assert set(by_doc) == set(ids)
    assert len(by_sequence) <= sum(p.length for p in pieces) / 256 + 3


def test_texts_with_odd_white_space_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    draw, plain = random.Random(5), Tokenizer.from_str(source)
    parts = ["a", "Bé", "1", "²", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "'s", "…", "😀", "​", " x", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(2000)]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert packing.TextEncoder(source).encode(texts) == expected


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(11)
    # Invented words stand in for insults.
    calm, rude = [f"w{k}x" for k in range(400)], ["zorgface", "blarghead", "quibnose"]
    rows = []
    for k in range(600):
        words = draw.choices(calm, k=40) + (draw.choices(rude, k=3) if k % 5 == 0 else [])
        draw.shuffle(words)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    docs = spark.createDataFrame([(d, t) for d, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows if d % 3], "doc_id long, toxic long")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    held = [(scores[d] >= 0.5) == bool(y) for d, _, y in rows if d % 3 == 0]
    assert sum(held) / len(held) > 0.98 and scores[900] == scores[901] < 0.25 and len(scores) == 602


def test_toxicity_by_many_rare_words(spark):
    draw = random.Random(5)
    # Invented words stand in for insults; each document has only two of them.
    calm, rude = ([start + "".join(draw.choices("abcdefghij", k=8)) for _ in range(200)] for start in "wz")
    rows = [(k, " ".join(draw.choices(calm, k=30) + (draw.choices(rude, k=2) if k % 2 else [])), k % 2) for k in range(3000)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows if d % 5], "doc_id long, toxic long")
    toxic = {r.doc_id for r in toxicity.toxicity_scores(docs, labels).where("score >= 0.5").collect()}
    held = [(d in toxic) == bool(y) for d, _, y in rows if d % 5 == 0]
    assert sum(held) / len(held) > 0.98


@pytest.mark.parametrize("common", [0.02, 0.3, 1])
def test_block_bounds_give_the_exact_nearest(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON", common)
    draw = np.random.default_rng(2)
    examples = [(n, terms, draw.integers(1, 5, len(terms)), n % 2)
                for n in range(300) for terms in [np.flatnonzero(draw.random(90) < np.repeat([0.5, 0.04, 0], 30))]]
    index = toxicity.ExampleIndex(examples, draw.random(90) + 1)
    dense = np.zeros((300, 90))
    for n, terms, counts, _ in examples:
        dense[n, terms] = index.vector(terms, counts)
    found = index.nearest(*(np.concatenate(x) for x in (
        [np.full(len(e[1]), e[0]) for e in examples], [e[1] for e in examples], [e[2] for e in examples])), list(range(300)), 10)
    for n, near in enumerate(found):
        scores = dense @ dense[n]
        scores[n] = 0
        assert np.allclose([s for s, _ in near], np.sort(scores)[::-1][:10], atol=1e-5)
        assert np.allclose(scores[index.ids[[k for _, k in near]]], [s for s, _ in near], atol=1e-5)


def test_labelled_examples_take_little_memory(spark):
    draw = np.random.default_rng(3)
    texts = ["".join(map(chr, draw.integers(97, 123, 3000))) for _ in range(100)]
    examples = spark.createDataFrame([(n, text, n % 2) for n, text in enumerate(texts)], "doc_id long, text string, toxic long")
    own = [{int.from_bytes(text[k:k + 5].encode(), "little") for k in range(2996)} for text in texts]
    shared = spark.sparkContext.broadcast(toxicity.Vocabulary(np.array(sorted(set().union(*own)), dtype=np.uint64)))
    toxicity.example_vectors(examples, shared)
    tracemalloc.start()
    found = toxicity.example_vectors(examples, shared)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert [(n, len(terms), toxic) for n, terms, _, toxic in found] == [(n, len(terms), n % 2) for n, terms in enumerate(own)]
    assert held < 4 * sum(map(len, own))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (ngram_join.ngram_components(empty), line_dedup.without_repeated_lines(empty), repeats.without_repeats(empty),
                   packing.pack_documents(empty, path), toxicity.toxicity_scores(empty, empty.withColumn("toxic", empty.doc_id)),
                   decontaminate.benchmark_hits(empty, empty.withColumnRenamed("doc_id", "item_id"))):
        assert result.count() == 0


def test_digest_of_kept_words(spark):
    kept = repeats.without_repeats(spark.createDataFrame([(1, " a  b\n")], "doc_id long, text string")).first()
    assert hashlib.sha256(kept.text.encode()).hexdigest() == hashlib.sha256(b"a b").hexdigest()
