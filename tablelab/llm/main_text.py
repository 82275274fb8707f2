"""Extraction of the main text of web pages.

Markup tells the article and much of what surrounds it. What it doesn't tell is decided per
host: the words outside of articles are laid end to end, a suffix array finds long runs that
occur on two pages or more, and unmarked blocks that such runs cover are boilerplate. Blocks
too short for a run are boilerplate if most pages of the host have them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.fm_index import suffix_array
from tablelab.llm.graph import IdFilter, read_table, stored
from tablelab.llm.groups import sorted_groups
from tablelab.llm.scan import grams, signed, slices

RUN_WORDS = 6
# A host of more pages is cut into parts; runs that repeat only between parts are found by their hashes.
HOST_PAGES = 2000
# A block of fewer words than a run is boilerplate on this many pages, if they are half of the host's.
SHORT_BLOCK_PAGES = 3

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>|<[!?][^>]*>|([^<]+|<)""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object"}
# Elements that surround the article.
AROUND = {"nav", "footer", "aside", "form", "header", "menu", "dialog", "button", "select", "head"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "td", "th"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that mark notices, adverts, comments and other surroundings.
AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav|navigation|navbar"
    r"|footer|comments?|respond|related|share|sharing|social|newsletter|subscribe|breadcrumbs?|popup|modal)(?=$|[\s_-])", re.I)

# Names like "has-sidebar" or "comments-open" tell the state of an element, which may well hold the article.
STATE_NAME = re.compile(r"^(?:has|no|not|with|without|is|show|hide)[_-]|[_-](?:open|closed|enabled|disabled|on|off|active|visible|hidden)$", re.I)


def named_surroundings(attributes: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article."""
    names = (name for value in ATTRIBUTE.findall(attributes) for name in value.strip("\"'").split())
    return any(AROUND_NAME.search(name) and not STATE_NAME.search(name) for name in names)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(text, part) of each block in page order; part is "article", "around" or "open"."""
    blocks, words = [], []
    around = article = None  # the open element of each kind and how many of its name are open
    by_name = False  # whether only its name says that the open element surrounds the article

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((text, "around" if around else "article" if article else "open"))

    at = 0
    while at < len(page):
        token = TOKEN.match(page, at)
        if not token:
            words.append(page[at])
            at += 1
            continue
        at = token.end()
        closing, name, attributes, text = token.groups()
        if text:
            words.append(text)
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            flush()
        elif name in ("br", "td", "th"):
            words.append(" ")
        if name in EMPTY:
            continue
        change = -1 if closing else 1
        if around and by_name and name == "main" and not closing:
            # Whatever it is called, an element that holds the main part doesn't surround it.
            around = None
        if around:
            if name == around[0]:
                around = (name, around[1] + change) if around[1] + change else None
            continue
        if not closing:
            tagged = name in AROUND and not (name == "header" and article)
            if tagged or name not in ("html", "body", "main") and named_surroundings(attributes):
                flush()
                around, by_name = (name, 1), not tagged
                continue
        if article and name == article[0]:
            article = (name, article[1] + change) if article[1] + change else None
        elif not article and name in ARTICLE and not closing:
            article = (name, 1)
    flush()
    return blocks


def repeated_words(pages: np.ndarray, words: np.ndarray, run: int) -> np.ndarray:
    """Which words lie in ``run`` consecutive ones that occur on two pages or more.

    ``words`` holds numbers from 0, and between blocks a number that occurs only once.
    """
    order = suffix_array(words)
    padded = np.append(words, np.full(run, -1))
    same = np.ones(len(order) - 1, dtype=bool)
    for k in range(run):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    group = np.cumsum(np.append(0, ~same))
    first = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    last = np.full(group[-1] + 1, -1)
    np.minimum.at(first, group, pages[order])
    np.maximum.at(last, group, pages[order])
    starts = order[(first < last)[group]]
    change = np.zeros(len(padded) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + run, -1)
    return np.cumsum(change)[:len(words)] > 0


def runs_by_block(words: np.ndarray, ends: np.ndarray, owner: np.ndarray, covered: np.ndarray,
                  vocabulary: list[str]) -> tuple[list[np.ndarray], ...]:
    """For each block: its uncovered words, where runs with such words start, their hashes, and the runs first met in it.

    ``words`` holds places in ``vocabulary``, and anything at the ``ends`` of blocks; ``owner`` is each word's block.
    """
    digests = b"".join(hashlib.blake2b(word.encode(), digest_size=8).digest() for word in vocabulary)
    hashes = np.frombuffer(digests, dtype=np.uint64)[np.where(ends, 0, words)]
    runs = signed(grams(hashes, RUN_WORDS))
    after = np.append(0, np.cumsum(ends)), np.append(0, np.cumsum(~covered))
    inside, new = (count[RUN_WORDS:] - count[:-RUN_WORDS] for count in after)
    starts = np.flatnonzero(inside == 0)
    first = np.sort(starts[np.unique(runs[starts], return_index=True)[1]])
    starts = starts[new[starts] > 0]
    begins = np.flatnonzero(np.diff(owner, prepend=-1))

    def split(at: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.searchsorted(at, begins[1:]))

    gaps = np.flatnonzero(~covered)
    return (split(gaps, gaps - begins[owner[gaps]]), split(starts, starts - begins[owner[starts]]),
            split(starts, runs[starts]), split(first, runs[first]))


def repeated_between_parts(found: DataFrame) -> DataFrame:
    """The blocks (page_id, block) of ``found`` whose gaps are covered by runs that other parts of the host have too."""
    shared = (found.select("host", F.explode("firsts").alias("run")).groupBy("host", "run")
              .agg(F.count("*").alias("parts")).where("parts > 1").select("host", "run"))
    open_blocks = found.where("size(gaps) > 0")
    met = (open_blocks.select("host", "page_id", "block", F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("runs").alias("run"))))
           .join(shared, ["host", "run"]).groupBy("page_id", "block").agg(F.collect_list("start").alias("met")))
    covered = F.flatten(F.transform("met", lambda start: F.sequence(start, start + RUN_WORDS - 1)))
    return (open_blocks.select("page_id", "block", "gaps").join(met, ["page_id", "block"])
            .where(F.size(F.array_except("gaps", covered)) == 0).select("page_id", "block"))


def short_boilerplate(rows: DataFrame) -> DataFrame:
    """The unmarked blocks (page_id, block) of fewer words than a run that at least half of the host's pages have."""
    short = rows.where(F.size(F.split("text", " ")) < RUN_WORDS)
    known = rows.select("host", "page_id").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    common = (short.select("host", "text", "page_id").distinct().groupBy("host", "text").agg(F.count("*").alias("having"))
              .where(F.col("having") >= SHORT_BLOCK_PAGES).join(known, "host").where("2 * having >= pages").select("host", "text"))
    return short.where("unsure").join(common, ["host", "text"]).select("page_id", "block")


def host_boilerplate(pages: DataFrame) -> DataFrame:
    """Per page without a marked article, the numbers of its unmarked blocks that its host repeats."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for page_id, host, page in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(2), batch.column(1))),
                                           strict=True):
                blocks = page_blocks(page)
                unsure = all(part != "article" for _, part in blocks)
                out += [(host, page_id, k, unsure and part == "open", text)
                        for k, (text, part) in enumerate(blocks) if part != "article"]
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)],
                                      names=["host", "page_id", "block", "unsure", "text"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            page_ids, blocks, unsure, texts = (group.column(k).to_pylist() for k in range(2, 6))
            if not any(unsure):
                continue
            number: dict[str, int] = {}
            words, owner = [], []
            for row, text in enumerate(texts):
                own = [number.setdefault(w, len(number)) for w in text.split()]
                words += [*own, -1]
                owner += [row] * (len(own) + 1)
            words, owner = np.array(words), np.array(owner)
            ends = words == -1
            words[ends] = len(number) + np.arange(ends.sum())
            covered = repeated_words(np.unique(np.array(page_ids), return_inverse=True)[1][owner], words, RUN_WORDS) | ends
            whole = np.logical_and.reduceat(covered, np.flatnonzero(np.diff(owner, prepend=-1)))
            long = [unsure[k] and len(text.split()) >= RUN_WORDS for k, text in enumerate(texts)]
            host = group.column(0)[0].as_py()
            found = [(host, page_ids[k], blocks[k], [], [], [], []) for k in np.flatnonzero(whole) if long[k]]
            if group.column(6)[0].as_py() and len(words) > RUN_WORDS:
                found = []
                for k, (gaps, starts, runs, firsts) in enumerate(zip(*runs_by_block(words, ends, owner, covered, list(number)), strict=True)):
                    if long[k]:
                        found.append((host, page_ids[k], blocks[k], gaps, starts, runs, firsts))
                    elif len(firsts):
                        found.append((host, page_ids[k], blocks[k], None, None, None, firsts))
            if found:
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    names = ["host", "page_id", "block", "gaps", "starts", "runs", "firsts"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 4]
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = stored(pages.select("page_id", "html", host.alias("host"))
                  .mapInArrow(surroundings, "host string, page_id long, block long, unsure boolean, text string"), "surroundings")
    parts = rows.groupBy("host").agg(F.ceil(F.approx_count_distinct("page_id") / HOST_PAGES).alias("parts"),
                                     F.max("unsure").alias("any")).where("any").drop("any")
    rows = rows.join(parts, "host")
    found = stored(rows.select("host", F.expr("pmod(xxhash64(page_id), parts)").alias("part"), "page_id", "block", "unsure", "text",
                               (F.col("parts") > 1).alias("divided"))
                   .repartition("host", "part").sortWithinPartitions("host", "part", "page_id", "block")
                   .mapInArrow(repeated, "host string, page_id long, block long, gaps array<long>, starts array<long>, "
                                         "runs array<long>, firsts array<long>"), "host-runs")
    drop = (found.where("size(gaps) = 0").select("page_id", "block")
            .union(repeated_between_parts(found)).union(short_boilerplate(rows)))
    return drop.groupBy("page_id").agg(F.collect_set("block").alias("drop"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page: page_id, url and text.

    ``pages`` needs an integer page_id, url and html; other columns are ignored. If a page
    marks its article, the text is what that holds, less adverts, comments and the like; else
    it is all that is neither marked as surroundings nor repeated on other pages of the host.
    White space in a block becomes one space, and two line feeds join the blocks. A null, empty
    or textless page has an empty text. Pages without an id take no part in finding repeats.
    An unmarked block of fewer than six words counts as repeated if at least three pages, and half of the host's, have it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("html", F.lit("")).alias("html"), "url")
    dropped = stored(host_boilerplate(pages.where("page_id is not null")), "host-boilerplate")
    maybe, rest = IdFilter(dropped.select("page_id")).split(pages, "page_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for page, drop in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                blocks = page_blocks(page)
                marked = any(part == "article" for _, part in blocks)
                texts.append("\n\n".join(text for k, (text, part) in enumerate(blocks)
                                         if part == ("article" if marked else "open") and k not in (drop or ())))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    marked = maybe.join(dropped, "page_id", "left").select("page_id", "html", "url", "drop")
    untouched = rest.withColumn("drop", F.lit(None).cast("array<long>"))
    return marked.union(untouched).mapInArrow(extract, "page_id long, url string, text string")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's article and its length in characters."""
    found = main_text(read_table(spark, base_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
