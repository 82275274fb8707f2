"""Packing of tokenised documents into training sequences of a fixed length, by minimum bin slack.

Each document is cut into full sequences and one remainder. Remainders are dealt into
groups, and a group's windows are filled one after the other: the longest remainder left
goes in first, then subset sums over the lengths still in stock, held as the bits of one
integer, show the multiset that comes closest to filling the rest.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import read_table, stored
from tablelab.llm.groups import sorted_groups
from tablelab.llm.scan import slices

GROUP_ROWS = 16_384
KNOWN_WORDS = 500_000
SLICE_BYTES = 4 << 20
END_ID = np.uint32(0).tobytes()


class TextEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, with the ids of each word kept for reuse.

    Byte-level BPE never joins a space to the word before it, so the ids of a text are those
    of its first word and of " " + word for each further one. That fails only where a word
    is empty or ends in other white space; such a text is encoded as a whole, and so is one that
    holds a special token of the vocabulary, which has an id of its own.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes | None] = {}

    def plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known in one go; forget the others first if there are too many."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        regular = [w for w in new if w and not w[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        if regular:
            joined = self.tokenizer.encode_batch_fast([" " + " ".join(regular)], add_special_tokens=False)
            ids = np.array(joined[0].ids, dtype="<u4")
            cuts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(regular, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [[] if any(token in text for token in self.special) else text.split(" ") for text in texts]
        self.learn(set().union(*split))
        out = []
        for text, words in zip(texts, split, strict=True):
            if not words:
                out.append(self.plain(text).tobytes())
                continue
            ids = list(map(self.known.__getitem__, words))
            ids[0] = None if words[0][-1:].isspace() else self.plain(words[0]).tobytes()
            out.append(self.plain(text).tobytes() if None in ids else b"".join(ids))
        return out


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """Each document's ids cut at multiples of ``capacity``, with a checksum of each piece.

    A worker keeps the encoder, with the words it knows, in the broadcast dictionary for its next tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get("encoder") or shared.value.setdefault("encoder", TextEncoder(shared.value["tokenizer"]))
        for batch in slices(batches, limit=SLICE_BYTES):
            rows = []
            encoded = encoder.encode(batch.column(1).fill_null("").to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += END_ID
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def closest_fill(stock: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length, from ``stock``, come closest to filling ``room``.

    Bit s of ``reach`` says that some choice adds up to s. Counts are split into powers of
    two, and the sums reachable before each step are kept to trace the choice back.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in stock if x <= room), reverse=True):
        left, copies = min(stock[length], room // length), 1
        while left and not reach >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << (length * copies) & full
            left, copies = left - copies, copies * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its place there, for pieces no longer than ``capacity``."""
    waiting = defaultdict(list)
    for row in range(len(lengths) - 1, -1, -1):
        waiting[int(lengths[row])].append(row)
    stock = {length: len(rows) for length, rows in waiting.items()}
    window, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while stock:
        first = max(stock)
        stock[first] -= 1
        chosen = closest_fill({k: v for k, v in stock.items() if v}, capacity - first)
        stock[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        for _ in range(min(stock[length] // copies for length, copies in chosen.items())):
            at = 0
            for length, copies in chosen.items():
                for _ in range(copies):
                    row = waiting[length].pop()
                    window[row], offset[row] = number, at
                    at += length
                stock[length] -= copies
            number += 1
        stock = {length: count for length, count in stock.items() if count}
    return window, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` token ids.

    ``docs`` needs doc_id and text; other columns are ignored. A document is its text's ids
    from the byte-level tokenizer file and then id 0, so a null or empty text is that one id.
    Returns one row per piece: doc_id, start (ids before it in its document), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset (its place in that sequence). A repeated row is packed as often as it occurs.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = stored(token_pieces(docs, file.read(), capacity), "token-pieces")
    full = (pieces.where(F.col("length") == capacity)
            .withColumns({"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")}))
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // GROUP_ROWS))
    columns = pieces.columns
    names = [*columns, "sequence_id", "offset"]
    dealt = (rest.select(F.expr(f"pmod(xxhash64(doc_id, ids_crc32), {groups})").alias("group"), *columns)
             .repartition(groups, "group").sortWithinPartitions("group", *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            window, offset = fill_windows(group.column(3).to_numpy(), capacity)
            number = ((group.column(0).to_numpy() << 32) + window) * 2 + 1
            yield pa.record_batch([*group.columns[1:], pa.array(number), pa.array(offset)], names=names)

    return full.unionByName(dealt.mapInArrow(run, full.schema))


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids of the byte-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, base_dir, "documents", "doc_id", "text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
