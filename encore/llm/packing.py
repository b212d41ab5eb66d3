"""Packing tokenized documents into fixed-length training sequences.

Only the lengths of pieces decide how they are packed, and there are at most
``capacity`` different lengths.  So the packing is planned on the histogram of
lengths (a bounded table, whatever the corpus size), as patterns that are each
repeated for many sequences, and every piece then looks up its place from its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import threading
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

CAPACITY = 2048
RANK_BLOCKS = 256
#: Words remembered in each of two generations; those still in use move on to the newer one.
CACHED_WORDS = 450_000
DOCUMENTS_AT_ONCE = 250
WORDS_AT_ONCE = 500
IDLE_SECONDS = 3

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts, remembered per word.

    The tokenizer never joins text across a space or a line feed, so the ids of
    a text are those of its words in a row, and each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def _words(text: str) -> list[bytes]:
        """The tokenizer drops case, so words differing in it are one; only its special tokens, as ``<|...|>``, heed it."""
        data = text.encode()
        return (data if b"<|" in data else data.lower()).replace(b"\n", b" ").split(b" ")

    @staticmethod
    def _closed(word: bytes) -> bool:
        """Whether a word ends with a comma or stop that the tokenizer sets apart: what precedes it stays alnum in lower case."""
        return word.endswith((b",", b".")) and b"<" not in word and (
            word[-2:-1].isalnum() or word[:-1].decode()[-1:].lower().isalnum())

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids.  Those of ASCII letters alone are encoded many at a time: the last token of each closes it."""
        plain = [word for word in words if word.isalpha()]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            group = plain[at: at + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(group).decode()], add_special_tokens=False)[0].ids, dtype="<u4")
            data, ends = ids.tobytes(), (np.flatnonzero(self.closes[ids]) + 1) * 4
            yield from zip(group, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True)
        others = [word for word in words if not word.isalpha()]
        for word, found in zip(others, self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)):
            yield word, array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [self._words(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set().union(*words).difference(self.known)
        kept = {word: self.older[word] for word in new if word in self.older}
        self.known.update(kept)
        new.difference_update(kept)
        closed = set(filter(self._closed, new))
        new.difference_update(closed)
        new.update(word[:-1] for word in closed)
        new.update((b",", b"."))
        self.known.update(self._encoded(list(new.difference(self.known))))
        self.known.update({word: self.known[word[:-1]] + self.known[word[-1:]] for word in closed})
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


_encoders: dict[int, WordEncoder] = {}
_releases: list[threading.Timer] = []


@contextmanager
def _encoder(tokenizer_json: str) -> Iterator[WordEncoder]:
    """One encoder per Python worker, kept between tasks.

    Spark hands its workers on to later jobs, so one that gets no further task of this
    kind for ``IDLE_SECONDS`` gives the memory back."""
    while _releases:
        _releases.pop().cancel()
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    try:
        yield _encoders[key]
    finally:
        release = threading.Timer(IDLE_SECONDS, _encoders.clear)
        release.daemon = True
        release.start()
        _releases.append(release)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    A null or empty text is the end id alone.  Returns the length and the CRC-32
    of each piece; the ids themselves stay in the task."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with _encoder(tokenizer.value) as encoder:
            for batch in batches:
                for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                    part = batch.iloc[at: at + DOCUMENTS_AT_ONCE]
                    rows = [(doc, k // width, k // 4, min(width, len(ids) - k) // 4, zlib.crc32(ids[k: k + width]))
                            for doc, ids in zip(part["doc_id"].tolist(),
                                                (ids + end for ids in encoder.encode(part["text"].tolist())))
                            for k in range(0, len(ids), width)]
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInPandas(cut, PIECE_SCHEMA)


def _largest(left: np.ndarray, most: int) -> int:
    """The largest length up to ``most`` with pieces left, or 0."""
    found = np.flatnonzero(left[1: most + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _tighter_pair(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Two lengths with pieces left whose sum is the largest in ``(least, room]``."""
    lengths = np.flatnonzero(left[: room + 1])
    best, pair = least, None
    for a in lengths[::-1].tolist():
        if 2 * a <= best:
            break
        b = _largest(left, min(a, room - a)) if room > a else 0
        if b == a and left[a] < 2:
            b = _largest(left, a - 1)
        if b and a + b > best:
            best, pair = a + b, (a, b)
    return pair


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences to build, as ``(how many, {length: pieces of it in each})``.

    ``counts[n]`` pieces have length ``n``.  A sequence is filled greedily with
    the longest piece that fits; its smallest piece then gives way to two pieces
    that fill its place and the gap more tightly, while there are such."""
    left, patterns = counts.astype(np.int64).copy(), []
    while left.any():
        pattern: dict[int, int] = {}
        gap = capacity
        free = left.copy()

        def put(length: int, many: int) -> None:
            nonlocal gap
            pattern[length] = pattern.get(length, 0) + many
            free[length] -= many
            gap -= length * many
            if not pattern[length]:
                del pattern[length]

        while gap and (length := _largest(free, gap)):
            put(length, int(min(gap // length, free[length])))
        while gap and (pair := _tighter_pair(free, gap + min(pattern), min(pattern))):
            put(min(pattern), -1)
            for length in pair:
                put(length, 1)
        many = min(int(left[length]) // used for length, used in pattern.items())
        for length, used in pattern.items():
            left[length] -= many * used
        patterns.append((many, pattern))
    return patterns


def _slots(patterns: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows ``(length, first rank, pieces per sequence, first sequence, offset)``, by length and rank."""
    rows, ranks, sequence = [], {}, 0
    for many, pattern in patterns:
        offset = 0
        for length, used in sorted(pattern.items(), reverse=True):
            rows.append((length, ranks.get(length, 0), used, sequence, offset))
            ranks[length] = ranks.get(length, 0) + many * used
            offset += length * used
        sequence += many
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Sequences hold whole pieces without gaps between them; only documents longer
    than ``capacity`` are cut.  Repeated rows are packed once each, an empty table
    gives an empty result, and columns other than the id and the text are ignored."""
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BLOCKS)).cast("int")
    pieces = materialize(tokenized_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column)
                         .withColumn("block", block))
    # At most capacity x RANK_BLOCKS groups: one length may hold a third of all pieces.
    per_block = materialize(pieces.groupBy("length", "block").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan_patterns(counts, capacity)))

    before = per_block.select("length", "block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"))
    in_block = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    ranked = (pieces.withColumn("in_block", in_block).join(before, ["length", "block"])
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("before") + F.col("in_block") - 1).alias("rank")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = slots.value
        keys = table[:, 0].astype(np.float64) * 2.0**40 + table[:, 1] if len(table) else None
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            own = table[np.searchsorted(keys, length * 2.0**40 + rank, side="right") - 1]
            nth = rank - own[:, 1]
            batch["sequence_id"] = own[:, 3] + nth // own[:, 2]
            batch["offset"] = own[:, 4] + nth % own[:, 2] * length
            yield batch

    return ranked.mapInPandas(place, PLACED_SCHEMA)
