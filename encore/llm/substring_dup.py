"""Removing long byte strings that an earlier document holds too.

All suffixes of a corpus are far more than the corpus itself, so only a cover of them
is sorted: in every string of the wanted length at least one place is sampled, chosen
by content, so that equal strings sample the same place.  The sampled suffixes are
dealt into buckets by the bytes that they begin with.  Within a bucket, suffixes that
agree over everything their sample stands for are settled by one comparison of ranks
(hashes of the whole stretch).  Only where stretches differ, at the ends of a shared
passage, are single strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.workspace import fresh_dir

LENGTH = 50
#: Bytes that decide the sampled place, and a suffix's bucket.
SEED = 22
SLICE_BYTES = 1 << 20

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BYTE = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """``base`` to the 0, 1, 2 ... modulo 2**64, at least ``size`` of them."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, dtype=np.uint8)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.add.accumulate(_BYTE[codes] * _power(_BASE, len(codes))[: len(codes)])])
        self.back = _power(pow(_BASE, -1, 2**64), len(codes) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(text, start, strings, seed, rank)``: runs of strings of ``LENGTH`` bytes that sample one place.

    ``start`` is the first string's place in its text, ``seed`` the hash of the sampled
    bytes and ``rank`` that of the whole run."""
    data = b"".join(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes, n = Hashes(data), len(data) - LENGTH + 1
    least = hashes.of(slice(0, len(data) - SEED + 1), slice(SEED, len(data) + 1))
    wanted, reach = LENGTH - SEED + 1, 1
    while 2 * reach <= wanted:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[wanted - reach: wanted - reach + n])
    ends = np.cumsum([len(text) for text in texts])
    begins = ends - np.array([len(text) for text in texts])
    first = np.zeros(n + 1, dtype=bool)
    first[1:n] = least[1:] != least[:-1]
    first[begins[begins < n]] = True
    inside = np.zeros(n + 1, dtype=np.int32)
    whole = ends - begins >= LENGTH
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - LENGTH + 1, -1)
    valid = np.cumsum(inside)[:n] > 0
    edges = np.flatnonzero(first[:n] | np.concatenate([[True], valid[1:] != valid[:-1]]))
    counts = np.diff(np.concatenate([edges, [n]]))
    edges, counts = edges[valid[edges]], counts[valid[edges]]
    text = np.searchsorted(ends, edges, side="right")
    return text, edges - begins[text], counts, least[edges], hashes.of(edges, edges + counts + LENGTH - 1)


def _slices(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of rows with about ``SLICE_BYTES`` of text."""
    group = rows["text"].map(len).cumsum() // SLICE_BYTES
    for _, part in rows.groupby(group):
        yield part


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in _slices(batch):
            text, start, strings, seed, rank = stretches([t.encode() for t in part["text"]])
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "place": (start << 32) | strings,
                                "seed": seed.view(np.int64), "rank": rank.view(np.int64)})


def _single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each string in the open stretches of each text."""
    for batch in batches:
        for doc, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
            hashes = Hashes(text.encode())
            starts, strings = places >> 32, places & 0xFFFFFFFF
            at = np.unique(np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum()))
            yield pd.DataFrame({"doc_id": doc, "at": at, "string": hashes.of(at, at + LENGTH).view(np.int64)})


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back; its shuffle files go at once."""
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(folder)


def repeated_places(texts: DataFrame) -> DataFrame:
    """``doc_id, places``: runs of strings in ``texts(doc_id, text)`` that a document with a smaller id holds too.

    A place holds its start in the upper and its number of strings in the lower 32 bits."""
    sampled = texts.where(F.octet_length("text") >= LENGTH).mapInPandas(_sampled, "doc_id long, place long, seed long, rank long")
    same, bucket = Window.partitionBy("seed", "rank"), Window.partitionBy("seed")
    ranked = (sampled.repartition("seed").withColumn("first_doc", F.min("doc_id").over(same))
              .withColumn("mixed", F.min("rank").over(bucket) != F.max("rank").over(bucket)))
    repeated = F.col("doc_id") > F.col("first_doc")
    shared = _written(ranked.where(repeated | F.col("mixed")).select("doc_id", "place", repeated.alias("repeated")), "stretches")

    open_places = shared.where("NOT repeated").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    strings = texts.join(open_places, "doc_id").mapInPandas(_single, "doc_id long, at long, string long")
    found = _written(strings.withColumn("first_doc", F.min("doc_id").over(Window.partitionBy("string")))
                     .where("doc_id > first_doc").select("doc_id", (F.shiftleft("at", 32) + 1).alias("place")), "strings")
    return (shared.where("repeated").select("doc_id", "place").unionByName(found)
            .groupBy("doc_id").agg(F.collect_set("place").alias("places")))


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256`` per row of ``docs``.

    Every byte inside a string of ``LENGTH`` bytes that also begins in a document with a
    smaller id goes; ``kept`` holds the rest.  Null texts count as empty, shorter ones stay
    whole, and so do rows without an id.  Repeated rows of one id don't shorten each other."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long, kept_sha256 string")
    def cut(column: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(column, found):
            data = text.encode()
            removed = np.zeros(len(data) + 1, dtype=np.int32)
            if places is not None:
                np.add.at(removed, places >> 32, 1)
                np.add.at(removed, (places >> 32) + (places & 0xFFFFFFFF) + LENGTH - 1, -1)
            gone = np.cumsum(removed)[:-1] > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if gone.any() else data
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((kept, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans", "kept_sha256"])

    joined = texts.join(repeated_places(texts.where("doc_id IS NOT NULL")), "doc_id", "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "places").alias("c")).select(
        "doc_id", "c.kept", "n_bytes", "c.n_removed", "c.n_spans", "c.kept_sha256")
