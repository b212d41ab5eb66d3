"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is its runs of five words, weighing more the more often they occur in it and
the fewer documents hold them.  Samples drawn with a chance that grows with
the weight agree between two texts as often as their weighted Jaccard similarity
says.  Texts that agree in a whole band of samples are candidates, and their exact
weighted similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.sources.checkpoints import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
SAMPLES = BANDS * ROWS
#: Shingles in at least this share of all documents weigh less than the others, down to a half.
COMMON_SHARE = 0.01
#: Texts of a bucket that are compared in one piece, and slots of their outlines.
BLOCK, OUTLINE = 2000, 256

_HASH_BITS = 44
_SLOTS = 1 << 22
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * _IS_WORD
_BASE, _BASE_INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = np.random.default_rng(12).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DONORS = np.array([np.random.default_rng(1000 + k).permutation(SAMPLES) for k in range(SAMPLES)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin in ``data``, and a hash of each."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[codes]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    powers = np.full(len(codes), _BASE)
    powers[0] = 1
    sums = np.add.reduceat(_BYTE[codes] * np.multiply.accumulate(powers), starts)
    back = np.full(len(codes), _BASE_INVERSE)
    back[0] = 1
    return starts, _mixed(sums * np.multiply.accumulate(back)[starts])


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash, occurrences)`` of each text's distinct shingles, by row and hash.

    A text of fewer than five words is one shingle; one without words has none."""
    parts = [text.lower().encode("utf-8", "replace") + b" " for text in texts]
    starts, words = _word_hashes(b"".join(parts))
    ends = np.searchsorted(starts, np.cumsum([len(part) for part in parts]))
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    n = ends - begins
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    row = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(words))
    whole = at + SHINGLE_WORDS <= ends[row]
    hashes = sum(padded[k: k + len(words)] * _PLACE[k] for k in range(SHINGLE_WORDS))[whole]
    row = row[whole]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        own = begins[short, None] + np.arange(SHINGLE_WORDS)
        few = (np.where(own < ends[short, None], padded[own], 0) * _PLACE).sum(axis=1, dtype=np.uint64)
        row, hashes = np.concatenate([row, short]), np.concatenate([hashes, few])
    keys = np.sort((row.astype(np.uint64) << np.uint64(_HASH_BITS)) | (_mixed(hashes) >> np.uint64(64 - _HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64(2**_HASH_BITS - 1), counts


def _slices(texts: pd.Series, characters: int = 400_000) -> Iterator[list[str]]:
    """Runs of texts with about so many characters together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


class Weights:
    """(1 + ln occurrences) times smoothed inverse document frequency, which is 1 for uncommon shingles."""

    def __init__(self, common: dict[int, int], documents: int):
        self.hashes = np.array(sorted(common), dtype=np.uint64)
        df = np.array([common[int(h)] for h in self.hashes], dtype=float)
        self.idf = 0.5 + 0.5 * np.log(documents / np.maximum(df, 1)) / np.log(1 / COMMON_SHARE)

    def of(self, hashes: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        weights = 1 + np.log(occurrences)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            weights *= np.where(self.hashes[at] == hashes, np.minimum(self.idf[at], 1.0), 1.0)
        return weights


def signatures(texts: list[str], weights: Weights) -> np.ndarray:
    """``SAMPLES`` samples per text; zeros for a text without words.

    Each shingle competes in one slot, given by its hash.  A slot that no shingle of
    a text fell into takes the sample of another slot, in an order fixed per slot."""
    row, hashes, occurrences = shingles(texts)
    out = np.zeros((len(texts), SAMPLES), dtype=np.uint64)
    if not len(row):
        return out
    bits = [_mixed(hashes + np.uint64(k << 50)) for k in (1, 2, 3)]
    uniform = [((b >> np.uint64(s)) & np.uint64(0xFFFFFFFF)).astype(float) / 2**32 + 2**-33 for b in bits for s in (0, 32)]
    r, c, beta = -np.log(uniform[0] * uniform[1]), -np.log(uniform[2] * uniform[3]), uniform[4]
    steps = np.floor(np.log(weights.of(hashes, occurrences)) / r + beta)
    keys = np.log(c) - r * (steps - beta) - r
    slot = row * SAMPLES + ((hashes * np.uint64(SAMPLES)) >> np.uint64(_HASH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
    least = np.repeat(np.minimum.reduceat(keys, first), np.diff(np.concatenate([first, [len(slot)]])))
    won = np.flatnonzero(keys == least)
    out.reshape(-1)[slot[won]] = _mixed(hashes[won] * np.uint64(1 << 20) + steps[won].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    filled = out != 0
    open_rows = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    for donors in _DONORS.T:
        if not len(open_rows):
            break
        part = out[open_rows]
        take = ~filled[open_rows] & (part == 0) & filled[open_rows][:, donors]
        out[open_rows] = np.where(take, part[:, donors] * take, part)
        open_rows = open_rows[(out[open_rows] == 0).any(axis=1)]
    return out


def bands(texts: list[str], weights: Weights) -> np.ndarray:
    samples = signatures(texts, weights).reshape(len(texts), BANDS, ROWS)
    return _mixed((samples * _PLACE[:ROWS]).sum(axis=2, dtype=np.uint64)).astype(np.int64) * samples.any(axis=2)


def _common_shingles(texts: DataFrame, documents: int) -> dict[int, int]:
    """Document counts of the shingles in at least ``COMMON_SHARE`` of all documents.

    The first pass counts hashed slots per task.  A shingle of that share reaches it in
    at least one task, so only slots that do are counted exactly in the second pass.  The
    slots are a fixed number, and at most (shingles per document / share) shingles result."""
    def busy_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(_SLOTS, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for part in _slices(batch["text"]):
                total += np.bincount((shingles(part)[1] % _SLOTS).astype(np.int64), minlength=_SLOTS)
        yield pd.DataFrame({"slot": np.flatnonzero(total >= max(COMMON_SHARE * rows, 1))})

    slots = texts.mapInPandas(busy_slots, "slot long").distinct().toPandas()["slot"].to_numpy()
    if not len(slots):
        return {}
    busy = np.zeros(_SLOTS, dtype=bool)
    busy[slots] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(busy))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for part in _slices(batch["text"]):
                hashes = shingles(part)[1]
                found, n = np.unique(hashes[wanted[hashes % _SLOTS]], return_counts=True)
                yield pd.DataFrame({"hash": found.astype(np.int64), "n": n})

    counted = texts.mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return {row["hash"]: row["n"] for row in counted.where(F.col("n") >= max(2, COMMON_SHARE * documents)).collect()}


def weighted_similarity(a: bytes, b: bytes, weights: Weights) -> float:
    """Weighted Jaccard similarity of two packed shingle multisets."""
    (hashes_a, n_a), (hashes_b, n_b) = _unpacked(a), _unpacked(b)
    if not len(hashes_a) or not len(hashes_b):
        return 0.0
    both, at_a, at_b = np.intersect1d(hashes_a, hashes_b, assume_unique=True, return_indices=True)
    shared = weights.of(both, np.minimum(n_a[at_a], n_b[at_b])).sum()
    return float(shared / (weights.of(hashes_a, n_a).sum() + weights.of(hashes_b, n_b).sum() - shared))


def _packed(texts: list[str]) -> list[bytes]:
    """Each text's shingles with their occurrences, six bytes for a hash and two for a count."""
    row, hashes, occurrences = shingles(texts)
    both = (hashes << np.uint64(16)) | np.minimum(occurrences, 65535).astype(np.uint64)
    return [part.tobytes() for part in np.split(both, np.searchsorted(row, np.arange(1, len(texts))))]


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(packed, dtype=np.uint64)
    return both >> np.uint64(16), (both & np.uint64(65535)).astype(np.int64)


def _linked(pairs: DataFrame, profiles: DataFrame, weights, least: float) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose texts are at least that similar."""
    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([weighted_similarity(a, b, weights.value) >= least for a, b in zip(one, other)], dtype=bool)

    left = profiles.select(F.col("id").alias("a"), F.col("profile").alias("one"))
    right = profiles.select(F.col("id").alias("b"), F.col("profile").alias("other"))
    return pairs.join(left, "a").join(right, "b").where(similar("one", "other")).select("a", "b")


def _outline(packed: bytes, weights: Weights) -> bytes:
    """A text's weight, and the weight in each of ``OUTLINE`` slots as bytes of a common unit, rounded up."""
    hashes, n = _unpacked(packed)
    slots = np.bincount((hashes % np.uint64(OUTLINE)).astype(np.int64), weights=weights.of(hashes, n), minlength=OUTLINE)
    unit = np.float32(slots.max() / 254)
    return np.array([slots.sum(), unit], dtype=np.float32).tobytes() + np.ceil(slots / unit).astype(np.uint8).tobytes()


def _perhaps_similar(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Pairs of different classes in each cell whose outlines allow a similarity of ``least``.

    Two texts share no more weight than the smaller one of each slot, so no similar pair is left out."""
    ids, classes, block = (rows[name].to_numpy() for name in ("id", "class", "block"))
    cells = rows[["bucket", "low", "high"]].to_numpy()
    raw = np.frombuffer(b"".join(rows["outline"]), dtype=np.uint8).reshape(len(rows), 8 + OUTLINE)
    total, unit = np.ascontiguousarray(raw[:, :8]).view(np.float32).T
    slots = raw[:, 8:] * unit[:, None]
    edges = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]).any(axis=1), [True]]))
    crossing, least, found = cells[:, 1] != cells[:, 2], least - 1e-3, []
    for start, end in zip(edges[:-1], edges[1:]):
        for i in range(start, end - 1):
            near = (classes[i + 1: end] != classes[i]) & (np.minimum(total[i + 1: end], total[i]) >= least * np.maximum(total[i + 1: end], total[i]))
            if crossing[i]:
                near &= block[i + 1: end] != block[i]
            others = i + 1 + np.flatnonzero(near)
            if len(others):
                shared = np.minimum(slots[others], slots[i]).sum(axis=1)
                others = others[shared >= least * (total[others] + total[i] - shared)]
                found.append(np.column_stack([np.minimum(ids[others], ids[i]), np.maximum(ids[others], ids[i])]))
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64), columns=["a", "b"])


def _open_pairs(rows: DataFrame, profiles: DataFrame, weights, least: float) -> DataFrame:
    """``a, b``, the smaller id first: pairs in a bucket of ``rows(bucket, id, class)`` that stand in two classes and may be similar.

    Large buckets are cut into blocks, and each two blocks meet in a cell of their own."""
    @F.pandas_udf("binary")
    def outline(column: pd.Series) -> pd.Series:
        return column.map(lambda packed: _outline(packed, weights.value))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[cell] == batch[cell].iloc[-1]).all(axis=1)
            rest, whole = batch[last], batch[~last]
            if len(whole):
                yield _perhaps_similar(whole, least)
        if rest is not None:
            yield _perhaps_similar(rest, least)

    cell = ["bucket", "low", "high"]
    several = (rows.groupBy("bucket").agg(F.min("class").alias("first"), F.max("class").alias("last"), F.count("*").alias("n"))
               .where("first < last").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    several = materialize(rows.join(several, "bucket"))
    outlines = profiles.join(several.select("id").distinct(), "id").select("id", outline("profile").alias("outline"))
    dealt = (several.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "class"))
    return dealt.join(outlines, "id").repartition(*cell).sortWithinPartitions(*cell).mapInPandas(compare, "a long, b long").distinct()


def _links(members: DataFrame, profiles: DataFrame, weights, least: float) -> DataFrame:
    """Verified links that join the similar texts of each bucket of ``members(bucket, id, size)``.

    Every member is first compared with the most central member of its bucket, the one whose
    buckets hold the most texts: edited copies of one text resemble it more than each
    other.  This joins a group of copies at one comparison each.  A bucket may still hold
    several classes, such as unrelated texts around one common passage.  There every two
    texts of different classes are compared, unless they were before."""
    central = members.groupBy("id").agg(F.sum("size").alias("score"))
    leader = F.max_by("id", F.struct("score", -F.col("id"))).alias("a")
    first = materialize(members.join(central, "id").groupBy("bucket").agg(leader))
    rows = materialize(members.join(first, "bucket").where("id <> a").select("bucket", "a", "id"))
    tested = rows.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    found = materialize(_linked(tested, profiles, weights, least))

    classes = components(found).toDF("id", "class")
    rows = rows.join(classes, "id", "left").select("bucket", "id", F.coalesce("class", "id").alias("class"))
    pairs = _open_pairs(materialize(rows), profiles, weights, least).join(tested, ["a", "b"], "left_anti")
    return found.union(_linked(pairs, profiles, weights, least))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, class_id`` per row: texts linked by a weighted similarity of at least ``least`` share a class.

    The class is its smallest id.  Equal texts share a class; null texts and texts without words
    are each a class of their own, as are rows without an id.  Rows that share an id share a class."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    documents = docs.count()
    weights = docs.sparkSession.sparkContext.broadcast(Weights(_common_shingles(texts.select("text"), documents), documents))

    @F.pandas_udf("array<long>")
    def banded(column: pd.Series) -> pd.Series:
        return pd.Series([row for part in _slices(column) for row in bands(part, weights.value)])

    @F.pandas_udf("binary")
    def profile(column: pd.Series) -> pd.Series:
        return pd.Series([row for part in _slices(column) for row in _packed(part)])

    signed = materialize(texts.select("id", F.unhex(F.md5("text")).alias("digest"), banded("text").alias("bands")))
    worded = signed.where(F.col("id").isNotNull() & (F.col("bands")[0] != 0))
    copies = materialize(worded.groupBy("digest").agg(F.min("id").alias("first")))
    distinct = worded.join(copies, "digest")
    members = (distinct.where("id = first").dropDuplicates(["id", "digest"])
               .select("id", F.posexplode("bands").alias("band", "value"))
               .select("id", F.xxhash64("band", "value").alias("bucket")))
    shared = materialize(members.distinct().groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    members = materialize(members.distinct().join(shared, "bucket"))
    wanted = materialize(members.select("id").distinct())
    profiles = materialize(texts.join(wanted, "id").select("id", profile("text").alias("profile")).dropDuplicates(["id"]))
    links = _links(members, profiles, weights, least).union(
        distinct.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = components(links)
    return (texts.select("id").join(classes, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id")))
