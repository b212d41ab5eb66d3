"""Exact search for the largest inner products, in buckets of vectors of like length.

The vectors are sorted by length and cut into buckets.  A query's first scores come from the
longest vectors; its lowest score so far, over its own length and a bucket's greatest, is the
cosine that a vector of the bucket must reach.  Above 1, the bucket is passed over.  A high
cosine confines each coordinate of the vectors to a narrow range around the query's, so the
bucket is searched through its sorted coordinates.  A low one rules out little there, and the
bucket's vectors are taken by length as far as they can matter.  What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

BUCKET, QUERIES_AT_ONCE = 4000, 500
#: From this local cosine on, coordinates rule out more than lengths do.
COORDINATE_COSINE = 0.7
#: How many of a query's largest coordinates are looked at.
FOCUS = 4
#: Whole numbers up to here add up exactly in double precision.
EXACT = 2.0 ** 53
SLACK = 1e-9

SCORES = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """``id, size, vector, length``: each component x as floor(scale * x), packed as doubles.

    Vectors that are null or hold null or non-finite components (also once scaled) are left out, and so
    are rows without an id.  Of rows that share an id, the smallest vector in byte order stays."""
    @F.pandas_udf("vector binary, length double")
    def packed(vectors: pd.Series) -> pd.DataFrame:
        rows = []
        for vector in vectors:
            numbers = None if vector is None else np.array([np.nan if x is None else x for x in vector], dtype=np.float64)
            with np.errstate(over="ignore"):
                whole = None if numbers is None else np.floor(numbers * scale)
                usable = whole is not None and np.isfinite(whole).all()
                rows.append((whole.tobytes(), float(np.sqrt((whole * whole).sum()))) if usable else (None, None))
        return pd.DataFrame(rows, columns=["vector", "length"])

    rows = table.select(F.col(id_column).cast("long").alias("id"), packed(vector_column).alias("v"))
    return (rows.where("id IS NOT NULL AND v.vector IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))
            .select("id", F.length("v.vector").alias("size"), "v.vector", "v.length"))


def _matrix(vectors: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(vectors, dtype=np.float64).reshape(rows, -1)


def _products(vectors: np.ndarray, query: np.ndarray, exactly: bool) -> np.ndarray:
    if exactly:
        return (vectors @ query).astype(np.int64)
    whole, most = [int(x) for x in query], 2 ** 63 - 1
    sums = (sum(int(x) * y for x, y in zip(row, whole)) for row in vectors)
    return np.array([max(-most, min(most, total)) for total in sums], dtype=np.int64)


class Bucket:
    """Vectors by falling length, with every coordinate of their directions sorted once it is asked for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _coordinate(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in self.sorted:
            order = np.argsort(self.directions[:, at])
            self.sorted[at] = order, self.directions[order, at]
        return self.sorted[at]

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray:
        """The places of all vectors that may score ``least`` or more with the query."""
        longest = length * self.lengths[0]
        if least <= 0 or longest == 0:
            return np.arange(len(self.ids) if least <= 0 else 0)
        cosine = least / longest * (1 - SLACK)
        if cosine > 1:
            return np.arange(0)
        if cosine < COORDINATE_COSINE:
            return np.arange(np.searchsorted(-self.lengths, -least / length * (1 - SLACK), side="right"))
        # The direction lies within this angle of the query's, and so do their angles to any axis.
        direction, angle = query / length, np.arccos(cosine)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        axis = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(axis + angle, np.pi)) - SLACK, np.cos(np.maximum(axis - angle, 0)) + SLACK
        order, values = self._coordinate(int(focus[0]))
        places = order[np.searchsorted(values, low[0], "left"): np.searchsorted(values, high[0], "right")]
        for at, least_here, most_here in zip(focus[1:], low[1:], high[1:]):
            here = self.directions[places, at]
            places = places[(here >= least_here) & (here <= most_here)]
        return places

    def best(self, query_id: int, query: np.ndarray, length: float, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that may score ``least`` or more, without the query's own."""
        places = self.candidates(query, length, least)
        places = places[self.ids[places] != query_id]
        scores = _products(self.vectors[places], query, length * self.lengths[0] < EXACT)
        order = np.lexsort((self.ids[places], -scores))[:k]
        return self.ids[places][order], scores[order]


def _packed(vectors: DataFrame, at_once: int) -> DataFrame:
    """``vectors(id, size, vector, length, least)`` in rows of up to ``at_once`` of like length, named by their first id.

    ``longest`` is the greatest length in a row, ``reach`` the smallest length that any vector must have to matter to its queries."""
    schema = "size int, name long, longest double, reach double, ids binary, vectors binary, lengths binary, leasts binary"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("size", sort=False):
                for at in range(0, len(group), at_once):
                    rows = group.iloc[at: at + at_once]
                    ids, lengths, leasts = (rows[name].to_numpy() for name in ("id", "length", "least"))
                    reach = np.divide(leasts, lengths, out=np.full(len(rows), -np.inf), where=lengths > 0).min()
                    packed = size, ids[0], lengths.max(), reach, ids.tobytes(), b"".join(rows["vector"]), lengths.tobytes(), leasts.tobytes()
                    yield pd.DataFrame([packed], columns=[part.split()[0] for part in schema.split(", ")])

    order = ["size", F.desc("length"), "id"]
    return materialize(vectors.select("id", "size", "vector", "length", "least").repartitionByRange(*order)
                       .sortWithinPartitions(*order).mapInPandas(pack, schema))


def _scored(pairs: DataFrame, buckets: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best of each bucket for each query, over the ``pairs(bucket, block)`` of buckets and query blocks."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, lengths, query_ids, asked, asked_lengths, leasts in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(ids, dtype=np.int64), np.frombuffer(query_ids, dtype=np.int64)
                bucket = Bucket(ids, _matrix(vectors, len(ids)), np.frombuffer(lengths))
                for query_id, *query in zip(query_ids, _matrix(asked, len(query_ids)), np.frombuffer(asked_lengths), np.frombuffer(leasts)):
                    found, scores = bucket.best(query_id, *query, k)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores})

    held = buckets.select(F.col("name").alias("bucket"), "ids", "vectors", "lengths")
    asked = queries.select(F.col("name").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("asked"),
                           F.col("lengths").alias("asked_lengths"), "leasts")
    return (pairs.join(asked, "block").join(held, "bucket").drop("bucket", "block")
            .select("ids", "vectors", "lengths", "query_ids", "asked", "asked_lengths", "leasts")
            .repartition(pairs.sparkSession.sparkContext.defaultParallelism).mapInPandas(search, SCORES))


def largest_products(queries: DataFrame, table: DataFrame, k: int = 10, scale: float = 1024, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of ``table`` of greatest inner product.

    Components x count as floor(scale * x), so scores are whole numbers (those beyond 64 bits count as the
    greatest or smallest such number).  Equal scores rank by id.  Vectors meet those of their own size, but
    none of their own id; with fewer than ``k`` of them, all are returned.  ``whole_vectors`` says which rows
    take no part and what becomes of repeated ids."""
    no_bound = F.lit(float("-inf")).alias("least")
    buckets = _packed(whole_vectors(table, scale, id_column, vector_column).select("*", no_bound), BUCKET)
    asked = materialize(whole_vectors(queries, scale, id_column, vector_column))
    blocks = _packed(asked.select("*", no_bound), QUERIES_AT_ONCE)

    longest = buckets.groupBy("size").agg(F.max_by("name", F.struct("longest", "name")).alias("bucket"))
    first = materialize(_scored(blocks.select("size", F.col("name").alias("block")).join(longest, "size").select("bucket", "block"),
                                buckets, blocks, k))
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))
    bounded = asked.join(bounds, F.col("id") == F.col("query_id"), "left").withColumn("least", F.coalesce("bound", no_bound))
    blocks = _packed(bounded, QUERIES_AT_ONCE)
    others = buckets.join(longest, "size").where("name <> bucket").select("size", F.col("name").alias("bucket"), "longest")
    pairs = (blocks.select("size", "reach", F.col("name").alias("block")).join(others, "size")
             .where("reach <= 0 OR longest >= reach * (1 - 1e-9)").select("bucket", "block"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.union(_scored(pairs, buckets, blocks, k)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
