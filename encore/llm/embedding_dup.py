"""Near-duplicate embeddings by nearest-neighbour descent within each label.

A first neighbour graph comes from sorting the vectors by random hyperplane codes.
Each round then compares the neighbours of every vector with each other, as
neighbours of neighbours are often neighbours, and keeps what improves the lists.
Links of at least the wanted cosine join vectors to components; all that are met are
kept, also those that a list has no room for.  A list of nothing but links is saturated
and doubles.  The links are at last counted over the whole component, in blocks.  A sample of vectors compared with all others audits the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.sources.checkpoints import materialize

COSINE = 0.93
NEIGHBOURS = 6
TREES, ADJACENT = 16, 2
MOST_ROUNDS = 4
#: Vectors compared with all others to measure recall, and the recall below which more trees are grown.
AUDITED, LEAST_RECALL, MOST_FORESTS = 500, 0.98, 4
BLOCK = 1000


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def unit_vectors(table: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id, label, vector``: each usable vector as packed doubles, scaled to length 1.

    Vectors that are null, zero or hold null or non-finite numbers, and those without a label, are left out."""
    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        def of(vector) -> bytes | None:
            numbers = np.array([np.nan if x is None else x for x in vector] if vector is not None else [], dtype=np.float64)
            with np.errstate(all="ignore"):
                largest = np.abs(numbers).max(initial=0)
                unit = numbers / largest if largest > 0 else numbers
                norm = np.sqrt((unit * unit).sum())
            return (unit / norm).tobytes() if largest > 0 and np.isfinite(largest) and np.isfinite(norm) else None
        return vectors.map(of)

    rows = table.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), packed(vector_column).alias("vector"))
    return rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["id"])


def _adjacent(vectors: DataFrame, forest: int) -> DataFrame:
    """``a, b, cosine`` of vectors that stand side by side when sorted by hyperplane codes, once per tree."""
    @F.pandas_udf("array<long>")
    def codes(column: pd.Series) -> pd.Series:
        out = np.zeros((len(column), TREES), dtype=np.int64)
        lengths = column.map(len).to_numpy()
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            planes = np.random.default_rng([forest, int(length)]).normal(size=(length // 8, TREES * 48))
            bits = (_matrix(column.iloc[own]) @ planes > 0).reshape(len(own), TREES, 48)
            out[own] = bits @ (1 << np.arange(47, -1, -1))
        return pd.Series(list(out))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            for length, part in batch.groupby(batch["vector"].map(len)):
                matrix, ids = _matrix(part["vector"]), part["id"].to_numpy()
                group = part["tree"].to_numpy() * 1_000_003 + pd.factorize(part["label"])[0]
                for gap in range(1, ADJACENT + 1):
                    same = group[gap:] == group[:-gap]
                    cosine = (matrix[gap:] * matrix[:-gap]).sum(axis=1)
                    yield pd.DataFrame({"a": ids[:-gap][same], "b": ids[gap:][same], "cosine": cosine[same]})
            rest = batch.tail(ADJACENT)

    trees = vectors.select("id", "label", "vector", F.posexplode(codes("vector")).alias("tree", "code"))
    return (trees.repartitionByRange("tree", "label", "code", "id").sortWithinPartitions("tree", "label", "code", "id")
            .mapInPandas(compare, "a long, b long, cosine double").where("a <> b"))


def _rooms(graph: DataFrame, least: float) -> DataFrame:
    """``a, room, worst`` per list: its length from now on, twice as long if it was full of links, and the cosine to beat."""
    lists = graph.groupBy("a").agg(F.min("cosine").alias("worst"), F.max("room").alias("room"), F.count("*").alias("n"))
    full, saturated = F.col("n") >= F.col("room"), F.col("worst") >= least
    return lists.select("a", F.when(full & saturated, 2 * F.col("room")).otherwise(F.col("room")).alias("room"),
                        F.when(full & ~saturated, F.col("worst")).otherwise(-1.0).alias("worst"))


def _nearest(pairs: DataFrame, rooms: DataFrame | None = None) -> DataFrame:
    """The best of each vector's pairs, either way round: ``NEIGHBOURS``, or as many as ``rooms`` says."""
    both = pairs.union(pairs.select("b", "a", "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    both = both.withColumn("rank", rank)
    both = both.join(rooms.select("a", "room"), "a", "left") if rooms else both.withColumn("room", F.lit(None).cast("int"))
    return both.withColumn("room", F.coalesce("room", F.lit(NEIGHBOURS))).where("rank <= room").drop("rank")


def _descended(graph: DataFrame, rooms: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Pairs of neighbours of one vector that would improve the list of either, or link what that vector doesn't."""
    worst = rooms.select(F.col("a").alias("id"), "worst")
    known = vectors.join(worst, "id", "left").select(F.col("id").alias("b"), "vector", F.coalesce("worst", F.lit(-1.0)).alias("worst"))
    around = (graph.select("a", "b", "cosine").union(graph.select("b", "a", "cosine")).groupBy("a", "b").agg((F.max("cosine") >= least).alias("linked"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b"))))
              .join(rooms.select("a", "room"), "a").where("rank <= 2 * room").join(known, "b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = batch["a"] == batch["a"].iloc[-1]
            rest, whole = batch[last], batch[~last]
            yield _improving(whole, least)
        if rest is not None:
            yield _improving(rest, least)

    return (around.select("a", "b", "vector", "worst", "linked").repartition("a").sortWithinPartitions("a")
            .mapInPandas(compare, "a long, b long, cosine double"))


def _improving(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    found = []
    hubs, ids, worst, linked = (rows[name].to_numpy() for name in ("a", "b", "worst", "linked"))
    bounds = np.flatnonzero(np.concatenate([[True], hubs[1:] != hubs[:-1], [True]])) if len(rows) else []
    for start, end in zip(bounds[:-1], bounds[1:]):
        matrix = _matrix(rows["vector"].iloc[start:end])
        cosine = np.triu(matrix @ matrix.T, 1)
        better = (cosine > np.minimum(worst[start:end, None], worst[None, start:end])) & (cosine > 0)
        i, j = np.nonzero(better | (cosine >= least) & ~(linked[start:end, None] & linked[None, start:end]) & np.triu(np.ones_like(better), 1))
        found.append((ids[start + i], ids[start + j], cosine[i, j]))
    a, b, cosines = map(np.concatenate, zip(*found)) if found else (ids, ids, worst)
    return pd.DataFrame({"a": a, "b": b, "cosine": cosines})


def _audit(vectors: DataFrame, classes: DataFrame, least: float) -> float:
    """The share of a sample's true links that lie within the components found."""
    total = vectors.count()
    labelled = vectors.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sample = labelled.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1_000_000)) < 1_000_000 * AUDITED / max(total, 1)).toPandas()
    if not len(sample):
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        for batch in batches:
            for (length, label), part in batch.groupby([batch["vector"].map(len), "label"]):
                own = asked[(asked["vector"].map(len) == length) & (asked["label"] == label)]
                if len(own):
                    linked = (_matrix(part["vector"]) @ _matrix(own["vector"]).T >= least)
                    linked &= part["id"].to_numpy()[:, None] != own["id"].to_numpy()
                    same = part["component"].to_numpy()[:, None] == own["component"].to_numpy()
                    yield pd.DataFrame({"true": [int(linked.sum())], "found": [int((linked & same).sum())]})

    row = labelled.mapInPandas(compare, "true long, found long").agg(F.sum("true"), F.sum("found")).first()
    return row[1] / row[0] if row[0] else 1.0


def _link_counts(vectors: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``id, n_links``: for each member of a component, the members it links with directly."""
    sizes = classes.groupBy("component").agg(F.count("*").alias("size"))
    members = vectors.join(classes, "id").join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
    blocks = materialize(members.groupBy("component", "block").agg(F.collect_list(F.struct("id", "vector", F.length("vector").alias("n"), "label")).alias("rows")))

    @F.pandas_udf("array<struct<id long, n long>>")
    def count(one: pd.Series, other: pd.Series) -> pd.Series:
        def of(rows, others) -> list[dict]:
            a, b = (np.frombuffer(b"".join([r["vector"] for r in side]), dtype=np.float64).reshape(len(side), -1) for side in (rows, others))
            ids, other_ids = (np.array([r["id"] for r in side]) for side in (rows, others))
            linked = (a @ b.T >= least) & (ids[:, None] != other_ids)
            return [{"id": int(i), "n": int(n)} for i, n in zip(ids, linked.sum(axis=1))]
        return pd.Series([of(*pair) for pair in zip(one, other)])

    pairs = blocks.select("component", F.col("rows").alias("one")).join(blocks.select("component", F.col("rows").alias("other")), "component")
    return pairs.select(F.explode(count("one", "other")).alias("c")).groupBy("c.id").agg(F.sum("c.n").alias("n_links"))


def linked_vectors(table: DataFrame, least: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``table``.

    Only vectors of one label are compared.  Unusable vectors (see ``unit_vectors``) link with
    nothing and are kept; rows that share an id count as one vector."""
    vectors = materialize(unit_vectors(table, id_column, vector_column, label_column))
    copies = vectors.groupBy("label", "vector").agg(F.min("id").alias("first"))
    links = materialize(vectors.join(copies, ["label", "vector"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    distinct = materialize(copies.select(F.col("first").alias("id"), "label", "vector"))
    graph = rooms = None
    for forest in range(MOST_FORESTS):
        grown = materialize(_adjacent(distinct, forest))
        links = links.union(grown.where(F.col("cosine") >= least).select("a", "b"))
        graph = materialize(_nearest(graph.select("a", "b", "cosine").union(grown) if graph else grown, rooms))
        size = None
        for _ in range(MOST_ROUNDS):
            rooms = materialize(_rooms(graph, least))
            better = materialize(_descended(graph, rooms, distinct, least))
            links = links.union(better.where(F.col("cosine") >= least).select("a", "b"))
            graph = materialize(_nearest(graph.select("a", "b", "cosine").union(better), rooms))
            now = graph.agg(F.round(F.sum("cosine"), 3)).first()[0] or 0.0
            if size is not None and now <= size * 1.001:
                break
            size = now
        links = materialize(links.distinct())
        classes = materialize(components(links))
        recall = _audit(vectors, classes, least)
        if recall >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.3f} of a sample's links were found after {MOST_FORESTS} forests; at least {LEAST_RECALL} are needed")
    found = classes.join(_link_counts(vectors, classes, least), "id", "left")
    component = F.coalesce("component", F.col(id_column))
    return table.select(id_column).join(found, F.col(id_column) == F.col("id"), "left").select(
        F.col(id_column).alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col(id_column), F.lit(True)).alias("kept"))
