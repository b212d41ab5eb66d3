"""The largest inner products against all products, on vectors made up for these tests."""

import math
import random

import numpy as np
import pytest

from encore.llm import inner_product

SCHEMA = "vec_id long, embedding array<double>, score int"


def best_plainly(rows, queries, k=10):
    whole = {i: [math.floor(1024 * x) for x in vector] for i, vector, _ in rows
             if vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for query in queries:
        scores = sorted((-min(sum(x * y for x, y in zip(whole[query], other)), 2 ** 63 - 1), i) for i, other in whole.items()
                        if i != query and len(other) == len(whole[query]))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 0.4, 3.0])
def test_best_products_equal_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_product, "BUCKET", 40)
    monkeypatch.setattr(inner_product, "QUERIES_AT_ONCE", 7)
    order, base = random.Random(6), 2 ** 60
    centres = [[order.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(base + i, [order.choice([1, 1, 3]) * (x + order.gauss(0, spread)) for x in centres[i % 9]], 0) for i in range(400)]
    rows += [(1, rows[5][1], 0), (2, rows[5][1], 0), (3, [0.0] * 8, 0), (4, [1.0, 2.0], 0), (5, [3.0, -1.0], 0), (6, [2.0 ** 40] * 3, 0), (7, [2.0 ** 19] * 3, 0)]
    odd = [(8, None, 0), (9, [None] * 8, 0), (10, [float("nan")] * 8, 0), (11, [float("inf")] * 8, 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    asked = [base + i for i in range(0, 400, 13)] + [1, 3, 4, 7]
    queries = table.where(table["vec_id"].isin(asked + [8, 9]))
    found = inner_product.largest_products(queries, table).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == best_plainly(rows, asked)
    assert inner_product.largest_products(queries.limit(0), table).collect() == []
    assert inner_product.largest_products(queries, table.limit(0)).collect() == []


def test_coordinates_rule_out_most_vectors_but_none_that_matter():
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(size=(3000, 16)) * 1000
    vectors[:20] = vectors[0] + numbers.normal(size=(20, 16)) * 50
    vectors *= 4000 / np.sqrt((vectors ** 2).sum(axis=1))[:, None]
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    bucket = inner_product.Bucket(np.arange(3000), vectors, lengths)
    least = np.sort(vectors @ vectors[0])[-15]
    places = bucket.candidates(vectors[0], lengths[0], least)
    assert set(np.flatnonzero(vectors @ vectors[0] >= least)) <= set(bucket.ids[places]) and len(places) < 600
