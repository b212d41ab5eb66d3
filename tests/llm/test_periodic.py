"""Periodic runs against a plain search of every period, on word sequences made up for these tests."""

import random

import pytest

from encore.llm import periodic


def runs_plainly(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((*at, period) for at, period in found.items()), key=lambda run: (run[0], run[2]))


def looping(order):
    words, kinds = [], order.choice([1, 2, 3, 50])
    for _ in range(order.randrange(5)):
        loop = [order.randrange(kinds) for _ in range(order.randrange(1, 40))]
        if order.random() < 0.4:
            loop = [0] * order.randrange(1, 12) + [1] * order.randrange(1, 3)
        words += (loop * 200)[:order.randrange(1, 200)] + [order.randrange(kinds) for _ in range(order.randrange(20))]
    return [f"w{word}" for word in words]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_a_plain_search(seed):
    order = random.Random(seed)
    texts = [looping(order) for _ in range(4)]
    for words, (runs, _) in zip(texts, periodic._searched([" ".join(words).encode() for words in texts])):
        assert list(map(tuple, runs.tolist())) == runs_plainly(words)


def test_texts_are_cut_to_the_first_period(spark, monkeypatch):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", 50)
    loop = "one two three"
    texts = [f"so   {' '.join([loop] * 9)}  one end", "a " * 23, "a\t" * 24, None, "", " \n", f"{loop} " * 70_000]
    table = spark.createDataFrame([(text, "mine", i) for i, text in enumerate(texts)], "text string, collapsed string, n int")
    rows = periodic.find_runs(table.union(table.where("n = 2"))).withColumn("most", periodic.most_repeated(periodic.F.col("runs"))).collect()
    found = {row.n: ([tuple(run) for run in row.runs], row.collapsed) for row in rows}
    assert len(rows) == 8 and found == {
        0: ([(2, 28, 3)], f"so   {loop} end"), 1: ([], " ".join("a" * 23)), 2: ([(0, 24, 1)], "a"), 3: ([], ""), 4: ([], ""), 5: ([], ""),
        6: ([(0, 210_000, 3)], loop)}
    assert {row.n: row.most and tuple(row.most) for row in rows}[0] == (2, 28, 3)
    assert periodic.find_runs(table.limit(0)).collect() == []


def test_most_repeated_run_is_chosen_exactly(spark):
    runs = [(5, 30, 3), (0, 40, 4), (0, 20, 2), (9, 99, 10)]
    table = spark.createDataFrame([(runs,), ([],), (None,)], f"runs array<{periodic.RUN}>")
    chosen = [row[0] and tuple(row[0]) for row in table.select(periodic.most_repeated(table["runs"])).collect()]
    assert chosen == [(0, 20, 2), None, None]
