"""The chart on a worked example, the dense variant with idle tracks, and
wider windows against a brute-force count."""

import json
import random

import pytest

from encore.operators import charts, decode

from .helpers import ORIGIN, at, topic

# Plays by track, in seconds after a whole-second origin.
EXAMPLE = {"A": [0.1, 0.2, 0.3, 1.0, 2.2, 2.7], "B": [0.5, 4.5], "C": [3.5]}

# (tick in seconds after the origin, id) -> (plays, label); length 2 s, slide 1 s.
EXPECTED_TREND = {
    (1, "A"): (3, "NEW!"), (1, "B"): (1, "NEW!"),
    (2, "A"): (4, "+33.00%"), (2, "B"): (1, "+0.00%"),
    (3, "A"): (3, "-25.00%"), (3, "B"): (0, "-100.00%"),
    (4, "A"): (2, "-33.00%"), (4, "C"): (1, "NEW!"),
    (5, "A"): (0, "-100.00%"), (5, "B"): (1, "NEW!"), (5, "C"): (1, "+0.00%"),
    (6, "B"): (1, "+0.00%"), (6, "C"): (0, "-100.00%"),
    (7, "B"): (0, "-100.00%"),
}
IDLE = {(4, "B"), (6, "A"), (7, "A"), (7, "C")}


def example_plays(spark, events=EXAMPLE):
    rows, offset = [], 0
    for track, times in events.items():
        for s in times:
            offset += 1
            rows.append((0, offset, at(s), json.dumps({"id": track})))
    return decode.plays(topic(spark, rows), ["id"])


def _second(ts):
    return round((ts - ORIGIN).total_seconds())


def test_worked_example_trend(spark):
    got = {(_second(r.tick), r.id): (r.plays, r.label) for r in charts.play_trend(example_plays(spark)).collect()}
    assert got == EXPECTED_TREND


def test_worked_example_change_values(spark):
    rows = {(_second(r.tick), r.id): (r.prev_plays, r.change_pct) for r in charts.play_trend(example_plays(spark)).collect()}
    assert rows[(2, "A")] == (3, 33)
    assert rows[(3, "A")] == (4, -25)
    assert rows[(1, "A")] == (0, None)
    assert rows[(3, "B")] == (1, -100)


def test_worked_example_dense_keeps_idle_tracks(spark):
    dense = charts.play_trend_dense(example_plays(spark)).collect()
    got = {(_second(r.tick), r.id): (r.plays, r.prev_plays, r.change_pct, r.label) for r in dense}
    assert len(got) == len(dense)
    for key in IDLE:
        assert got.pop(key) == (0, 0, None, "NEW!")
    assert {k: (v[0], v[3]) for k, v in got.items()} == EXPECTED_TREND


def test_dense_chunks_long_gaps(spark):
    trend = charts.play_trend(example_plays(spark, {"A": [0.5], "B": [100.5]}))
    dense = charts.dense_trend(trend, "id", chunk_ticks=3).collect()
    ticks = sorted(_second(r.tick) for r in dense if r.id == "A")
    # B plays at 100.5, so its last row (-100.00%) is at tick 103, the end of the chart.
    assert ticks == list(range(1, 104))


def test_top_chart_ranks_ties_by_id(spark):
    chart = charts.top_chart(charts.play_trend(example_plays(spark)), k=2).collect()
    got = {(_second(r.tick), r.rank): (r.id, r.plays, r.label) for r in chart}
    assert got[(5, 1)] == ("B", 1, "NEW!")
    assert got[(5, 2)] == ("C", 1, "+0.00%")
    assert got[(3, 1)] == ("A", 3, "-25.00%")
    assert got[(3, 2)] == ("B", 0, "-100.00%")
    assert max(r for _, r in got) == 2


@pytest.mark.parametrize("length, slide", [(6, 2), (20, 1)])
def test_wider_windows_match_brute_force(spark, length, slide):
    rng = random.Random(7)
    events = {t: sorted(rng.uniform(0, 60) for _ in range(rng.randint(1, 40))) for t in "PQRS"}
    got = {(_second(r.tick), r.id): (r.plays, r.prev_plays)
           for r in charts.play_trend(example_plays(spark, events), f"{length} seconds", f"{slide} seconds").collect()}
    origin_s = ORIGIN.timestamp()
    want = {}
    for track, times in events.items():
        abs_times = [origin_s + s for s in times]
        first = int(min(abs_times) // slide) * slide
        for tick in range(first, int(max(abs_times)) + length + 2 * slide, slide):
            n = sum(tick - length <= t < tick for t in abs_times)
            p = sum(tick - length - slide <= t < tick - slide for t in abs_times)
            if n or p:
                want[(round(tick - origin_s), track)] = (n, p)
    assert got == want


def test_dense_top_chart_equals_ranking_the_dense_trend(spark):
    rng = random.Random(11)
    # Made-up plays: many tracks, some played once and then idle for long stretches.
    events = {f"T{i:02d}": sorted(rng.uniform(0, 120) for _ in range(rng.choice([1, 1, 2, 5]))) for i in range(25)}
    trend = charts.play_trend(example_plays(spark, events))
    want = sorted(charts.top_chart(charts.dense_trend(trend, "id"), 3).collect())
    for block in (1, 4, 50, 3600):
        got = sorted(charts.dense_top_chart(trend, "1 second", 3, block_ticks=block).collect())
        assert got == want, block


def test_idle_rows_of_the_same_ticks_lie_together(spark):
    """So that a file of them holds few different ticks."""
    from pyspark.sql import functions as F

    times = [(at(1), f"id{i:02}", 1, 0, None, "NEW!") for i in range(40)] + [(at(6400), "id00", 1, 0, None, "NEW!")]
    trend = spark.createDataFrame(times, "tick timestamp, id string, plays bigint, prev_plays bigint, change_pct bigint, label string")
    dense = charts.dense_trend(trend, "id", chunk_ticks=100)
    assert dense.count() == dense.select("tick", "id").distinct().count() == 40 * 6400
    ticks = dense.where("plays = 0").groupBy(F.spark_partition_id()).agg(F.count_distinct("tick").alias("n")).agg(F.max("n")).first()[0]
    assert ticks <= 2000
