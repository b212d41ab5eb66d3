"""Bursts, artist influence and the publishing audit against plain versions on made-up rows."""

import json
import random

import pytest

from encore.operators import bursts, decode, influence, ingest, quality

from .helpers import at, envelopes, topic

# Made-up plays: a burst across a block's edge, pauses of exactly the gap and just above it, repeats at one instant.
SECONDS = [3598.5, 3599.9, 3600.0, 3601.9, 3603.9, 3605.900001, 10, 10, 10, 12, 14.5, 7199.999999, 7200]


def _plain_bursts(plays, gap, least):
    found = []
    for name in sorted({p[0] for p in plays}):
        run = []
        for t in sorted(t for n, t in plays if n == name) + [float("inf")]:
            if run and round((t - run[-1]) * 1e6 if t != float("inf") else 1e18) > gap * 1e6:
                found += [(name, at(run[0]), at(run[-1]), len(run))] if len(run) >= least else []
                run = []
            run.append(t)
    return sorted(found)


@pytest.mark.parametrize("block", ["1 second", "7 seconds", "1 hour"])
@pytest.mark.parametrize("least", [1, 3])
def test_bursts_equal_a_plain_version_however_time_is_cut(spark, block, least):
    random.seed(5)
    plays = [("", s) for s in SECONDS] + [("T", round(random.uniform(0, 300), 3)) for _ in range(200)]
    rows = spark.createDataFrame([(n, at(s)) for n, s in plays], "id string, ts timestamp").repartition(5)
    got = sorted(tuple(r) for r in bursts.play_bursts(rows, 2, least, block).collect())
    assert got == _plain_bursts(plays, 2, least)


def _plain_influence(pairs):
    links = {}
    for a, b, w in pairs:
        links.setdefault(a, {})[b] = w
        links.setdefault(b, {})[a] = w
    rank = {a: 1 / len(links) for a in links}
    for _ in range(300):
        rank = {a: 0.15 / len(links) + 0.85 * sum(rank[b] * w / sum(links[b].values()) for b, w in links[a].items()) for a in links}
    return links, rank


def test_influence_is_the_fixed_point(spark):
    random.seed(6)
    names = [f"artist {i}" for i in range(40)]
    pairs = {(names[0], n): random.randint(1, 900) for n in names[1:30]}  # a hub with many partners
    pairs |= {tuple(sorted(random.sample(names[1:38], 2))): random.randint(1, 5) for _ in range(60)}
    pairs[(names[38], names[39])] = 1  # apart from all others, and linked in two ways only
    rows = [(a, b, w) for (a, b), w in pairs.items()]
    links, want = _plain_influence(rows)
    got = {r.artist: r for r in influence.artist_influence(spark.createDataFrame(rows, "artist_a string, artist_b string, plays long")).collect()}
    assert got.keys() == want.keys()
    for name, row in got.items():
        assert row.influence == pytest.approx(want[name], rel=1e-4)
        assert (row.partners, row.shared_plays) == (len(links[name]), sum(links[name].values()))
    assert sum(r.influence for r in got.values()) == pytest.approx(1)


def test_influence_without_pairs_is_empty(spark):
    empty = influence.artist_influence(spark.createDataFrame([], "artist_a string, artist_b string, plays long"))
    assert empty.columns == ["artist", "partners", "shared_plays", "influence"] and empty.isEmpty()


def _message(track_id):
    track = {"id": track_id, "name": "n", "disc_number": 1, "track_number": 1, "duration_ms": 1, "popularity": 1, "explicit": False,
             "album": {"name": "a"}, "artists": []}
    return json.dumps({"eventElement": [track]})


def test_audit_finds_lost_repeated_and_foreign_plays(spark):
    # Made-up messages: one lands twice, one is rejected, one isn't published, one is published twice.
    landed = [(1, at(0), _message("A")), (1, at(0), _message("A")), (2, at(1), _message("B")), (3, at(2), "ping"), (4, at(3600), _message("A"))]
    accepted = ingest.normalize_events(ingest.validate(envelopes(spark, landed)))
    right = ingest.topic_records(ingest.messages(ingest.validate(envelopes(spark, landed))))
    assert quality.publish_audit(accepted, decode.plays(right, ["id"])).isEmpty()
    value = json.dumps({"id": "A"})
    published = topic(spark, [(0, 1, at(0), value), (0, 2, at(5), value), (0, 4, at(3600), value), (0, 5, at(3601), "{}"), (0, 5, at(3601), "{}")])
    got = sorted(tuple(r) for r in quality.publish_audit(accepted, decode.plays(published, ["id"])).collect())
    assert got == [(at(0), "A", 1, 2, 1), (at(0), "B", 1, 0, -1), (at(3600), "", 0, 1, 1)]
