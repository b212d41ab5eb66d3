"""The stream that sets late plays apart equals a plain version, wherever it is cut or restarted."""

import json
import random
import tempfile
from collections import Counter

import pytest

from encore.streaming import late_plays
from encore.streaming.jobs import LandedFiles

from .helpers import at, topic

END = 10**6  # seconds; a last record this late in each partition makes every real window final


def _made_up_plays():
    """Two partitions with gaps between offsets, times that fall back, and albums with and without a name."""
    random.seed(9)
    rows = []
    for partition in (0, 1):
        offset, now = 0, 0
        for _ in range(60):
            offset += random.choice([1, 1, 1, 3])
            now += random.uniform(0, 4)
            rows.append((partition, offset, round(now - random.choice([0, 0, 0, 9, 10, 30]), 3), random.choice(["", "A", "B"])))
    return rows


def _plain(rows):
    on_time, late, newest = Counter(), set(), {}
    for p, o, s, album in sorted(rows):
        if newest.get(p, s) - s > 10:
            late.add((p, o))
        else:
            on_time[at(s // 1), album] += 1
        newest[p] = max(newest.get(p, s), s)
    return on_time, late


def _land(spark, folder, rows):
    records = [(p, o, at(s), json.dumps({"album_name": album, "id": "T"})) for p, o, s, album in rows]
    topic(spark, records).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, work):
    query = late_plays.start_late_plays(spark, LandedFiles(f"{work}/landed", max_files_per_trigger=1), f"{work}/out", f"{work}/late",
                                        f"{work}/checkpoint", partitions=2, allowance="10 seconds", block=16)
    query.awaitTermination()
    assert query.exception() is None


def _check(spark, work, rows):
    on_time, late = _plain(rows)
    assert late
    assert sorted((r.partition, r.offset) for r in late_plays.read_late_table(spark, f"{work}/late").collect()) == sorted(late)
    got = late_plays.read_album_plays(spark, f"{work}/out", f"{work}/late").collect()
    lates = Counter((at(s // 1), album) for p, o, s, album in rows if (p, o) in late)
    assert sorted(tuple(r) for r in got) == sorted((*k, on_time[k], lates[k]) for k in on_time.keys() | lates.keys())


@pytest.mark.parametrize("files, restart", [(1, False), (3, False), (3, True)])
def test_late_plays_do_not_depend_on_micro_batches(spark, files, restart):
    work, rows = tempfile.mkdtemp(prefix="encore-late-"), _made_up_plays()
    for i in range(files):
        again = [r for r in rows if r[1] % 7 == 0 and r[1] * files // 100 < i]  # landed repeats of earlier files
        _land(spark, f"{work}/landed", [r for r in rows if min(r[1] * files // 100, files - 1) == i] + again)
        if restart:
            _run(spark, work)
    _land(spark, f"{work}/landed", [(0, 1000, END, "end"), (1, 1000, END, "end")])
    _run(spark, work)
    _check(spark, work, rows)
    counts = late_plays.read_batches(spark, f"{work}/out", "window_start timestamp, album_name string, plays bigint")
    assert counts.groupBy("window_start", "album_name").count().where("count > 1").isEmpty()


def test_offsets_that_land_out_of_order_are_not_lost(spark):
    work = tempfile.mkdtemp(prefix="encore-late-")
    _land(spark, f"{work}/landed", [(0, 1, 1, "A"), (0, 5, 100, "A"), (1, 1, 100, "A")])
    _run(spark, work)
    _land(spark, f"{work}/landed", [(0, 2, 1.5, "A"), (0, 5, 100, "A")])
    _run(spark, work)
    assert [tuple(r) for r in late_plays.read_album_plays(spark, f"{work}/out", f"{work}/late").collect()] == [(at(1), "A", 1, 1)]
