"""A landing too large for the session's shuffle partitions is dealt over more tasks, with the same results."""

import json

import pytest

from encore.plans import reports
from encore.sources import tables

from .conftest import rows_of
from .helpers import at, topic


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    plays = [(i % 4, i // 4, at(i % 97 / 4), json.dumps({"id": f"t{i % 7}", "album_name": "a", "artists": [{"name": f"x{i % 5}"}]}))
             for i in range(400)]
    topic(spark, plays + plays[:20]).write.parquet(f"{folder}/track_topic.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["play_trend", "top_artists_per_window", "dense_top_chart"])
def test_tasks_grow_with_the_landing(spark, landed, monkeypatch, name):
    report = getattr(reports, name)
    expected = rows_of(report(spark, landed))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    dealt = report(spark, landed)
    assert rows_of(dealt) == expected
    if name != "dense_top_chart":  # It stores the trend first and ranks what it reads back.
        assert "hashpartitioning(tick" in dealt._jdf.queryExecution().executedPlan().toString()
    assert tables.shuffle_tasks(tables.read_topic(spark, landed)) == 21
