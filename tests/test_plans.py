"""Plan shapes that matter at scale: no Python in the row path, no pairwise
joins, no single-task stages over unbounded data, pruned scans, and the trend
as one aggregation."""

import inspect
import re

import pytest

from encore.plans import reports

from .conftest import data_dir

REPORTS = sorted(
    n for n, f in inspect.getmembers(reports, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == reports.__name__
)
# Reports whose single-partition exchanges carry one partial row per task: a
# global maximum or total, or the k rows of the all-time chart.
GLOBAL_SCALARS = {"dense_top_chart", "play_trend_dense", "album_trend_dense", "approx_top_tracks", "top_tracks_overall"}


def _plan(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_rows_and_no_pairwise_joins(spark, name):
    plan = _plan(spark, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name != "approx_top_tracks":
        assert "MapInPandas" not in plan
    if name not in GLOBAL_SCALARS:
        assert "SinglePartition" not in plan


def test_trend_is_one_aggregation_after_the_dedupe(spark):
    plan = _plan(spark, "play_trend")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Window" not in plan


@pytest.mark.parametrize("name", [
    "catalog_changes",
    "artist_trend",
    "catalog_upsert",
    "catalog_latest",
])
def test_values_are_not_parsed_again_to_find_empty_artist_lists(spark, name):
    plan = _plan(spark, name)
    assert not re.search(r"Filter [^\n]*parseJson", plan)


def test_top_chart_limits_each_group_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _plan(spark, "top_chart")


def test_scans_read_only_the_needed_columns(spark):
    plan = reports.album_plays(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("key" not in s and "topic" not in s for s in schemas)
    plan = reports.late_topic_records(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert all("value" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan))


def test_popularity_filter_runs_after_the_merge(spark):
    plan = _plan(spark, "popular_tracks_current")
    # The filter must not reach the scans, or older versions of a key would return.
    assert not re.search(r"PushedFilters: \[[^\]]*popularity", plan)


def test_album_counts_sum_to_the_plays(spark):
    from pyspark.sql import functions as F

    table_dir = data_dir("sf0.01")
    total = reports.album_plays(spark, table_dir).agg(F.sum("plays")).first()[0]
    assert total == reports.decode_tracks(spark, table_dir).count()
    totals = reports.album_play_totals(spark, table_dir).agg(F.sum("plays")).first()[0]
    assert totals == total
