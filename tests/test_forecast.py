"""Forecasts on made-up plays, against the plain mean of the same hour."""

from encore.operators.forecast import play_forecast

from .helpers import ORIGIN, at


def _forecast(spark, counts):
    """``counts`` maps (day, hour) to plays; day 0 starts twelve hours before the tests' origin."""
    rows = [(at((day * 24 + hour - 12) * 3600 + i),) for (day, hour), n in counts.items() for i in range(n)]
    return sorted(tuple(r) for r in play_forecast(spark.createDataFrame(rows, "ts timestamp")).collect())


def test_steady_plays_are_forecast_by_the_same_hours_mean(spark):
    got = _forecast(spark, {(0, 3): 4, (1, 3): 8, (2, 3): 6, (2, 5): 3})
    assert len(got) == 48 and got[0][0] == at(36 * 3600) and ORIGIN.hour == 12
    assert [r[1] for r in got] == [0, 0, 0, 6, 0, 3] + [0] * 18 + [None] * 24
    assert got[3][2] == 6 and got[5][2] == 0 and got[24 + 5][2] == 1


def test_growth_is_followed_and_the_last_day_is_not_learnt_for_itself(spark):
    counts = {(day, hour): 10 * 2**day for day in range(5) for hour in range(3)}
    got = _forecast(spark, counts)
    plain = sum(10 * 2**day for day in range(4)) / 4
    assert all(plain < r[2] < 160 for r in got[:3])
    other = _forecast(spark, counts | {(4, 0): 1})
    assert [r[2] for r in other[:24]] == [r[2] for r in got[:24]]


def test_a_single_day_and_no_plays(spark):
    assert [r[1:] for r in _forecast(spark, {(0, 0): 2})] == [(None, 2.0)] + [(None, 0.0)] * 23
    assert _forecast(spark, {}) == []
