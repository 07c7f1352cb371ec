"""Staffing plans against Erlang's formula written out, and weekly forecasts against the week before."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from switchboard.functions.queueing import least_agents, staffing
from switchboard.plans import staffing as plans
from switchboard.plans.volume import hourly_call_volume_by_skill
from tests.conftest import assert_same_rows, duck_query, table_root


def service_level(agents: int, load: float, handle: float, seconds: float) -> float:
    """Erlang C as it is written in textbooks, with logarithms of its terms."""
    terms = [k * math.log(load) - math.lgamma(k + 1) for k in range(agents + 1)]
    busy = terms[agents] + math.log(agents / (agents - load))
    top = max(*terms, busy)
    wait = math.exp(busy - top) / (math.exp(busy - top) + sum(math.exp(t - top) for t in terms[:agents]))
    return 1 - wait * math.exp(-(agents - load) * seconds / handle)


@pytest.mark.parametrize("load,handle", [(0.01, 300.0), (0.9999, 20.0), (3.0, 180.0), (47.3, 5.0), (900.0, 240.0), (5000.0, 600.0)])
def test_least_agents_match_the_formula(load, handle):
    (agents,), (level,) = least_agents(np.array([load]), np.array([handle]), 0.8, 20)
    assert level == pytest.approx(service_level(int(agents), load, handle, 20), rel=1e-9)
    assert level >= 0.8 and agents > load
    fewer = int(agents) - 1
    assert fewer <= load or service_level(fewer, load, handle, 20) < 0.8


def test_staffing_without_calls_or_handling_time(spark):
    rows = spark.createDataFrame([(0, 0.0, None), (1, 0.0, 60.0), (2, 5.0, None), (3, 5.0, 0.0), (4, 5.0, -1.0), (5, 5.0, 60.0)],
                                 "id int, calls double, handle double")
    found = {r.id: tuple(r.p) for r in rows.select("id", staffing()("calls", "handle").alias("p")).collect()}
    assert found[0] == found[1] == (0, 1.0)
    assert found[2] == found[3] == found[4] == (None, None)
    assert found[5][0] == 1


def test_weekly_plan(spark):
    root = table_root("sf0.01")
    plan = plans.weekly_staffing_plan(spark, root).toPandas()
    inputs = ["skill_id", "weekday", "hour", "avg_calls", "handle_seconds"]
    assert_same_rows(plan[inputs], duck_query(plans.WEEKLY_LOADS_SQL, root))
    assert (plan.service_level >= 0.8).all()
    assert (plan.agents > plan.avg_calls * plan.handle_seconds / 3600).where(plan.avg_calls > 0, plan.agents == 0).all()


def test_forecast_beats_the_same_hour_of_last_week(spark):
    root = table_root("sf0.1")
    found = plans.skill_week_forecast(spark, root).toPandas()
    series = hourly_call_volume_by_skill(spark, root).toPandas()
    week = pd.Timedelta(days=7)
    last = series.hour_start.max()
    skills = series.skill_id.nunique()
    assert not found.duplicated(["skill_id", "hour_start"]).any()
    test, future = found[found.part == "test"], found[found.part == "future"]
    assert len(test) == len(future) == 168 * skills
    assert test.hour_start.max() == last and future.hour_start.min() == last + pd.Timedelta(hours=1)
    assert future.actual.isna().all() and (found.predicted >= 0).all()
    before = series.assign(hour_start=series.hour_start + week)
    both = test.merge(before, on=["skill_id", "hour_start"]).merge(series, on=["skill_id", "hour_start"])
    assert (both.actual == both.calls_y).all()
    assert ((both.predicted - both.actual) ** 2).mean() < ((both.calls_x - both.actual) ** 2).mean()


def test_weekly_means_use_only_hours_before_the_origin(spark):
    rows = [(1, position, float(position // 168)) for position in range(3 * 168)]
    series = spark.createDataFrame(rows, "skill_id int, position long, calls double")
    found = plans.weekly_means(series, [336], (0.5, 1.0)).collect()
    assert {r.position for r in found} == set(range(336, 504))
    assert {(r.weight, round(r.predicted, 6)) for r in found} == {(1.0, 0.5), (0.5, round(1 / 1.5, 6))}


def test_short_series_are_an_error(spark, monkeypatch):
    short = spark.sql("SELECT 1 AS skill_id, 'x' AS skill_name, timestamp_seconds(3600 * id) AS hour_start, id AS calls FROM range(335)")
    monkeypatch.setattr(plans, "hourly_call_volume_by_skill", lambda spark, root: short)
    with pytest.raises(ValueError):
        plans.skill_week_forecast(spark, "")
