"""Physical-plan checks for every batch job: no Python evaluation, no nested-loop or Cartesian join,
and the day-window filters reach the Parquet scan."""

import inspect
import os

import pytest

from wxforge.plans import areas, daily, hourly, responses, stations

MODULES = [areas, daily, hourly, responses, stations]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def batch_jobs():
    jobs = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("run_", "_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return jobs


JOBS = batch_jobs()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_registered_kind_of_job_is_checked():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_plan_stays_on_the_jvm_without_pairwise_joins(spark, data_dir, name, fn):
    plan = physical_plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_day_window_reaches_the_scan(spark, data_dir):
    plan = physical_plan(daily.missing_daily_days(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "weather.parquet" in line and "wdate" in line]
    assert any("PushedFilters: [" in s and "GreaterThanOrEqual(wdate" in s for s in scans), scans
