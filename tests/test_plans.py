"""Physical plans: no Python evaluation, broadcast dimensions, partial aggregation, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from sensorlake.plans import queries as Q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["readings", "measurements_calculated", "hourly_rollup", "latest_measurements",
                                  "frame_decode", "line_protocol_export"])
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(Q, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_dimensions_are_broadcast(spark, small):
    plan = _plan(Q.measurements_calculated(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rollup_aggregates_before_the_shuffle(spark, small):
    plan = _plan(Q.hourly_rollup(spark, small))
    assert "partial_sum" in plan and "hashpartitioning(device_fk" in plan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(Q.pending_hours(spark, small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(outcome,processed)" in line and "LessThan(ts," in line for line in pushed)
