"""Jobs that parse the message log once and store only what they need."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import conform
from sensorlake.plans import queries


def workspaces(spark, label: str) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).glob(f"sensorlake/{label}-*"))


def test_backfilled_metrics_are_read_back_not_decoded_again(spark, small):
    plan = queries.frame_backfill(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan


@pytest.mark.parametrize("job, label, tables", [
    (queries.hourly_incremental, "hourly-incremental", {"measurements_hourly"}),
    (queries.hourly_refresh_all, "hourly-refresh", {"measurements_hourly", "rollup", "refresh_staged"})])
def test_hourly_jobs_store_no_readings(spark, small, job, label, tables):
    before = workspaces(spark, label)
    job(spark, small)
    (made,) = workspaces(spark, label) - before
    assert {p.name for p in made.iterdir()} == tables


def test_limits_hold_for_columns_that_are_not_asked_for(spark, small):
    readings = queries.readings(spark, small).where("ts IS NOT NULL").limit(1)
    hot = [999.99994, 999.99996, -999.99994, None, float("nan")]
    rows = readings.withColumns({c: F.lit(None).cast("double") for c in conform.COLUMN_LIMITS}).drop("temperature", "msg_id").crossJoin(
        spark.createDataFrame(list(enumerate(hot)), "msg_id bigint, temperature double"))
    found = conform.fitting_rows(rows, columns=("id",))
    assert found.columns == ["id"] and sorted(r.id for r in found.collect()) == [0, 2, 3]
