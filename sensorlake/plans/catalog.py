"""Registers the stored tables and the calculated views for ad-hoc SQL.

Three tables (``measurements``, ``devices``, ``measurements_hourly``) and three
views over them (``measurements_calculated``, ``latest_measurements``,
``measurements_hourly_calculated``). Registration replaces earlier definitions,
so doing it twice gives the same catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import calculated as calc

RELATIONS = [("measurements", "table"), ("devices", "table"), ("measurements_hourly", "table"),
             ("measurements_calculated", "view"), ("latest_measurements", "view"),
             ("measurements_hourly_calculated", "view")]


def register_views(spark: SparkSession, measurements: DataFrame, devices: DataFrame,
                   hourly: DataFrame) -> DataFrame:
    """Registers the six relations as temporary views; returns name, kind and column count."""
    measurements.createOrReplaceTempView("measurements")
    devices.createOrReplaceTempView("devices")
    hourly.createOrReplaceTempView("measurements_hourly")
    m, d, h = spark.table("measurements"), spark.table("devices"), spark.table("measurements_hourly")
    calculated = calc.measurements_calculated(m, d)
    calculated.createOrReplaceTempView("measurements_calculated")
    calc.latest_measurements(m, d) \
        .createOrReplaceTempView("latest_measurements")
    calc.hourly_calculated(h, d).createOrReplaceTempView("measurements_hourly_calculated")
    rows = [(name, kind, len(spark.table(name).columns)) for name, kind in RELATIONS]
    return spark.createDataFrame(rows, "name string, kind string, column_count int")
