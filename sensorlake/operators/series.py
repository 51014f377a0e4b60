"""Sensors' readings as series over time: regular grids, greenhouse days and impossible values.

One sensor may send a large share of all readings, so no step orders a sensor's
whole history: rows are ordered within slots of time, and a slot also sees those
of its neighbours' rows that lie within reach.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import climate as C
from sensorlake.functions.mac import normalize_mac
from sensorlake.functions.numeric import round_ratio
from sensorlake.operators import conform, frames
from sensorlake.operators.messages import fence
from sensorlake.operators.trends import contact_time

SLOTS = 8  # a slot is so many times as long as the gap that rows look across
TOO_HUMID, TOO_DRY = 0.8, 1.2  # kPa of vapour pressure deficit between which plants thrive
OUTLIER_REACH = 5  # points on each side that an outlier is judged by
OUTLIER_SPREADS = 5
LEAST_STEPS = {"temperature": 1, "humidity": 5, "pressure": 500}  # °C, % and Pa below which nothing is an outlier
MICROS = 1_000_000


def micros(interval: str) -> Column:
    """Length of an interval such as ``15 minutes`` in microseconds."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}"))


def slot_of(moment: Column, length: Column) -> Column:
    """Start of the slot that holds ``moment``; all in microseconds since 1970."""
    return moment - F.pmod(moment, length)


def timed_measurements(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """``tag``, ``t`` and ``columns`` of every reading that fits the storage limits.

    The columns may use the reading's ``id``, temperature, humidity and pressure.
    Metrics missing in a reading are filled from its raw frame first. ``t`` is the
    event time in microseconds, or the arrival where the clock was not set.
    """
    rows = conform.fitting_rows(frames.backfilled_readings(readings), keep=("device_id", "received_at"),
                                columns=("id", "ts", *LEAST_STEPS))
    return rows.select(normalize_mac(F.col("device_id")).alias("tag"), F.unix_micros(contact_time()).alias("t"), *columns)


def metric_points(readings: DataFrame) -> DataFrame:
    """One row ``tag, t, msg_id, metric, value`` per reading and metric that it has."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(14,4)").alias("value")) for m in LEAST_STEPS])
    return timed_measurements(readings, F.col("id").alias("msg_id"), F.inline(values)).where("value IS NOT NULL")


def with_next(series: DataFrame, keys: list[str], value: str, max_gap: str) -> DataFrame:
    """Adds ``next_t`` and ``next_value`` of the following row where that comes within ``max_gap``, else null.

    ``series`` has one row per ``keys`` and ``t``.
    """
    gap = micros(max_gap)
    length = gap * SLOTS
    own = slot_of(F.col("t"), length)
    # A row soon after the start of its slot may follow one of the slot before.
    before = F.when(F.col("t") - own <= gap, own - length)
    seen = series.withColumn("slot", F.explode(F.array_compact(F.array(own, before))))
    order = Window.partitionBy(*keys, "slot").orderBy("t")
    near = F.lead("t").over(order) - F.col("t") <= gap
    return (seen.withColumns({"next_t": F.when(near, F.lead("t").over(order)), "next_value": F.when(near, F.lead(value).over(order))})
            .where(F.col("slot") == own).drop("slot"))


def greenhouse_report(readings: DataFrame, max_gap: str = "15 minutes") -> DataFrame:
    """Per sensor and UTC day: seconds of air too humid, ideal and too dry for plants, and the average deficit.

    A reading stands for the time until the sensor's next one, unless that comes
    more than ``max_gap`` later. Of readings at one time the driest counts.
    """
    deficit = C.vapor_pressure_deficit(F.col("temperature"), F.col("humidity"))
    series = (timed_measurements(readings, deficit.alias("deficit")).where("deficit IS NOT NULL")
              .groupBy("tag", "t").agg(F.max("deficit").alias("deficit")))
    spans = with_next(series, ["tag"], "deficit", max_gap).where("next_t IS NOT NULL")
    first, last = F.to_date(F.timestamp_micros("t")), F.to_date(F.timestamp_micros("next_t"))
    start = F.unix_micros(F.col("day").cast("timestamp"))
    end = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
    lasted = F.least("next_t", end) - F.greatest("t", start)
    days = spans.withColumn("day", F.explode(F.sequence(first, last))).withColumn("lasted", lasted).where("lasted > 0")

    def seconds(which: Column) -> Column:
        return F.sum(F.when(which, F.col("lasted")).otherwise(0)) / F.lit(float(MICROS))

    return days.groupBy("tag", "day").agg(
        seconds(F.col("deficit") < TOO_HUMID).alias("too_humid"),
        seconds(F.col("deficit").between(TOO_HUMID, TOO_DRY)).alias("ideal"),
        seconds(F.col("deficit") > TOO_DRY).alias("too_dry"),
        (F.sum(F.col("deficit") * F.col("lasted")) / F.sum("lasted")).alias("vapor_pressure_deficit"))


def regular_series(readings: DataFrame, step: str = "5 minutes", max_gap: str = "30 minutes") -> DataFrame:
    """Every sensor's temperature, humidity and pressure at the multiples of ``step`` since 1970.

    Between two readings at most ``max_gap`` apart a metric lies on the straight
    line between them. Of several values at one time the highest counts.
    """
    points = metric_points(readings).groupBy("tag", "metric", "t").agg(F.max("value").alias("value"))
    lines = with_next(points, ["tag", "metric"], "value", max_gap)
    pace = micros(step)
    first = F.col("t") + F.pmod(-F.col("t"), pace)
    # The next reading's own time belongs to that reading.
    last = F.coalesce(F.col("next_t") - 1, F.col("t"))
    grid = lines.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, pace)))

    def whole(number: Column) -> Column:
        return number.cast("decimal(18,0)")

    value, then = whole(F.col("value") * 10_000), whole(F.coalesce("next_value", "value") * 10_000)
    span = whole(F.coalesce(F.col("next_t") - F.col("t"), F.lit(1)))
    exact = round_ratio(value * span + (then - value) * whole(F.col("at") - F.col("t")), span) / 10_000

    def metric(name: str, kind: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col("exact"))).cast(kind).alias(name)

    return (grid.withColumn("exact", exact).groupBy("tag", F.timestamp_micros("at").alias("grid_time"))
            .agg(metric("temperature", "decimal(7,4)"), metric("humidity", "decimal(7,4)"), metric("pressure", "decimal(14,4)")))


def twice_median(values: list[Column], n: Column) -> Column:
    """Sum of the middle two of the ``n`` values that are not null; they are the same one where ``n`` is odd."""
    ordered = F.sort_array(F.array(*values), asc=False)  # nulls come last
    return F.get(ordered, F.shiftright(n - 1, 1)) + F.get(ordered, F.shiftright(n, 1))


def sensor_outliers(readings: DataFrame, reach: str = "1 hour") -> DataFrame:
    """Values far from what a sensor measured just before and after.

    A point is judged by itself and up to 5 points on each side, none further away
    than ``reach``. It is an outlier when it lies more than 5 times their median
    distance, and more than a least step, from their median.
    """
    # Whole numbers of 1/10000, doubled or redoubled where a median may fall between two values: all exact.
    points = metric_points(readings).groupBy(
        "tag", "metric", "t", (F.col("value") * 10_000).cast("bigint").alias("v")).agg(F.min("msg_id").alias("msg_id"))
    length = micros(reach)
    slot = length * SLOTS
    own = slot_of(F.col("t"), slot)
    # A slot also sees the points within reach of its start and end.
    before, after = F.when(F.col("t") - own <= length, own - slot), F.when(own + slot - F.col("t") <= length, own + slot)
    seen = points.withColumn("slot", F.explode(F.array_compact(F.array(own, before, after))))
    order = Window.partitionBy("tag", "metric", "slot").orderBy("t", "v")
    steps = [i for i in range(-OUTLIER_REACH, OUTLIER_REACH + 1) if i]
    beside = seen.select("*", *[F.lead(c, i).over(order).alias(f"{c}{i}") for i in steps for c in ("t", "v")]).where(F.col("slot") == own)
    near = beside.select("tag", "metric", "t", "v", "msg_id", *[
        F.when(F.abs(F.col(f"t{i}") - F.col("t")) <= length, F.col(f"v{i}")).alias(f"v{i}") for i in steps])
    values = [F.col("v"), *[F.col(f"v{i}") for i in steps]]
    judged = (near.withColumn("n", sum(F.col(f"v{i}").isNotNull().cast("int") for i in steps) + 1)
              .withColumn("middle", twice_median(values, F.col("n")))
              .withColumn("spread", twice_median([F.abs(v * 2 - F.col("middle")) for v in values], F.col("n")))
              .withColumn("off", F.abs(F.col("v") * 2 - F.col("middle"))))
    judged = fence(judged.select("tag", "metric", "t", "v", "msg_id", "middle", "spread", "off"))
    least = F.lit(None).cast("bigint")
    for metric, size in LEAST_STEPS.items():
        least = F.when(F.col("metric") == metric, F.lit(size * 10_000)).otherwise(least)
    return (judged.where((F.col("off") * 2 > F.col("spread") * OUTLIER_SPREADS) & (F.col("off") > least * 2))
            .select("tag", "metric", F.timestamp_micros("t").alias("measured_at"),
                    (F.col("v") * F.lit(Decimal("0.0001"))).cast("decimal(14,4)").alias("value"),
                    (F.col("middle") * F.lit(Decimal("0.00005"))).cast("decimal(15,5)").alias("expected"), "msg_id"))
