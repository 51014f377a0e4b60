"""Message-level operators: subscription filter, guard, parsing, validation, outcomes.

Every landed message gets exactly one outcome, decided by the first rule it meets:

1. ``oversize``        payload over 8,192 bytes
2. ``foreign_topic``   topic does not start with ``ruuvi/`` (case-sensitive)
3. ``gateway_status``  topic ends with ``gw_status``
4. ``malformed_json``  payload is not exactly one JSON text in UTF-8
5. ``invalid_schema``  the JSON breaks a payload rule
6. ``short_topic``     fewer than three ``/``-separated topic segments
7. ``processed``       everything else, even without a timestamp

The cheap guard rules run first and the JSON parser only sees guarded rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import kind_of_schema, root_type_of_first, strict_parse

# Largest payload the service accepts, in bytes.
MAX_PAYLOAD_BYTES = 8192
# Topic prefix of sensor messages and suffix of gateway status messages.
TOPIC_PREFIX = "ruuvi/"
STATUS_SUFFIX = "gw_status"
DEFAULT_SUBSCRIPTION = "ruuvi/#"

OUTCOMES = ["oversize", "foreign_topic", "gateway_status", "malformed_json",
            "invalid_schema", "short_topic", "processed"]

# Payload rules. Keys are optional; unknown keys pass.
GW_MAC_PATTERN = r"^([0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2}\z"
STRING_KEYS = ["id", "data", "coords"]
ARRAY_KEYS = ["aoa"]
TIMESTAMP_KEYS = ["gwts", "ts"]
NUMBER_KEYS = ["rssi", "temperature", "humidity", "pressure", "accelX", "accelY", "accelZ",
               "voltage", "txPower", "movementCounter", "measurementSequenceNumber", "dataFormat"]
# White space that a script's number conversion trims: tab, vertical tab, form feed,
# space, no-break space, byte-order mark, Unicode space separators and line terminators.
SCRIPT_WHITESPACE = "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"
# A timestamp string: blank, or a decimal number with optional sign, fraction and exponent.
TIMESTAMP_STRING = (f"^{SCRIPT_WHITESPACE}*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)?"
                    f"{SCRIPT_WHITESPACE}*\\z")
# Event times outside this many milliseconds from the epoch are not valid dates.
MAX_EPOCH_MS = 8_640_000_000_000_000


def fence(df: DataFrame) -> DataFrame:
    """Re-emits the rows through a one-element generator.

    Predicates on the result are evaluated here rather than pushed below, so
    the optimizer never copies the payload parser into a filter.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def subscription_regex(pattern: str) -> str:
    """Java regex equivalent of a broker subscription pattern ('+' one level, '#' the rest)."""
    levels = pattern.split("/")
    parts = []
    for i, level in enumerate(levels):
        if level == "#" and i == len(levels) - 1:
            if i == 0:
                return r"(?s)^.*\z"
            return "(?s)^" + "/".join(parts) + r"(/.*)?\z"
        parts.append("[^/]*" if level == "+" else re.escape(level))
    return "(?s)^" + "/".join(parts) + r"\z"


def topic_filter(messages: DataFrame, pattern: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Rows whose topic matches a subscription pattern, unchanged."""
    return messages.filter(F.col("topic").rlike(subscription_regex(pattern)))


def guard_label(topic: Column, payload: Column) -> Column:
    """Outcome of the cheap guard rules, NULL when the message passes them."""
    return (F.when(F.octet_length(payload) > MAX_PAYLOAD_BYTES, "oversize")
            .when(~topic.startswith(TOPIC_PREFIX), "foreign_topic")
            .when(topic.endswith(STATUS_SUFFIX), "gateway_status"))


def message_guard(messages: DataFrame) -> DataFrame:
    """Rows that pass the size and topic guard, unchanged."""
    topic = F.col("topic")
    return messages.filter(topic.startswith(TOPIC_PREFIX) & ~topic.endswith(STATUS_SUFFIX)
                           & (F.octet_length("payload") <= MAX_PAYLOAD_BYTES))


def _kind_col(key: str) -> str:
    return f"_kind_{key}"


ALL_KEYS = ["gw_mac"] + STRING_KEYS + ARRAY_KEYS + TIMESTAMP_KEYS + NUMBER_KEYS


def with_key_kinds(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_kind_<key>`` (JSON kind or NULL when absent) for every payload key.

    The object is read once as a map of key to value and each present value's
    type and kind are named once; later rules only compare short strings, which
    keeps the generated code small.
    """
    v = F.col(value)
    types = F.transform_values(F.try_variant_get(v, "$", "map<string,variant>"),
                               lambda k, x: F.schema_of_variant(x))
    kinds_by_key = F.transform_values(types, lambda k, x: kind_of_schema(x))
    strings = {f"_str_{k}": F.try_variant_get(v, f"$.{k}", "string") for k in ["gw_mac"] + TIMESTAMP_KEYS}
    step = df.withColumns({"_kinds": kinds_by_key, **strings})
    kinds = {_kind_col(k): F.try_element_at(F.col("_kinds"), F.lit(k)) for k in ALL_KEYS}
    return step.withColumns(kinds).drop("_kinds")


def payload_errors() -> Column:
    """Sorted names of the keys that break a rule, from the ``_kind_*`` columns."""
    def kind(k: str) -> Column:
        return F.col(_kind_col(k))

    checks = [("gw_mac", kind("gw_mac").isNotNull() & ~F.coalesce(
        (kind("gw_mac") == "string") & F.col("_str_gw_mac").rlike(GW_MAC_PATTERN), F.lit(False)))]
    checks += [(k, kind(k).isNotNull() & (kind(k) != "string")) for k in STRING_KEYS]
    checks += [(k, kind(k).isNotNull() & (kind(k) != "array")) for k in ARRAY_KEYS]
    for k in TIMESTAMP_KEYS:
        ok = kind(k).isin("number", "null") | (
            (kind(k) == "string") & F.coalesce(F.col(f"_str_{k}").rlike(TIMESTAMP_STRING), F.lit(False)))
        checks.append((k, kind(k).isNotNull() & ~ok))
    checks += [(k, kind(k).isNotNull() & (kind(k) != "number")) for k in NUMBER_KEYS]
    failed = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in checks])))
    any_failed = checks[0][1]
    for _, c in checks[1:]:
        any_failed = any_failed | c
    return F.when(F.coalesce(any_failed, F.lit(False)), failed).otherwise(F.array().cast("array<string>"))


def with_parsed(df: DataFrame) -> DataFrame:
    """Adds ``_guard``, ``_root`` and the strictly parsed ``value`` (NULL when malformed)."""
    text = F.col("_text")
    step = (df.withColumn("_guard", guard_label(F.col("topic"), F.col("payload")))
            .withColumn("_text", F.col("payload").cast("string")))
    # Other rows have no text to parse. A condition around the parser instead would run it once for each use of its result.
    step = step.withColumn("_text", F.when(F.col("_guard").isNull() & F.is_valid_utf8(text), text))
    step = step.withColumn("_parsed", strict_parse(text))
    step = step.withColumns({
        "_ok": F.coalesce(F.col("_parsed.ok"), F.lit(False)),
        "value": F.col("_parsed.value"),
        "_first": F.when(F.col("_parsed.ok"), F.regexp_extract(text, "^[ \\t\\n\\r]*(.)", 1)),
    })
    return step.withColumn("_root", root_type_of_first(F.col("_first"))).drop("_first")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``outcome``, the parsed payload ``value`` and schema ``errors`` to every message.

    ``value`` and ``errors`` are NULL for rows stopped by the guard or by malformed JSON.
    The columns ``_kind_*`` and ``_str_*`` describe the payload keys for later steps.
    """
    parsed = with_key_kinds(with_parsed(messages))
    with_errors = parsed.withColumn(
        "errors", F.when(F.col("_ok"), F.when(F.col("_root") != "object", F.array(F.lit("$root")))
                         .otherwise(payload_errors())))
    outcome = (F.when(F.col("_guard").isNotNull(), F.col("_guard"))
               .when(~F.col("_ok"), "malformed_json")
               .when(F.size("errors") > 0, "invalid_schema")
               .when(F.size(F.split("topic", "/")) < 3, "short_topic")
               .otherwise("processed"))
    keep = [c for c in with_errors.columns if c.startswith("_kind_") or c.startswith("_str_")]
    return with_errors.select(*messages.columns, outcome.alias("outcome"), "value", "errors", *keep)


def payload_parse(messages: DataFrame) -> DataFrame:
    """One row per guarded message: whether the payload is malformed and its root type."""
    parsed = with_parsed(message_guard(messages))
    return parsed.select("msg_id", (~F.col("_ok")).alias("malformed"), F.col("_root").alias("root_type"))


def payload_validate(classified: DataFrame) -> DataFrame:
    """One row per well-formed payload with its rule violations."""
    return (classified.filter(F.col("errors").isNotNull())
            .select("msg_id", (F.size("errors") == 0).alias("valid"), "errors"))


def ingest_outcomes(classified: DataFrame) -> DataFrame:
    """Message count per outcome; all seven outcomes are always present."""
    spark = classified.sparkSession
    zeros = spark.createDataFrame([(o, 0, i) for i, o in enumerate(OUTCOMES)],
                                  "outcome string, _n int, _order int")
    counts = classified.select("outcome", F.lit(1).alias("_n"), F.lit(None).cast("int").alias("_order"))
    return (counts.unionByName(zeros).groupBy("outcome")
            .agg(F.sum("_n").cast("bigint").alias("messages"), F.min("_order").alias("_order"))
            .coalesce(1).sortWithinPartitions("_order").drop("_order"))


def ingest_rates(classified: DataFrame) -> DataFrame:
    """Processed and schema-invalid messages per minute of arrival."""
    return (classified
            .groupBy(F.date_trunc("minute", "received_at").alias("minute"))
            .agg(F.count_if(F.col("outcome") == "processed").alias("processed"),
                 F.count_if(F.col("outcome") == "invalid_schema").alias("invalid"))
            .select("minute", "processed", "invalid",
                    (F.col("processed") / 60.0).alias("processed_per_second"),
                    (F.col("invalid") / 60.0).alias("invalid_per_second")))


def topic_identity(messages: DataFrame) -> DataFrame:
    """Gateway and tag MAC of each guarded message with at least three topic segments."""
    seg = F.split("topic", "/")
    return (message_guard(messages).filter(F.size(seg) >= 3)
            .select("msg_id",
                    F.regexp_replace(F.get(seg, 1), "[^A-Fa-f0-9:]", "").alias("gateway_id"),
                    F.regexp_replace(F.get(seg, 2), "[^A-Fa-f0-9:]", "").alias("device_id")))


def with_event_time(classified: DataFrame, offset_seconds: float = 0.0, name: str = "ts") -> DataFrame:
    """Adds the event time from ``ts`` (even when null or blank), else ``gwts``, plus an offset.

    Numbers are seconds since the epoch; the result is truncated toward zero to
    whole milliseconds. NULL when neither key is present. Needs the ``_kind_*``
    and ``_str_*`` columns of :func:`classify_messages`.
    """
    use_ts = F.col("_kind_ts").isNotNull()
    step = classified.withColumns({
        "_src_kind": F.when(use_ts, F.col("_kind_ts")).otherwise(F.col("_kind_gwts")),
        "_src_str": F.when(use_ts, F.col("_str_ts")).otherwise(F.col("_str_gwts")),
        "_src_num": F.when(use_ts, F.try_variant_get("value", "$.ts", "double"))
        .otherwise(F.try_variant_get("value", "$.gwts", "double")),
    })
    number_text = F.regexp_extract(F.col("_src_str"), TIMESTAMP_STRING, 1)
    seconds = (F.when(F.col("_src_kind") == "number", F.col("_src_num"))
               .when(F.col("_src_kind") == "null", F.lit(0.0))
               .when(F.col("_src_kind") == "string", F.coalesce(number_text.try_cast("double"), F.lit(0.0))))
    step = step.withColumn("_ms", (seconds + F.lit(float(offset_seconds))) * F.lit(1000.0))
    ok = F.col("_ms").isNotNull() & ~F.isnan("_ms") & (F.abs("_ms") <= F.lit(float(MAX_EPOCH_MS)))
    step = step.withColumn(name, F.when(ok, F.timestamp_millis(F.when(ok, F.col("_ms")).cast("bigint"))))
    return step.drop("_src_kind", "_src_str", "_src_num", "_ms")


def event_times(classified: DataFrame, offset_seconds: float = 0.0) -> DataFrame:
    """Event time of every processed message."""
    processed = classified.filter(F.col("outcome") == "processed")
    return with_event_time(processed, offset_seconds).select("msg_id", "ts")
