"""MAC handling and deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reduce_topic_mac(c: Column) -> Column:
    """Keep only hex digits and ':' of a topic segment, keeping case."""
    return F.regexp_replace(c, "[^A-Fa-f0-9:]", "")


def normalize_mac(c: Column) -> Column:
    """Upper-case and keep only hex digits, so spellings of one MAC compare equal."""
    return F.regexp_replace(F.upper(c), "[^A-F0-9]", "")


def hash_key(text: Column) -> Column:
    """First 15 hex digits of the MD5 of ``text`` read as a non-negative long."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def device_key(device_id: Column, gateway_id: Column) -> Column:
    """Key of a (tag, gateway) pair; case of either MAC does not matter."""
    return hash_key(F.concat(F.upper(device_id), F.lit("/"), F.upper(gateway_id)))


def hourly_key(device_fk: Column, ts_hour: Column) -> Column:
    """Key of an hourly row: hash of '<device_fk>/<epoch seconds of the hour>'."""
    return hash_key(F.concat(device_fk.cast("string"), F.lit("/"),
                             F.unix_seconds(ts_hour).cast("string")))
