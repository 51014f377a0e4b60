"""A row-at-a-time model of the ingest rules, used only to check the Spark jobs.

It follows the written rules directly with the Python standard library, one
message at a time, so it shares no code with the package under test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

OUTCOMES = ["oversize", "foreign_topic", "gateway_status", "malformed_json", "invalid_schema",
            "short_topic", "processed"]
NUMBER_KEYS = ["rssi", "temperature", "humidity", "pressure", "accelX", "accelY", "accelZ", "voltage",
               "txPower", "movementCounter", "measurementSequenceNumber", "dataFormat"]
METRICS = [("rssi", "rssi"), ("temperature", "temperature"), ("humidity", "humidity"), ("pressure", "pressure"),
           ("accelX", "acceleration_x"), ("accelY", "acceleration_y"), ("accelZ", "acceleration_z"),
           ("voltage", "battery_voltage"), ("txPower", "tx_power"), ("movementCounter", "movement_counter"),
           ("measurementSequenceNumber", "measurement_sequence_number"), ("dataFormat", "data_format")]
WS = "\t\n\x0b\f\r                  　﻿"
TS_RE = re.compile(f"^[{WS}]*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)?[{WS}]*$")
MAC_RE = re.compile(r"^([0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2}$")
LIMITS = {"rssi": (0, -32768, 32767), "temperature": (4, -999.9999, 999.9999),
          "humidity": (4, -999.9999, 999.9999), "pressure": (0, 0, 4294967295),
          "acceleration_x": (4, -999.9999, 999.9999), "acceleration_y": (4, -999.9999, 999.9999),
          "acceleration_z": (4, -999.9999, 999.9999), "battery_voltage": (3, -99.999, 99.999),
          "tx_power": (0, -128, 127), "movement_counter": (0, 0, 65535),
          "measurement_sequence_number": (0, 0, 16777215), "data_format": (0, 0, 255)}


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def strict_json(raw: bytes):
    """(ok, value) for exactly one RFC 8259 JSON text in UTF-8 without duplicate keys."""
    try:
        text = raw.decode("utf-8")
        return True, json.loads(text, object_pairs_hook=_no_dups, parse_constant=_bad_constant)
    except (UnicodeDecodeError, ValueError, _Dup, RecursionError):
        return False, None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def payload_errors(value) -> list[str]:
    if not isinstance(value, dict):
        return ["$root"]
    errors = []
    for key, v in value.items():
        if key == "gw_mac":
            ok = isinstance(v, str) and MAC_RE.match(v) is not None
        elif key in ("id", "data", "coords"):
            ok = isinstance(v, str)
        elif key == "aoa":
            ok = isinstance(v, list)
        elif key in ("ts", "gwts"):
            ok = v is None or _is_number(v) or (isinstance(v, str) and TS_RE.match(v) is not None)
        elif key in NUMBER_KEYS:
            ok = _is_number(v)
        else:
            ok = True
        if not ok:
            errors.append(key)
    return sorted(errors)


def classify(topic: str, payload: bytes):
    if len(payload) > 8192:
        return "oversize", None, None
    if not topic.startswith("ruuvi/"):
        return "foreign_topic", None, None
    if topic.endswith("gw_status"):
        return "gateway_status", None, None
    ok, value = strict_json(payload)
    if not ok:
        return "malformed_json", None, None
    errors = payload_errors(value)
    if errors:
        return "invalid_schema", value, errors
    if len(topic.split("/")) < 3:
        return "short_topic", value, errors
    return "processed", value, errors


def event_ms(value: dict, offset: float = 0.0):
    src = value["ts"] if "ts" in value else value.get("gwts", "__absent__")
    if src == "__absent__":
        return None
    if src is None:
        seconds = 0.0
    elif isinstance(src, str):
        m = TS_RE.match(src)
        seconds = float(m.group(1)) if m.group(1) else 0.0
    else:
        seconds = float(src)
    ms = (seconds + offset) * 1000.0
    if math.isnan(ms) or abs(ms) > 8.64e15:
        return None
    return int(ms)


def reduce_mac(s: str) -> str:
    return re.sub(r"[^A-Fa-f0-9:]", "", s)


def name_map(rows):
    best = {}
    for mac, name, pos in rows:
        if mac not in best or pos > best[mac][0]:
            best[mac] = (pos, name)
    return {k: v[1] for k, v in best.items()}


def reading(msg_id, topic, received_at, value, tags, gws):
    seg = topic.split("/")
    gw, dev = reduce_mac(seg[1]), reduce_mac(seg[2])
    r = {"msg_id": msg_id, "received_at": received_at, "device_id": dev, "gateway_id": gw,
         "device_name": tags.get(dev) if tags.get(dev) is not None else dev,
         "gateway_name": gws.get(gw) if gws.get(gw) is not None else gw,
         "coordinates": value.get("coords", ""), "raw_data": value.get("data", ""),
         "ts_ms": event_ms(value)}
    for key, col in METRICS:
        r[col] = float(value[key]) if key in value else None
    return r


def device_key(device_id: str, gateway_id: str) -> int:
    digest = hashlib.md5(f"{device_id.upper()}/{gateway_id.upper()}".encode()).hexdigest()
    return int(digest[:15], 16)


def _round(x: float, scale: int) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def conform(r: dict):
    """(measurement row or None, sorted reasons)."""
    reasons = []
    if r["ts_ms"] is None:
        reasons.append("missing_ts")
    if r["device_id"] == "" or len(r["device_id"]) > 17:
        reasons.append("bad_device_id")
    if r["gateway_id"] == "" or len(r["gateway_id"]) > 17:
        reasons.append("bad_gateway_id")
    if len(r["device_name"]) > 100 or len(r["gateway_name"]) > 100:
        reasons.append("long_name")
    row = {"id": r["msg_id"], "ts_ms": r["ts_ms"], "device_fk": device_key(r["device_id"], r["gateway_id"])}
    for col, (scale, lo, hi) in LIMITS.items():
        x = r[col]
        if x is None:
            row[col] = None
            continue
        v = _round(x, scale)
        if not (Decimal(str(lo)) <= v <= Decimal(str(hi))):
            reasons.append(f"range:{col}")
        row[col] = int(v) if scale == 0 else v
    reasons.sort()
    return (None if reasons else row), reasons


def to_utc_ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round(ts.timestamp() * 1000)


def registry(known: list[dict], accepted: list[dict]) -> dict[int, dict]:
    """Registry after upserting the pairs of accepted readings (dicts with reading fields)."""
    reg = {k["id"]: dict(k) for k in known}
    pairs: dict[int, list[dict]] = {}
    for r in accepted:
        pairs.setdefault(device_key(r["device_id"], r["gateway_id"]), []).append(r)
    for fk, rows in pairs.items():
        newest = max(rows, key=lambda r: (r["received_at"], r["msg_id"]))
        first = min(rows, key=lambda r: (r["received_at"], r["msg_id"]))
        last = max(r["received_at"] for r in rows)
        if fk in reg:
            reg[fk].update(device_name=newest["device_name"], gateway_name=newest["gateway_name"],
                           last_seen=max(reg[fk]["last_seen"], last))
        else:
            reg[fk] = {"id": fk, "device_id": first["device_id"], "gateway_id": first["gateway_id"],
                       "device_name": newest["device_name"], "gateway_name": newest["gateway_name"],
                       "first_seen": min(r["received_at"] for r in rows), "last_seen": last}
    return reg


def _avg(values: list[Decimal], scale: int):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return (sum(vals) / Decimal(len(vals))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def battery_pct(v) -> Decimal:
    if v is None:
        return Decimal(0)
    v = Decimal(v)
    if v >= Decimal("3.0"):
        return Decimal(100)
    if v >= Decimal("2.9"):
        return 75 + (v - Decimal("2.9")) * 250
    if v >= Decimal("2.7"):
        return 50 + (v - Decimal("2.7")) * 125
    if v >= Decimal("2.5"):
        return 25 + (v - Decimal("2.5")) * 125
    if v >= Decimal("2.0"):
        return (v - Decimal("2.0")) * 50
    return Decimal(0)


def hourly_rollup(measurements: list[dict], hour_start_ms: int) -> dict[tuple, dict]:
    """Exact columns of the hourly rollup keyed by (device_fk, hour start ms)."""
    groups: dict[tuple, list[dict]] = {}
    for m in measurements:
        if m["ts_ms"] < hour_start_ms:
            groups.setdefault((m["device_fk"], m["ts_ms"] // 3_600_000 * 3_600_000), []).append(m)
    out = {}
    for key, rows in groups.items():
        mc = [r["movement_counter"] for r in rows if r["movement_counter"] is not None]
        pct = _avg([battery_pct(r["battery_voltage"]) for r in rows], 3)
        out[key] = {
            "sample_count": len(rows),
            "rssi": _avg([None if r["rssi"] is None else Decimal(r["rssi"]) for r in rows], 2),
            "temperature": _avg([r["temperature"] for r in rows], 4),
            "humidity": _avg([r["humidity"] for r in rows], 4),
            "pressure": _avg([None if r["pressure"] is None else Decimal(r["pressure"]) for r in rows], 4),
            "acceleration_x": _avg([r["acceleration_x"] for r in rows], 4),
            "battery_voltage": _avg([r["battery_voltage"] for r in rows], 3),
            "movement_counter_delta": (max(mc) - min(mc)) if mc else None,
            "battery_percentage": pct.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
            "temperature_min": min((r["temperature"] for r in rows if r["temperature"] is not None), default=None),
        }
    return out
