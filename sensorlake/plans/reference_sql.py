"""Reference SQL (DuckDB dialect) for queries that plain SQL over the stored tables can state.

Each statement reads the tables as views named after them and returns the
same rows as the query of the same name. The test suite compares both.
"""

from __future__ import annotations

# Stored hourly rows joined to the stored registry on the device key.
HOURLY_CALCULATED_SQL = """
SELECT h.*, d.device_id, d.device_name, d.gateway_id, d.gateway_name
FROM hourly_archive h JOIN known_devices d ON d.id = h.device_fk
"""

# The message log with its declared columns, every row as stored.
MESSAGE_SOURCE_SQL = """
SELECT msg_id, topic, payload, received_at FROM gateway_messages
"""

# Messages passing the size and topic guard.
MESSAGE_GUARD_SQL = """
SELECT msg_id, topic, payload, received_at FROM gateway_messages
WHERE octet_length(payload) <= 8192 AND starts_with(topic, 'ruuvi/') AND NOT ends_with(topic, 'gw_status')
"""

# Messages matching the default subscription 'ruuvi/#'.
TOPIC_FILTER_SQL = """
SELECT msg_id, topic, payload, received_at FROM gateway_messages
WHERE topic = 'ruuvi' OR starts_with(topic, 'ruuvi/')
"""

# Identity of guarded messages with at least three topic segments.
TOPIC_IDENTITY_SQL = """
SELECT msg_id,
       regexp_replace(split_part(topic, '/', 2), '[^A-Fa-f0-9:]', '', 'g') AS gateway_id,
       regexp_replace(split_part(topic, '/', 3), '[^A-Fa-f0-9:]', '', 'g') AS device_id
FROM gateway_messages
WHERE octet_length(payload) <= 8192 AND starts_with(topic, 'ruuvi/') AND NOT ends_with(topic, 'gw_status')
  AND len(string_split(topic, '/')) >= 3
"""

ORACLE_SQL = {
    "hourly_calculated": HOURLY_CALCULATED_SQL,
    "message_source": MESSAGE_SOURCE_SQL,
    "message_guard": MESSAGE_GUARD_SQL,
    "topic_filter": TOPIC_FILTER_SQL,
    "topic_identity": TOPIC_IDENTITY_SQL,
}
