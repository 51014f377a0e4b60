"""sensorlake: Spark jobs for Bluetooth environment-sensor telemetry.

Gateways publish tag readings to a message broker. This package turns the landed
message log into typed readings and measurement tables, keeps a device registry,
derives climate, motion and battery metrics, maintains hourly rollups with
retention, exports time-series points, and audits gateway configuration
documents. Every job is a DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
