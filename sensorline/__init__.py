"""sensorline: sensor telemetry pipelines on Spark.

Turns captured message-log topics (device readings, transactional sensor
readings, delivery reports) into typed readings, alert records, audits and
analytics, with the same DataFrame transforms in batch and in Structured
Streaming.
"""

__all__ = ["session", "schemas"]
