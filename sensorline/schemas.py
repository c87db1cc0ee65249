"""Record schemas of the two topics and their processed forms."""

from pyspark.sql import types as T

# Message envelope as a topic capture or Spark's Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TX_ENVELOPE = T.StructType(ENVELOPE.fields + [
    T.StructField("producer_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
])

# Device reading (readings topic): JSON keyed by device id.
DEVICE_READING = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("temperature", T.FloatType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("timestamp", T.LongType()),  # epoch milliseconds
])

# Sensor reading (transactional topic): JSON or a dict literal keyed by sensor id.
SENSOR_READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),  # epoch seconds with fraction
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

# Processed reading written by the alert pipeline.
PROCESSED_READING = T.StructType([
    T.StructField("originalDeviceId", T.StringType()),
    T.StructField("readingTemperature", T.FloatType()),
    T.StructField("readingHumidity", T.FloatType()),
    T.StructField("originalTimestamp", T.LongType()),
    T.StructField("processedTimestamp", T.LongType()),
    T.StructField("alertStatus", T.StringType()),
])

# Transaction outcomes written into the transactional topic.
TX_MARKERS = T.StructType([
    *(field for field in ENVELOPE.fields if field.name in ("topic", "partition", "offset", "timestamp")),
    T.StructField("producer_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("marker", T.StringType()),  # COMMIT or ABORT
])

POSITION = ["topic", "partition", "offset"]
