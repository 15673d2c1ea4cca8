"""Schemas and the event vocabulary shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The three known event types, in the order the dashboard shows them.
EVENT_TYPES = ("PRODUCT_VIEWED", "PRODUCT_ADDED_TO_CART", "PRODUCT_PURCHASED")

# Dashboard metric for each known event type, in the same order.
METRICS = ("viewed", "cart", "purchased")

METRIC_OF_TYPE = dict(zip(EVENT_TYPES, METRICS))



def counter_column(metric: str) -> str:
    """Summary column holding a metric's counter (``cart`` -> ``cart_count``)."""
    return f"{metric}_count"


# Summary column holding each known metric's counter.
COUNTER_OF_METRIC = {m: counter_column(m) for m in METRICS}

# Name of the topic the shop publishes its events to.
TOPIC = "product-events"

# Raw topic records, as a Kafka source delivers them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Identity of one topic record: copies share all three.
RECORD_ID = ("topic", "partition", "offset")

# Decoded events: key as the event type, value as the product id.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("eventType", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
    ]
)

# Running counts appended by the streaming count, one row per touched key and batch.
CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("eventType", T.StringType(), True),
        T.StructField("eventCount", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

COUNT_KEY = ("product", "eventType")

# Log of the event emitter: one event of each type per tick.
EMITTED_SCHEMA = T.StructType(
    [
        T.StructField("tick", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("eventType", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
    ]
)

# Timer log of the event emitter: every tick, also those whose events were lost.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

# Dashboard sessions that tracked one product from a start to a stop.
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("start", T.TimestampType(), True),
        T.StructField("stop", T.TimestampType(), True),
    ]
)

# Requests for one product's counters.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("product_id", T.StringType(), True),
    ]
)

# Offset log of the streaming count: how far each micro-batch read each topic partition.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("last_offset", T.LongType(), True),
    ]
)

# Dashboards' reads of one product's counters; a failed read has no batch.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("viewed_count", T.LongType(), False),
        T.StructField("cart_count", T.LongType(), False),
        T.StructField("purchased_count", T.LongType(), False),
    ]
)

TABLE_SCHEMAS = {
    "wire_records": WIRE_SCHEMA,
    "emitted_events": EMITTED_SCHEMA,
    "emitter_ticks": TICK_SCHEMA,
    "event_counts": CHANGELOG_SCHEMA,
    "tracking_sessions": SESSION_SCHEMA,
    "product_lookups": LOOKUP_SCHEMA,
    "stream_batches": BATCH_SCHEMA,
    "dashboard_polls": POLL_SCHEMA,
}
