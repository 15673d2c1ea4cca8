"""Delivery audits: emitter log against topic, and stored changelog against topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.columns import as_utf8
from shoptally.operators import changelog as cl
from shoptally.operators import counts, emitter, records
from shoptally.plans.changelog import LATEST_SQL
from shoptally.plans.duck import DECODED
from shoptally.sources import generator, tables
from shoptally.sources.topic import publish_events, read_records
from shoptally.sources.workspace import new_folder

# Ticks per folder partition of published records.
TICKS_PER_PARTITION = 100_000


def _received(spark: SparkSession, folder: str) -> DataFrame:
    decoded = records.decode_events(records.distinct_records(tables.wire_records(spark, folder), ("key", "value")))
    return counts.count_events(decoded)


RECEIVED_SQL = f"SELECT product, eventType, count(*)::BIGINT AS eventCount FROM ({DECODED}) GROUP BY ALL"

EMITTED_SQL = """
SELECT product, eventType, count(*)::BIGINT AS eventCount
FROM (SELECT DISTINCT * FROM emitted_events) GROUP BY product, eventType
"""


def emitted_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events the emitter logged per product and event type."""
    return emitter.emitted_counts(tables.emitted_events(spark, folder))


EMITTED_EVENT_COUNTS_SQL = EMITTED_SQL


def incomplete_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Emitter ticks that did not send all three event types."""
    return emitter.incomplete_ticks(tables.emitted_events(spark, folder))


INCOMPLETE_TICKS_SQL = """
SELECT tick, count(DISTINCT eventType)::BIGINT AS present,
       list_sort(list_filter(['PRODUCT_ADDED_TO_CART', 'PRODUCT_PURCHASED', 'PRODUCT_VIEWED'],
                             lambda t: NOT list_contains(list(eventType), t))) AS missing
FROM emitted_events GROUP BY tick HAVING count(DISTINCT eventType) < 3
"""


def emitted_vs_received_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, events logged by the emitter against records that reached the topic."""
    return emitter.delivery_audit(tables.emitted_events(spark, folder), _received(spark, folder))


EMITTED_VS_RECEIVED_COUNTS_SQL = f"""
SELECT coalesce(e.product, r.product) AS product, coalesce(e.eventType, r.eventType) AS eventType,
       coalesce(e.eventCount, 0)::BIGINT AS emitted, coalesce(r.eventCount, 0)::BIGINT AS received,
       (coalesce(e.eventCount, 0) - coalesce(r.eventCount, 0))::BIGINT AS missing
FROM ({EMITTED_SQL}) e FULL JOIN ({RECEIVED_SQL}) r
  ON e.product IS NOT DISTINCT FROM r.product AND e.eventType IS NOT DISTINCT FROM r.eventType
"""


def reconcile_changelog_with_wire(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest stored count differs from the count recomputed from the topic."""
    stored = cl.latest_counts(tables.event_counts(spark, folder))
    return cl.reconcile(stored, _received(spark, folder))


RECONCILE_CHANGELOG_WITH_WIRE_SQL = f"""
SELECT coalesce(s.product, r.product) AS product, coalesce(s.eventType, r.eventType) AS eventType,
       s.eventCount AS stored, r.eventCount AS received, s.eventCount - r.eventCount AS difference
FROM ({LATEST_SQL}) s FULL JOIN ({RECEIVED_SQL}) r
  ON s.product IS NOT DISTINCT FROM r.product AND s.eventType IS NOT DISTINCT FROM r.eventType
WHERE s.eventCount IS DISTINCT FROM r.eventCount
"""


def publish_emitted_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Encode the emitter's logged events as keyed records and publish each once.

    Records are added to a folder partitioned by tick range, unless they were
    published there before, so no event is published twice. Returns the
    records read back from the folder.
    """
    events = emitter.distinct_emitted(tables.emitted_events(spark, folder))
    published = events.select(
        "tick",
        as_utf8("eventType").alias("key"),
        as_utf8("product").alias("value"),
        F.col("ts").alias("timestamp"),
        F.floor(F.col("tick") / F.lit(TICKS_PER_PARTITION)).alias("tick_range"),
    )
    target = target or new_folder(spark, "published")
    publish_events(published, target, partition_by=("tick_range",), identity=("tick_range", "tick", "key"))
    return read_records(spark, target, published.schema).select("tick", "key", "value", "timestamp")


PUBLISH_EMITTED_EVENTS_SQL = """
SELECT DISTINCT tick, encode(eventType) AS key, encode(product) AS value, ts AS "timestamp"
FROM emitted_events
"""


def generate_events(spark: SparkSession, folder: str, n_products: int = 5, seed: int = 42) -> DataFrame:
    """The events the emitter makes for its logged ticks, one of each type per tick.

    They are repeatable, so what a lost tick would have sent can be made again.
    """
    return generator.events_of_ticks(tables.emitter_ticks(spark, folder).distinct(), n_products, seed=seed)


GENERATE_EVENTS_SQL = """
SELECT tick, ts, eventType,
       (CAST('0x' || substr(md5('42:' || tick || ':' || eventType), 1, 8) AS BIGINT) % 5)::VARCHAR AS product
FROM (SELECT DISTINCT tick, ts FROM emitter_ticks),
     (VALUES ('PRODUCT_VIEWED'), ('PRODUCT_ADDED_TO_CART'), ('PRODUCT_PURCHASED')) v(eventType)
"""
