"""Operators over the event emitter's log: what was sent, and what went missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.counts import count_events
from shoptally.operators.keys import full_join_on_keys
from shoptally.schema import COUNT_KEY, EVENT_TYPES


def distinct_emitted(emitted: DataFrame) -> DataFrame:
    """One row per emitted event: a tick sent twice repeats its rows as exact copies."""
    return emitted.select("tick", "ts", "eventType", "product").distinct()


def emitted_counts(emitted: DataFrame) -> DataFrame:
    """Events the emitter logged per (product, eventType)."""
    return count_events(distinct_emitted(emitted))


def incomplete_ticks(emitted: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Ticks missing one of the event types, with the absent names in text order.

    ``collect_set`` per tick is bounded by the number of types, and copies of a
    tick collapse in the partial aggregate before the shuffle.
    """
    expected = F.array(*[F.lit(t) for t in sorted(event_types)])
    per_tick = emitted.groupBy("tick").agg(F.collect_set("eventType").alias("_types"))
    return per_tick.select(
        "tick",
        F.size("_types").cast("long").alias("present"),
        F.array_sort(F.array_except(expected, F.col("_types"))).alias("missing"),
    ).where(F.size("missing") > 0)


def delivery_audit(emitted: DataFrame, received: DataFrame) -> DataFrame:
    """Per key, events logged against records received; absent sides count 0.

    ``received`` holds ``(product, eventType, eventCount)``. ``missing`` is
    negative when more arrived than were logged.
    """
    e = emitted_counts(emitted).withColumnRenamed("eventCount", "emitted")
    r = received.withColumnRenamed("eventCount", "received")
    both = full_join_on_keys(e, r, COUNT_KEY)
    emitted_n = F.coalesce(F.col("emitted"), F.lit(0)).cast("long")
    received_n = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    return both.select(
        *COUNT_KEY,
        emitted_n.alias("emitted"),
        received_n.alias("received"),
        (emitted_n - received_n).alias("missing"),
    )
