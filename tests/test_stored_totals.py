"""Stored totals and summaries against direct counts, and lost events reported while the emitter runs."""

import random
from datetime import date, datetime, timedelta, timezone

from helpers import rows
from shoptally.operators import frequent
from shoptally.schema import EMITTED_SCHEMA, EVENT_TYPES, TICK_SCHEMA, WIRE_SCHEMA
from shoptally.streaming import lost_events

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def records_of(spark, events):
    made = [(t.encode(), None if p is None else p.encode(), "t", 0, i, at, 0) for i, (t, p, at) in enumerate(events)]
    return spark.createDataFrame(made, WIRE_SCHEMA)


def test_summaries_keep_frequent_products_only_and_a_day_can_be_replaced(spark, scratch):
    def day(number, **counts):
        return [("ANY", p, START + timedelta(days=number)) for p, n in counts.items() for _ in range(n)]

    frequent.write_summaries(records_of(spark, day(0, a=60, b=30, c=10) + day(3, b=5)), scratch, parts=10)
    summaries = frequent.read_summaries(spark, scratch)
    assert {r["day"]: (r["records"], sorted(map(tuple, r["products"]))) for r in summaries.collect()} == {
        date(2026, 3, 2): (100, [("a", 60), ("b", 30)]),
        date(2026, 3, 5): (5, [("b", 5)]),
    }
    frequent.write_summaries(records_of(spark, day(3, c=100)), scratch, parts=10)
    found = frequent.frequent_products(frequent.read_summaries(spark, scratch), days=4, share=3, parts=10)
    assert rows(found, "last_day", "product", "eventCount", "records") == [
        (date(2026, 3, 2), "a", 60, 100),
        (date(2026, 3, 2), "b", 30, 100),
        (date(2026, 3, 5), "a", 60, 200),
        (date(2026, 3, 5), "c", 100, 200),
    ]


def test_lost_events_are_reported_once_their_wait_is_over(spark, scratch):
    def at(tick):
        return START + timedelta(minutes=tick)

    def arrive(ticks, lost):
        sent = [(t, at(t), kind, "p") for t in ticks for kind in EVENT_TYPES if kind not in lost.get(t, ())]
        spark.createDataFrame([(t, at(t)) for t in ticks] * 2, TICK_SCHEMA).write.mode("append").parquet(f"{scratch}/ticks")
        spark.createDataFrame(sent, EMITTED_SCHEMA).write.mode("append").parquet(f"{scratch}/events")

    def watch():
        ticks, events = (spark.readStream.schema(s).parquet(f"{scratch}/{n}") for s, n in ((TICK_SCHEMA, "ticks"), (EMITTED_SCHEMA, "events")))
        lost_events.start_watch(ticks, events, f"{scratch}/out", "5 minutes", {"availableNow": True}).awaitTermination()
        return rows(lost_events.reported(spark, f"{scratch}/out"), "tick", "present")

    arrive(range(20), {3: EVENT_TYPES, 7: EVENT_TYPES[:1], 18: EVENT_TYPES[1:]})
    assert watch() == [(3, 0), (7, 2)]
    arrive(range(20, 22), {})
    assert watch() == [(3, 0), (7, 2)]
    lost_events.beat(spark, f"{scratch}/out", at(40))
    assert watch() == [(3, 0), (7, 2), (18, 1)]
