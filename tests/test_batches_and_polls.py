"""Replay of micro-batches and polls on small rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from helpers import rows
from shoptally.operators.asof import count_at
from shoptally.operators.polling import poll_charts, watch_periods
from shoptally.schema import CHANGELOG_SCHEMA, POLL_SCHEMA
from shoptally.streaming.counter import run_pipeline

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def record(partition, offset, product=b"1", key=b"PRODUCT_VIEWED"):
    return key, product, "t", partition, offset, NOON, 0


@pytest.mark.parametrize("chunk", [3, 1000])
def test_last_value_as_of_a_time_may_be_lower_than_earlier_ones(spark, chunk):
    points = [("a", 1, 9), ("a", 5, 2), ("a", 11, 4), (None, 2, 7)]
    probes = [("a", t) for t in range(14)] + [(None, 1), (None, 8), ("b", 3)]
    got = count_at(
        spark.createDataFrame(points, "k string, t long, w long"), spark.createDataFrame(probes, "k string, t long"),
        ["k"], "t", chunk_us=chunk, weight="w", agg="last",
    )
    expected = [(k, t, next((w for q, at, w in reversed(points) if q == k and at <= t), None)) for k, t in probes]
    assert set(rows(got)) == set(expected) and got.count() == len(expected)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def test_charts_show_counts_as_of_each_poll_and_skip_failed_ones(spark):
    log = [("1", "PRODUCT_VIEWED", 5, 1), ("1", "PRODUCT_VIEWED", 4, 1), ("1", "PRODUCT_VIEWED", 3, 4), ("1", "other", 9, 2)]
    polls = [(1, at(0), "1", 0), (1, at(1), "1", None), (1, at(2), "1", 3), (1, at(3), "1", 4), (1, at(3), "1", 4), (2, at(0), "x", 4)]
    got = poll_charts(
        spark.createDataFrame(polls, POLL_SCHEMA), spark.createDataFrame(log, CHANGELOG_SCHEMA), points=2
    )
    viewed = got.where("metric = 'viewed'").select("session_id", "time_label", "value", "title")
    assert rows(viewed) == [
        (1, "12:00:02", 5, "Viewed Events"), (1, "12:00:03", 3, "Viewed Events"), (2, "12:00:00", 0, "Viewed Events"),
    ]
    assert got.count() == 9 and got.where("metric <> 'viewed' and value <> 0").count() == 0


def test_watch_periods_of_a_table_and_a_stream(spark, scratch):
    # Two sessions keep one period going between them; a gap of exactly two seconds parts two periods.
    times = [(1, 0.0, 5), (2, 1.5, None), (1, 3.4, 6), (1, 3.4, 6), (2, 5.4, 6), (3, 100.0, None)]
    polls = spark.createDataFrame([(s, at(t), "1", b) for s, t, b in times] + [(9, at(0), " 1", 1)], POLL_SCHEMA)
    utc = lambda t: at(t).replace(tzinfo=None)
    expected = [
        (" 1", utc(0), utc(0), 1, 1, 0), ("1", utc(0), utc(3.4), 2, 3, 1), ("1", utc(5.4), utc(5.4), 1, 1, 0),
        ("1", utc(100), utc(100), 1, 1, 1),
    ]
    assert rows(watch_periods(polls)) == expected
    polls.repartition(3).write.parquet(f"{scratch}/polls")
    stream = spark.readStream.schema(POLL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/polls")
    periods = watch_periods(stream.withWatermark("polled_at", "1 hour"))
    query = periods.writeStream.outputMode("complete").format("memory").queryName("watched").trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch}/state").start().awaitTermination()
    assert rows(spark.table("watched")) == expected
