"""The serving layer over small streams, and the run from emitter log to answers."""

from datetime import datetime, timedelta, timezone

from helpers import rows
from shoptally.plans import streams
from shoptally.schema import WIRE_SCHEMA
from shoptally.streaming import serving

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def record(partition, offset, minute, product=b"1"):
    return (b"PRODUCT_VIEWED", product, "product-events", partition, offset, START + timedelta(minutes=minute), 0)


def test_every_record_counts_once_for_every_cutoff(spark, scratch):
    # Offset 2 is late: stamped before records at lower offsets. One record has a copy.
    wire = [record(0, 0, 0), record(0, 1, 30), record(0, 2, 5), record(0, 2, 5), record(1, 0, 1, None)]
    spark.createDataFrame(wire, WIRE_SCHEMA).write.parquet(f"{scratch}/topic")
    speed = {}
    for minute in (-1, 10, 60):
        view = f"{scratch}/view{minute}"
        serving.write_batch_view(spark.read.parquet(f"{scratch}/topic"), START + timedelta(minutes=minute), view)
        stream = spark.readStream.schema(WIRE_SCHEMA).parquet(f"{scratch}/topic")
        serving.start_speed_counts(stream, view, {"availableNow": True}).awaitTermination()
        served = serving.serve_counts(spark, view)
        assert rows(served, "product", "eventCount") == [("1", 3), (None, 1)]
        speed[minute] = rows(served, "product", "speed_count")
    assert speed == {-1: [("1", 3), (None, 1)], 10: [("1", 2), (None, 0)], 60: [("1", 0), (None, 0)]}


def test_readers_see_one_generation_or_the_next(spark, scratch):
    def arrive(*wire):
        spark.createDataFrame(wire, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    arrive(record(0, 0, 0), record(0, 1, 30))
    served = serving.ServedCounts(
        spark, f"{scratch}/serving", lambda: spark.read.schema(WIRE_SCHEMA).parquet(f"{scratch}/topic"),
        lambda: spark.readStream.schema(WIRE_SCHEMA).parquet(f"{scratch}/topic"),
    )
    columns = ("batch_count", "speed_count", "eventCount")
    served.replace_view(START + timedelta(minutes=10))
    try:
        assert rows(served.read(), *columns) == [(1, 1, 2)]
        # The stream goes on, late records included, and the old generation is read until the new one has caught up.
        arrive(record(0, 2, 5), record(0, 3, 60))
        served.running.processAllAvailable()
        old = served.read()
        assert rows(old, *columns) == [(1, 3, 4)]
        served.replace_view(START + timedelta(minutes=40))
        assert rows(served.read(), *columns) == [(3, 1, 4)]
        assert rows(old, *columns) == [(1, 3, 4)]
        arrive(record(0, 4, 61))
        served.running.processAllAvailable()
        assert rows(served.read(), *columns) == [(3, 2, 5)]
    finally:
        served.stop()


def test_second_run_from_log_to_dashboard_changes_nothing(spark, data_dir, scratch):
    store = f"{data_dir}/sf0.001"
    first = rows(streams.emitter_log_to_dashboard(spark, store, f"{scratch}/run"))
    changelog = rows(spark.read.parquet(f"{scratch}/run/event_counts"))
    assert rows(streams.emitter_log_to_dashboard(spark, store, f"{scratch}/run")) == first
    assert rows(spark.read.parquet(f"{scratch}/run/event_counts")) == changelog
