"""Streaming jobs over staged micro-batches: update-mode rows, restarts, replays and landing."""

import os
from datetime import datetime, timedelta, timezone

from helpers import rows
from shoptally.operators import changelog as cl
from shoptally.operators import series
from shoptally.plans import streams
from shoptally.schema import WIRE_SCHEMA
from shoptally.sources.changelog import read_batches, write_batch
from shoptally.sources.topic import read_event_stream
from shoptally.streaming import counter, landing, session_series, summary

T0 = datetime(2026, 3, 5, tzinfo=timezone.utc)
V, C, P = b"PRODUCT_VIEWED", b"PRODUCT_ADDED_TO_CART", b"PRODUCT_PURCHASED"


def record(offset, key, value, seconds=0, partition=0):
    return (key, value, "product-events", partition, offset, T0 + timedelta(seconds=seconds), 0)


def stage(spark, folder, batches):
    """Write each list of records as one file, in order, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        part = f"{folder}-parts/{i}"
        spark.createDataFrame(batch, WIRE_SCHEMA).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = f"{folder}/batch-{i:04d}.parquet"
                os.link(f"{part}/{name}", target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


# The worked example: one tick per micro-batch, with a copy of one record in batch 1.
WORKED = [
    [record(0, V, b"3", 0), record(1, C, b"1", 0), record(2, P, b"3", 0)],
    [record(3, V, b"3", 1), record(4, C, b"1", 1), record(5, P, b"0", 1), record(5, P, b"0", 1)],
    [record(6, V, b"3", 2), record(7, C, b"4", 2), record(8, P, b"0", 2)],
]


def run_counter(spark, source, out):
    stream = read_event_stream(spark, source, max_files_per_trigger=1)
    q = counter.run_pipeline(stream, f"{out}/log", f"{out}/ck", {"availableNow": True})
    q.awaitTermination()


def test_update_mode_rows_per_micro_batch(spark, scratch):
    stage(spark, f"{scratch}/in", WORKED)
    run_counter(spark, f"{scratch}/in", f"{scratch}/out")
    log = read_batches(spark, f"{scratch}/out/log")
    assert rows(log, "batch_id", "product", "eventType", "eventCount") == sorted(
        [
            (0, "3", "PRODUCT_VIEWED", 1), (0, "1", "PRODUCT_ADDED_TO_CART", 1), (0, "3", "PRODUCT_PURCHASED", 1),
            (1, "3", "PRODUCT_VIEWED", 2), (1, "1", "PRODUCT_ADDED_TO_CART", 2), (1, "0", "PRODUCT_PURCHASED", 1),
            (2, "3", "PRODUCT_VIEWED", 3), (2, "4", "PRODUCT_ADDED_TO_CART", 1), (2, "0", "PRODUCT_PURCHASED", 2),
        ]
    )
    latest = cl.summaries_for(
        cl.product_summary(log), spark.createDataFrame([("3",)], "p string"), "p"
    )
    assert rows(latest, "viewed_count", "cart_count", "purchased_count") == [(3, 0, 1)]


def test_restart_continues_counts_and_batch_ids(spark, scratch):
    stage(spark, f"{scratch}/in", WORKED[:2])
    run_counter(spark, f"{scratch}/in", f"{scratch}/out")
    stage_more = WORKED[2:] + [[record(9, V, b"3", 3)]]
    for i, batch in enumerate(stage_more, start=2):
        spark.createDataFrame(batch, WIRE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/more-{i}")
        for name in os.listdir(f"{scratch}/more-{i}"):
            if name.endswith(".parquet"):
                target = f"{scratch}/in/batch-{i:04d}.parquet"
                os.link(f"{scratch}/more-{i}/{name}", target)
                os.utime(target, (1_800_000_000 + i, 1_800_000_000 + i))
    run_counter(spark, f"{scratch}/in", f"{scratch}/out")
    log = read_batches(spark, f"{scratch}/out/log")
    assert sorted({r[0] for r in rows(log, "batch_id")}) == [0, 1, 2, 3]
    views = rows(log.where("product = '3' AND eventType = 'PRODUCT_VIEWED'"), "batch_id", "eventCount")
    assert views == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_replayed_batch_replaces_its_rows(spark, scratch):
    out = f"{scratch}/log"
    batch = spark.createDataFrame([("3", "PRODUCT_VIEWED", 2)], "product string, eventType string, eventCount long")
    write_batch(batch, 0, out)
    write_batch(batch, 1, out)
    write_batch(batch, 1, out)
    assert read_batches(spark, out).count() == 2


def test_result_does_not_depend_on_batch_boundaries(spark, scratch):
    flat = [r for b in WORKED for r in b]
    stage(spark, f"{scratch}/one", [flat])
    stage(spark, f"{scratch}/many", [[r] for r in flat])
    run_counter(spark, f"{scratch}/one", f"{scratch}/o1")
    run_counter(spark, f"{scratch}/many", f"{scratch}/o2")
    a = counter.counts_from_changelog(spark, f"{scratch}/o1/log")
    b = counter.counts_from_changelog(spark, f"{scratch}/o2/log")
    assert rows(a) == rows(b)
    assert sum(r[2] for r in rows(a)) == 9


def test_landing_restart_neither_loses_nor_repeats(spark, scratch):
    # Made-up records with a copy, a NULL key and bytes that are not UTF-8.
    batches = [
        [record(0, V, b"3"), record(0, V, b"3"), record(1, None, b"\xff\xfe1")],
        [record(2, b"signup", b""), record(3, C, None)],
    ]
    stage(spark, f"{scratch}/in", batches[:1])
    src = read_event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    landing.start_landing(src, f"{scratch}/events", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    stage(spark, f"{scratch}/in2", batches[1:])
    os.link(
        next(f"{scratch}/in2/{n}" for n in os.listdir(f"{scratch}/in2") if n.endswith(".parquet")),
        f"{scratch}/in/batch-0001.parquet",
    )
    os.utime(f"{scratch}/in/batch-0001.parquet", (1_900_000_000, 1_900_000_000))
    src = read_event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    landing.start_landing(src, f"{scratch}/events", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    landed = spark.read.parquet(f"{scratch}/events")
    assert rows(landed, "offset") == [(0,), (1,), (2,), (3,)]
    assert rows(landed.where("offset = 1"), "eventType") == [(None,)]


def test_streamed_summary_matches_batch(spark, scratch):
    stage(spark, f"{scratch}/in", WORKED)
    src = read_event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    summary.start_product_summary(src, f"{scratch}/s", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    got = rows(summary.current_summary(spark, f"{scratch}/s"))
    assert got == [("0", 0, 0, 2), ("1", 0, 2, 0), ("3", 3, 0, 1), ("4", 0, 1, 0)]


def test_streamed_session_series_matches_batch_with_late_records(spark, scratch):
    # Records arrive out of event-time order: the last batch holds early and late events.
    batches = [
        [record(0, V, b"3", 10), record(1, V, b"3", 3700)],
        [record(2, V, b"3", 3605), record(3, C, b"3", 3601)],
        [record(4, V, b"3", -7200), record(5, P, b"7", 3602), record(6, V, b"3", 3603)],
    ]
    stage(spark, f"{scratch}/in", batches)
    sessions = spark.createDataFrame(
        [
            (1, "3", T0 + timedelta(seconds=3599, milliseconds=500), T0 + timedelta(seconds=3606)),
            (2, "7", T0 + timedelta(seconds=3600), T0 + timedelta(seconds=3603)),
        ],
        "session_id long, product string, start timestamp, stop timestamp",
    )
    src = read_event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    session_series.start_session_series(src, f"{scratch}/ss", {"availableNow": True}).awaitTermination()
    streamed = session_series.series_from_changelogs(spark, sessions, f"{scratch}/ss")
    from shoptally.operators.records import metric_points

    wire = spark.createDataFrame([r for b in batches for r in b], WIRE_SCHEMA)
    batch = series.tracked_series(metric_points(wire), sessions)
    assert rows(streamed) == rows(batch)
    viewed_1 = [v for _, v in rows(batch.where("session_id = 1 AND metric = 'viewed'"), "sample_ts", "value")]
    assert viewed_1 == [2, 2, 2, 2, 3, 3, 4]


def _add_batch(spark, folder, name, batch, mtime):
    part = f"{folder}-parts/{name}"
    spark.createDataFrame(batch, WIRE_SCHEMA).coalesce(1).write.parquet(part)
    for n in os.listdir(part):
        if n.endswith(".parquet"):
            os.link(f"{part}/{n}", f"{folder}/{name}.parquet")
            os.utime(f"{folder}/{name}.parquet", (mtime, mtime))


def test_product_summary_and_session_series_continue_after_restart(spark, scratch):
    sessions = spark.createDataFrame(
        [(1, "3", T0, T0 + timedelta(seconds=4))], "session_id long, product string, start timestamp, stop timestamp"
    )
    src_folder = f"{scratch}/in"
    stage(spark, src_folder, WORKED[:1])

    def run():
        src = read_event_stream(spark, src_folder, max_files_per_trigger=1)
        summary.start_product_summary(src, f"{scratch}/s", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
        src = read_event_stream(spark, src_folder, max_files_per_trigger=1)
        session_series.start_session_series(src, f"{scratch}/ss", {"availableNow": True}).awaitTermination()

    run()
    for i, batch in enumerate(WORKED[1:], start=1):
        _add_batch(spark, src_folder, f"batch-{i:04d}", batch, 1_950_000_000 + i)
    run()
    assert rows(summary.current_summary(spark, f"{scratch}/s")) == [
        ("0", 0, 0, 2), ("1", 0, 2, 0), ("3", 3, 0, 1), ("4", 0, 1, 0)
    ]
    viewed = session_series.series_from_changelogs(spark, sessions, f"{scratch}/ss").where("metric = 'viewed'")
    assert [v for _, v in rows(viewed, "sample_ts", "value")] == [1, 2, 3, 3, 3]


def test_a_session_that_stops_after_its_records_streamed_has_its_series(spark, scratch):
    stage(spark, f"{scratch}/in", [[record(k, V, b"3", k) for k in range(4)]])
    src = read_event_stream(spark, f"{scratch}/in")
    session_series.start_session_series(src, f"{scratch}/ss", {"availableNow": True}).awaitTermination()
    later = spark.createDataFrame(
        [(1, "3", T0, T0 + timedelta(seconds=3))], "session_id long, product string, start timestamp, stop timestamp"
    )
    got = session_series.series_from_changelogs(spark, later, f"{scratch}/ss").where("metric = 'viewed'")
    assert [v for _, v in rows(got, "sample_ts", "value")] == [1, 2, 3, 4]


def test_sessions_may_start_at_any_microsecond(spark):
    start = T0 + timedelta(microseconds=700)
    points = spark.createDataFrame(
        [("3", "viewed", T0 + timedelta(microseconds=m)) for m in (400, 700, 701)], "product string, metric string, ts timestamp"
    )
    sessions = spark.createDataFrame([(1, "3", start, start)], "session_id long, product string, start timestamp, stop timestamp")
    assert rows(series.tracked_series(points, sessions).where("metric = 'viewed'"), "value") == [(2,)]


def test_a_stream_without_copies_counts_late_records_and_feeds_any_sink(spark, scratch):
    stage(spark, f"{scratch}/in", [[record(0, V, b"3", 9000)], [record(1, V, b"3", 0)], [record(2, V, b"3", 9001)]])
    stream = read_event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    seen = []
    q = counter.run_pipeline(
        stream,
        lambda batch, batch_id: seen.append((batch_id, [r["eventCount"] for r in batch.collect()])),
        f"{scratch}/ck",
        {"availableNow": True},
        copies=False,
    )
    q.awaitTermination()
    assert seen == [(0, [1]), (1, [2]), (2, [3])]


def test_streams_read_a_topic_table_stored_as_a_folder(spark, scratch):
    parts = spark.createDataFrame([r for b in WORKED for r in b], WIRE_SCHEMA).repartition(3)
    parts.write.parquet(f"{scratch}/store/wire_records.parquet")
    assert sum(r[0] for r in rows(streams.stream_event_counts(spark, f"{scratch}/store"), "eventCount")) == 9
