"""Decoding byte for byte, validation reasons, and tables replaced as a whole."""

from datetime import datetime, timezone

from helpers import rows
from shoptally.functions.columns import metric_label, metric_title, utc_clock_label
from shoptally.operators import records
from shoptally.operators.series import with_session_reason
from shoptally.schema import CHANGELOG_SCHEMA, WIRE_SCHEMA
from shoptally.sources.store import CatalogTable, CurrentCounts

T = datetime(2026, 3, 3, 7, 8, 9, tzinfo=timezone.utc)


def wire(spark, pairs):
    data = [(k, v, "product-events", 0, i, T, 0) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(data, WIRE_SCHEMA)


# Made-up records with deliberately odd keys and values.
ODD = [
    (b"PRODUCT_VIEWED", b"3"),
    (b"product_viewed", b"3"),
    (b"PRODUCT_VIEWED ", b"3"),
    (b"PRODUCT_VIEWED\xe2\x80\x8b", b"3"),
    (None, b"3"),
    (b"", b"3"),
    (b"PRODUCT_PURCHASED", None),
    (b"PRODUCT_PURCHASED", b"\xff\xfe3"),
    (b"PRODUCT_ADDED_TO_CART", b""),
    (b"PRODUCT_ADDED_TO_CART", " 03".encode()),
    (b"PRODUCT_ADDED_TO_CART", "３".encode()),
    (b"PRODUCT_ADDED_TO_CART", b"x" * 5000),
]


def test_decoding_keeps_every_byte_and_round_trips(spark):
    df = wire(spark, ODD)
    decoded = records.decode_events(df, keep=("offset",))
    assert decoded.count() == len(ODD)
    raw = {r["offset"]: (r["key"], r["value"]) for r in df.collect()}
    enc = {r["offset"]: (r["key"], r["value"]) for r in records.encode_events(decoded, keep=("offset",)).collect()}
    assert enc == raw


def test_classification_is_exact(spark):
    tagged = records.classify_events(records.decode_events(wire(spark, ODD), keep=("offset",)))
    assert rows(tagged, "offset", "metric") == [
        (0, "viewed"), (6, "purchased"), (7, "purchased"), (8, "cart"), (9, "cart"), (10, "cart"), (11, "cart")
    ]


def test_quarantine_reasons_in_order(spark):
    failing, passing = records.split_quarantine(wire(spark, ODD))
    assert rows(failing, "offset", "reason") == [
        (1, "unknown_type"), (2, "unknown_type"), (3, "unknown_type"), (4, "null_key"), (5, "unknown_type"),
        (6, "null_value"), (7, "bad_utf8"), (8, "empty_value"),
    ]
    assert rows(passing, "offset") == [(0,), (9,), (10,), (11,)]


def test_session_reasons(spark):
    # Made-up sessions: never stopped, stopped early, blank id, and a valid odd id.
    sessions = spark.createDataFrame(
        [(1, "3", T, None), (2, "3", T, datetime(2026, 3, 3, tzinfo=timezone.utc)), (3, " \t ", T, T), (4, "03", T, T)],
        "session_id long, product string, start timestamp, stop timestamp",
    )
    got = rows(with_session_reason(sessions), "session_id", "reason")
    assert got == [(1, "not_stopped"), (2, "stop_before_start"), (3, "empty_product"), (4, None)]


def test_labels(spark):
    df = spark.createDataFrame([("cart", T)], "metric string, ts timestamp")
    r = df.select(metric_label("metric"), metric_title("metric"), utc_clock_label("ts")).first()
    assert tuple(r) == ("Cart", "Cart Events", "07:08:09")


def test_catalog_table_swaps_location(spark, scratch):
    path = f"{scratch}/v0"
    spark.createDataFrame([("3", "PRODUCT_VIEWED", 1, 0), ("3", "PRODUCT_VIEWED", 1, 0)], CHANGELOG_SCHEMA).write.parquet(path)
    table = CatalogTable.over(spark, path, "changelog")
    assert table.read().count() == 2
    new = table.replace_with(table.read().dropDuplicates())
    assert table.read().count() == 1
    assert table.location().rstrip("/").endswith(new.rstrip("/").split("/")[-1])
    assert spark.read.parquet(path).count() == 2


def test_current_counts_merge_in_order(spark):
    log = spark.createDataFrame(
        [("3", "PRODUCT_VIEWED", 1, 0), ("3", "PRODUCT_VIEWED", 2, 1), (None, None, 5, 1), ("3", "PRODUCT_VIEWED", 4, 2)],
        CHANGELOG_SCHEMA,
    )
    table = CurrentCounts.create(spark)
    table.merge_in_order(log, 1)
    table.merge(log.where("batch_id = 1"))
    assert rows(table.read()) == [("3", "PRODUCT_VIEWED", 4, 2), (None, None, 5, 1)]


def test_a_merge_writes_only_the_buckets_of_its_keys(spark):
    log = spark.createDataFrame([(str(n), "PRODUCT_VIEWED", 1, n % 2) for n in range(40)], CHANGELOG_SCHEMA)
    table = CurrentCounts.create(spark, buckets=16)
    # Batch ids may lie far apart.
    table.merge_in_order(log.union(spark.createDataFrame([("0", "PRODUCT_VIEWED", 2, 1 << 60)], CHANGELOG_SCHEMA)), 1)
    before, kept = table.pointer.read(), table.read()
    change = spark.createDataFrame([("7", "PRODUCT_VIEWED", 5, 9)], CHANGELOG_SCHEMA)
    written = table.merge(change)
    after = table.pointer.read()
    assert len(written) == 1 and [b for b in after if after[b] != before.get(b)] == [str(written[0])]
    merged = rows(table.read())
    assert ("7", "PRODUCT_VIEWED", 5, 9) in merged and ("0", "PRODUCT_VIEWED", 2, 1 << 60) in merged and len(merged) == 40
    assert ("7", "PRODUCT_VIEWED", 1, 1) in rows(kept)  # a reader that began before still sees the old rows
    reopened = CurrentCounts(spark, table.folder, buckets=16)
    reopened.merge(change)
    assert rows(reopened.read()) == merged


def test_clock_label_in_another_zone_and_pattern(spark):
    from shoptally.functions.columns import clock_label

    df = spark.createDataFrame([(T,)], "ts timestamp")
    r = df.select(clock_label("ts"), clock_label("ts", "HH:mm", "Asia/Tokyo")).first()
    assert tuple(r) == ("07:08:09", "16:08")


def test_record_lateness_against_earlier_offsets(spark):
    from datetime import timedelta

    from shoptally.operators.lateness import lateness_profile, record_lateness

    # Made-up partition 0: offset 2 is 5 s older than offset 1; offset 3 is on time.
    data = [
        (b"PRODUCT_VIEWED", b"1", "product-events", 0, 0, T, 0),
        (b"PRODUCT_VIEWED", b"1", "product-events", 0, 1, T + timedelta(seconds=10), 0),
        (b"PRODUCT_VIEWED", b"1", "product-events", 0, 2, T + timedelta(seconds=5), 0),
        (b"PRODUCT_VIEWED", b"1", "product-events", 0, 2, T + timedelta(seconds=5), 0),
        (b"PRODUCT_VIEWED", b"1", "product-events", 0, 3, T + timedelta(seconds=11), 0),
        (b"PRODUCT_VIEWED", b"1", "product-events", 1, 0, T, 0),
    ]
    wire = spark.createDataFrame(data, WIRE_SCHEMA)
    assert rows(record_lateness(wire, offsets_per_chunk=2), "partition", "offset", "lateness_ms") == [
        (0, 0, 0), (0, 1, 0), (0, 2, 5000), (0, 3, 0), (1, 0, 0)
    ]
    assert rows(lateness_profile(wire), "partition", "records", "late_records", "max_lateness_ms") == [
        (0, 4, 1, 5000), (1, 1, 0, 0)
    ]
