import duckdb

from helpers import rows
from shoptally.operators.records import decode_events, encode_events
from shoptally.schema import EVENT_TYPES
from shoptally.sources.generator import generate_event_stream, generate_events


def test_three_events_per_tick_and_products_in_range(spark):
    df = generate_events(spark, 300, n_products=5, seed=7)
    got = rows(df, "tick", "eventType", "product")
    assert len(got) == 900
    assert {p for _, _, p in got} <= {str(i) for i in range(5)}
    per_tick = {}
    for tick, t, _ in got:
        per_tick.setdefault(tick, set()).add(t)
    assert all(v == set(EVENT_TYPES) for v in per_tick.values())


def test_independent_of_partitioning(spark):
    a = rows(generate_events(spark, 500, n_products=20, seed=3, partitions=1))
    b = rows(generate_events(spark, 500, n_products=20, seed=3, partitions=7))
    assert a == b


def test_matches_the_hash_rule_in_sql(spark):
    got = rows(generate_events(spark, 1000, n_products=20, seed=42), "tick", "eventType", "product")
    con = duckdb.connect()
    expected = con.execute(
        """
        SELECT tick, t AS eventType,
               (CAST('0x' || substr(md5('42:' || tick || ':' || t), 1, 8) AS BIGINT) % 20)::VARCHAR AS product
        FROM range(1000) r(tick),
             (VALUES ('PRODUCT_VIEWED'), ('PRODUCT_ADDED_TO_CART'), ('PRODUCT_PURCHASED')) v(t)
        """
    ).fetchall()
    assert got == sorted(expected)


def test_one_product_catalogue(spark):
    got = rows(generate_events(spark, 50, n_products=1), "product")
    assert {p for (p,) in got} == {"0"} and len(got) == 150


def test_decoding_undoes_encoding(spark):
    events = generate_events(spark, 200, n_products=9, seed=1)
    back = decode_events(encode_events(events, keep=("tick",)), keep=("tick",))
    assert rows(back, "tick", "eventType", "product") == rows(events, "tick", "eventType", "product")


def test_stream_agrees_with_batch(spark):
    stream = generate_event_stream(spark, n_products=9, seed=5, rows_per_batch=40)
    q = stream.writeStream.format("memory").queryName("generated").trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = rows(spark.table("generated"), "tick", "eventType", "product")
    ticks = {t for t, _, _ in streamed}
    assert ticks and ticks == set(range(len(ticks)))
    batch = rows(generate_events(spark, len(ticks), n_products=9, seed=5), "tick", "eventType", "product")
    assert streamed == batch


def test_generated_stream_publishes_as_readable_records(spark, scratch):
    from shoptally.sources.topic import publish_events

    stream = encode_events(generate_event_stream(spark, n_products=4, seed=2, rows_per_batch=30), keep=("tick",))
    q = publish_events(stream, f"{scratch}/topic", checkpoint=f"{scratch}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    back = decode_events(spark.read.parquet(f"{scratch}/topic"), keep=("tick",))
    n_ticks = back.select("tick").distinct().count()
    assert back.count() == 3 * n_ticks
    assert rows(back, "tick", "eventType", "product") == rows(
        generate_events(spark, n_ticks, n_products=4, seed=2), "tick", "eventType", "product"
    )
