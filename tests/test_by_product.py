"""Lookups in a changelog laid out by product, on rows made up for the tests."""

from helpers import rows
from shoptally.schema import CHANGELOG_SCHEMA
from shoptally.sources import by_product

LAYERS, PRODUCTS = 5, 30_000


def rows_read(frame):
    """How many rows the scans of a query handed on, before any filter."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_reads_little_and_finds_all(spark, scratch):
    store = f"{scratch}/store"
    for layer in range(LAYERS):
        # Every layer spans all ids but holds a fifth of them; one product is in all layers.
        some = spark.range(layer, PRODUCTS, LAYERS).selectExpr("cast(id * 7919 as string) as product")
        hot = spark.range(4_000).selectExpr("'5' as product")
        counts = some.union(hot).selectExpr("product", "'PRODUCT_VIEWED' as eventType", "1L as eventCount", f"{layer}L as batch_id")
        by_product.add_layer(counts, store, row_group_bytes=64 << 10, products=2_000)
    everything = spark.read.schema(CHANGELOG_SCHEMA).parquet(store)
    total = PRODUCTS + LAYERS * 4_000
    assert everything.count() == total

    wanted = [str(7919 * 1234), str(7919 * 8)]
    found = by_product.rows_of(spark, store, wanted)
    assert rows(found) == rows(everything.where(everything["product"].isin(wanted))) and found.count() == 2
    assert rows_read(by_product.rows_of(spark, store, wanted[:1])) < total / 10
    assert rows_read(by_product.rows_of(spark, store, [str(7919 * 1234 + 1)])) < total / 20  # an unknown id amid the others
    assert by_product.rows_of(spark, store, ["5"]).count() == LAYERS * 4_000


def test_odd_ids(spark, scratch):
    made = [("1", "a", 1, 0), ("01", "a", 2, 0), (None, "a", 3, 0), ("", None, 4, 0), ("1", "a", 1, 0)]
    by_product.add_layer(spark.createDataFrame(made, CHANGELOG_SCHEMA), scratch + "/store")
    many = ["1", "1", None, "", *(f"x{i}" for i in range(25))]
    assert rows(by_product.rows_of(spark, scratch + "/store", many), "product", "eventCount") == [("", 4), ("1", 1), ("1", 1)]
    assert by_product.rows_of(spark, scratch + "/store", [None]).count() == 0
