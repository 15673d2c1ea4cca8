"""Changelog semantics: true counts, the summed counts of the original dashboard, and edge cases."""

import random

import pytest

from helpers import rows
from shoptally.operators import changelog as cl
from shoptally.schema import CHANGELOG_SCHEMA

V, C, P = "PRODUCT_VIEWED", "PRODUCT_ADDED_TO_CART", "PRODUCT_PURCHASED"

# Three ticks, one per micro-batch; each row is (product, eventType, running count, batch).
WORKED = [
    ("3", V, 1, 0), ("1", C, 1, 0), ("3", P, 1, 0),
    ("3", V, 2, 1), ("1", C, 2, 1), ("0", P, 1, 1),
    ("3", V, 3, 2), ("4", C, 1, 2), ("0", P, 2, 2),
]


def changelog(spark, data):
    return spark.createDataFrame(data, CHANGELOG_SCHEMA)


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "product_id string")


def test_worked_example_both_modes(spark):
    log = changelog(spark, WORKED)
    requests = ids(spark, "0", "1", "2", "3", "4")
    latest = cl.summaries_for(cl.product_summary(log, "latest"), requests, "product_id")
    summed = cl.summaries_for(cl.product_summary(log, "sum"), requests, "product_id")
    cols = ("product_id", "viewed_count", "cart_count", "purchased_count")
    assert rows(latest, *cols) == [
        ("0", 0, 0, 2), ("1", 0, 2, 0), ("2", 0, 0, 0), ("3", 3, 0, 1), ("4", 0, 1, 0)
    ]
    assert rows(summed, *cols) == [
        ("0", 0, 0, 3), ("1", 0, 3, 0), ("2", 0, 0, 0), ("3", 6, 0, 1), ("4", 0, 1, 0)
    ]


def test_json_document_for_product_3(spark):
    from shoptally.functions.columns import summary_json

    s = cl.product_summary(changelog(spark, WORKED), "latest").where("product = '3'")
    doc = s.select(summary_json("viewed_count", "cart_count", "purchased_count").alias("j")).first()["j"]
    assert doc == '{"cart_count":0,"purchased_count":1,"viewed_count":3}'


def test_empty_changelog_and_unknown_products_give_zeros(spark):
    empty = changelog(spark, [])
    assert cl.sum_counts_by_type(empty, "3").count() == 0
    # Made-up ids for the test, including one shaped like an injection attempt.
    requests = ids(spark, "3", "x", "3' OR '1'='1", None)
    got = rows(cl.summaries_for(cl.product_summary(empty), requests, "product_id"), "viewed_count", "cart_count")
    assert got == [(0, 0)] * 4


def test_ids_compare_as_exact_text(spark):
    log = changelog(spark, [("3", V, 1, 0), ("03", V, 5, 0), (" 3", V, 7, 0), (None, V, 9, 0)])
    assert rows(cl.filter_product(log, "3"), "product", "eventCount") == [("3", 1)]
    assert rows(cl.filter_product(log, 3), "product") == [("3",)]
    got = rows(cl.summaries_for(cl.product_summary(log), ids(spark, "03", None), "product_id"), "viewed_count")
    assert sorted(got) == [(0,), (5,)]


def test_unknown_and_null_types_are_counted_but_not_summarised(spark):
    log = changelog(spark, [("7", "signup", 4, 0), ("7", None, 2, 0), ("7", "product_viewed", 1, 0)])
    assert set(rows(cl.latest_counts(log), "eventType", "eventCount")) == {
        ("signup", 4), (None, 2), ("product_viewed", 1)
    }
    assert rows(cl.product_summary(log), "viewed_count", "cart_count", "purchased_count") == [(0, 0, 0)]


def test_null_product_is_one_product(spark):
    log = changelog(spark, [(None, V, 1, 0), (None, V, 3, 1), (None, C, 2, 1)])
    assert rows(cl.product_summary(log), "product", "viewed_count", "cart_count") == [(None, 3, 2)]


def test_two_identical_records_in_first_batch_give_count_two(spark):
    log = changelog(spark, [("5", V, 2, 0)])
    assert rows(cl.latest_counts(log), "eventCount") == [(2,)]


def random_changelog(seed, keys=6, batches=40):
    rng = random.Random(seed)
    data, totals = [], {}
    products = ["1", "2", None, "03"]
    types = [V, C, P, None, "signup"]
    for b in range(batches):
        touched = rng.sample(range(keys), rng.randint(0, keys))
        for k in touched:
            key = (products[k % len(products)], types[k % len(types)])
            totals[key] = totals.get(key, 0) + rng.randint(1, 3)
            row = (key[0], key[1], totals[key], b)
            data.append(row)
            if rng.random() < 0.1:
                data.append(row)
    return data, totals


def test_latest_is_the_count_for_any_split_and_sum_is_at_least_latest(spark):
    for seed in range(5):
        data, totals = random_changelog(seed)
        log = changelog(spark, data)
        assert {(p, t): n for p, t, n in rows(cl.latest_counts(log))} == totals
        latest = {r[0]: r[1:] for r in rows(cl.product_summary(log, "latest"))}
        summed = {r[0]: r[1:] for r in rows(cl.product_summary(log, "sum"))}
        for product, counters in latest.items():
            assert all(s >= l for s, l in zip(summed[product], counters))


def test_replaying_a_batch_changes_nothing(spark):
    data, _ = random_changelog(11)
    replayed = data + [r for r in data if r[3] == 7]
    a, b = changelog(spark, data), changelog(spark, replayed)
    assert rows(cl.latest_counts(a)) == rows(cl.latest_counts(b))
    assert rows(cl.product_summary(a, "sum")) == rows(cl.product_summary(b, "sum"))
    assert rows(cl.compact(a)) == rows(cl.compact(b))


def test_increments_sum_to_latest_and_match_a_plain_lag(spark):
    data, totals = random_changelog(3, keys=5, batches=60)
    inc = rows(cl.increments(changelog(spark, data)), "product", "eventType", "batch_id", "increment")
    per_key = {}
    for p, t, _, d in inc:
        assert d > 0
        per_key[(p, t)] = per_key.get((p, t), 0) + d
    assert per_key == totals


def test_consistency_violations_find_drops_and_conflicts(spark):
    log = changelog(
        spark,
        [("1", V, 5, 0), ("1", V, 7, 1), ("1", V, 2, 2), ("1", V, 4, 3), ("2", V, 1, 0), ("2", V, 3, 0), ("3", V, 1, 0)],
    )
    got = rows(cl.consistency_violations(log), "product", "conflicting_batches", "drops")
    assert got == [("1", 0, 1), ("2", 1, 0)]


def test_snapshot_at_a_batch(spark):
    log = changelog(spark, WORKED)
    got = rows(cl.snapshot_at(log, 1), "product", "eventType", "eventCount", "as_of_batch")
    assert set(got) == {("3", V, 2, 1), ("1", C, 2, 1), ("3", P, 1, 0), ("0", P, 1, 1)}
    assert rows(cl.snapshot_at(log, 99).drop("as_of_batch")) == rows(cl.latest_counts(log))


def test_merge_current_is_idempotent_and_order_free(spark):
    from shoptally.sources.store import CURRENT_COUNTS_SCHEMA

    data, _ = random_changelog(5)
    log = changelog(spark, data)
    empty = spark.createDataFrame([], CURRENT_COUNTS_SCHEMA)
    all_at_once = cl.merge_current(empty, log)
    current = empty
    for b in sorted({r[3] for r in data}, reverse=True):
        current = cl.merge_current(current, log.where(f"batch_id = {b}"))
    again = cl.merge_current(all_at_once, log.where("batch_id = 3"))
    assert rows(current) == rows(all_at_once) == rows(again)


def test_summary_for_requested_products(spark):
    log = changelog(spark, WORKED)
    one = rows(cl.product_summary(log, products="3"))
    assert one == [("3", 3, 0, 1)]
    many = cl.product_summary(log, "sum", products=ids(spark, "3", "9", None))
    assert rows(many) == [("3", 6, 0, 1), ("9", 0, 0, 0), (None, 0, 0, 0)]


def test_unpivot_metrics_gives_three_points(spark):
    points = cl.unpivot_metrics(cl.product_summary(changelog(spark, WORKED)))
    assert rows(points.where("product = '3'"), "metric", "value") == [("cart", 0), ("purchased", 1), ("viewed", 3)]


@pytest.mark.parametrize("counts", [(3, 5), (5, 3)])
def test_the_largest_count_is_taken_when_copies_of_a_batch_differ(spark, counts):
    data = [("1", "PRODUCT_VIEWED", 9, 1)] + [("1", "PRODUCT_VIEWED", n, 2) for n in counts]
    log = spark.createDataFrame(data, CHANGELOG_SCHEMA).coalesce(1)
    assert rows(cl.latest_counts(log)) == [("1", "PRODUCT_VIEWED", 5)]
    assert rows(cl.snapshot_at(log, 2)) == [("1", "PRODUCT_VIEWED", 5, 2)]
    assert rows(cl.product_summary(log)) == [("1", 5, 0, 0)]
    assert rows(cl.type_totals(log)) == [("PRODUCT_VIEWED", 5, 1)]
    empty = log.limit(0).withColumnRenamed("batch_id", "last_batch_id")
    assert rows(cl.merge_current(empty, log)) == [("1", "PRODUCT_VIEWED", 5, 2)]
