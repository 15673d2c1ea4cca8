"""Laws that hold for any split of events into micro-batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows
from shoptally.operators import changelog as cl
from shoptally.schema import CHANGELOG_SCHEMA

TYPES = ["PRODUCT_VIEWED", "PRODUCT_ADDED_TO_CART", "PRODUCT_PURCHASED", "other"]
PRODUCTS = ["1", "01", None]

events = st.lists(st.tuples(st.sampled_from(PRODUCTS), st.sampled_from(TYPES)), min_size=0, max_size=25)


def changelog_of(batches):
    """Rows a streaming count in update mode appends for the given micro-batches."""
    totals, out = {}, []
    for b, batch in enumerate(batches):
        touched = {}
        for key in batch:
            totals[key] = totals.get(key, 0) + 1
            touched[key] = totals[key]
        out += [(p, t, n, b) for (p, t), n in touched.items()]
    return out, totals


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events, cuts=st.lists(st.integers(0, 25), max_size=4))
def test_latest_equals_the_count_and_sum_bounds_it(spark, events, cuts):
    points = sorted({c for c in cuts if c <= len(events)} | {0, len(events)})
    batches = [events[a:b] for a, b in zip(points, points[1:])]
    data, totals = changelog_of(batches)
    log = spark.createDataFrame(data, CHANGELOG_SCHEMA)
    assert {(p, t): n for p, t, n in rows(cl.latest_counts(log))} == totals
    latest = {r[0]: r[1:] for r in rows(cl.product_summary(log, "latest"))}
    summed = {r[0]: r[1:] for r in rows(cl.product_summary(log, "sum"))}
    assert set(latest) == set(summed)
    for product in latest:
        assert all(s >= n for s, n in zip(summed[product], latest[product]))
    one_row_keys = {(p, t) for p, t, _, _ in data if sum(1 for q in data if q[:2] == (p, t)) == 1}
    for p, t, n, _ in data:
        if (p, t) in one_row_keys and t in TYPES[:3]:
            col = TYPES.index(t)
            assert summed[p][col] == latest[p][col]
