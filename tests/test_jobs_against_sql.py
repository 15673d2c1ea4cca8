"""Each job's result equals the SQL statement that states it, on a small store and on odd rows."""

import pytest

from helpers import duck_multiset
from shoptally.plans import  topic


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_approx_products_per_type_within_five_percent(spark, data_dir, store):
    folder = f"{data_dir}/{store}"
    got = {r["eventType"]: r["products"] for r in topic.approx_products_per_type(spark, folder).collect()}
    exact = duck_multiset(folder, topic.APPROX_PRODUCTS_PER_TYPE_SQL, ["eventType", "products"])
    assert set(got) == {k for k, _ in exact}
    for event_type, n in exact:
        assert abs(got[event_type] - n) <= 0.05 * n
