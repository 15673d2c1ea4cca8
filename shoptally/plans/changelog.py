"""Jobs over the stored changelog of running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.operators import changelog as cl
from shoptally.operators.polling import poll_series
from shoptally.schema import CHANGELOG_SCHEMA
from shoptally.sources import tables
from shoptally.sources.store import CatalogTable, CurrentCounts

# Parameters of the dashboard's stored query and of the snapshot job.
LOOKED_UP_PRODUCT = "3"
SNAPSHOT_BATCH = 999

# A key's latest count: its count at its greatest batch id, the largest on a tie.
LATEST_SQL = """
SELECT product, eventType, arg_max(eventCount, batch_id) AS eventCount
FROM (SELECT product, eventType, batch_id, max(eventCount) AS eventCount
      FROM event_counts GROUP BY ALL)
GROUP BY product, eventType
"""

COMPACT_SQL = """
SELECT product, eventType, max(eventCount) AS eventCount, batch_id
FROM event_counts GROUP BY product, eventType, batch_id
"""


def _summary_sql(rows: str) -> str:
    return f"""
SELECT product,
       coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_VIEWED'), 0)::BIGINT AS viewed_count,
       coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART'), 0)::BIGINT AS cart_count,
       coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_PURCHASED'), 0)::BIGINT AS purchased_count
FROM ({rows}) GROUP BY product
"""


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each product and event type's current count."""
    return cl.latest_counts(tables.event_counts(spark, folder))


LATEST_COUNTS_SQL = LATEST_SQL


def product_summary_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's true viewed, cart and purchased counts."""
    return cl.product_summary(tables.event_counts(spark, folder), mode="latest")


PRODUCT_SUMMARY_LATEST_SQL = _summary_sql(LATEST_SQL)


def product_summary_sum_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's counters as the original dashboard computed them: summed running totals."""
    return cl.product_summary(tables.event_counts(spark, folder), mode="sum")


PRODUCT_SUMMARY_SUM_MODE_SQL = _summary_sql(COMPACT_SQL)


def product_summary_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's response document with its three true counters."""
    return cl.summaries_to_json(cl.product_summary(tables.event_counts(spark, folder), mode="latest"))


PRODUCT_SUMMARY_JSON_SQL = f"""
SELECT product, '{{"cart_count":' || cart_count || ',"purchased_count":' || purchased_count
       || ',"viewed_count":' || viewed_count || '}}' AS json
FROM ({PRODUCT_SUMMARY_LATEST_SQL})
"""


def sum_counts_by_type(spark: SparkSession, folder: str, product_id: str = LOOKED_UP_PRODUCT) -> DataFrame:
    """The dashboard's stored query for one product: stored counts summed per type."""
    return cl.sum_counts_by_type(tables.event_counts(spark, folder), product_id)


SUM_COUNTS_BY_TYPE_SQL = f"""
SELECT eventType AS event_type, sum(eventCount)::BIGINT AS count
FROM event_counts WHERE product = '{LOOKED_UP_PRODUCT}' GROUP BY eventType
"""


def changelog_rows_for_product(spark: SparkSession, folder: str, product_id: str = LOOKED_UP_PRODUCT) -> DataFrame:
    """The stored rows of one product id, compared as exact text."""
    return cl.filter_product(tables.event_counts(spark, folder), product_id)


CHANGELOG_ROWS_FOR_PRODUCT_SQL = f"SELECT * FROM event_counts WHERE product = '{LOOKED_UP_PRODUCT}'"


def unpivot_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's three true counters as three named points."""
    return cl.unpivot_metrics(cl.product_summary(tables.event_counts(spark, folder), mode="latest"))


UNPIVOT_PRODUCT_SUMMARY_SQL = f"""
UNPIVOT (SELECT product, viewed_count AS viewed, cart_count AS cart, purchased_count AS purchased
         FROM ({PRODUCT_SUMMARY_LATEST_SQL}))
ON viewed, cart, purchased INTO NAME metric VALUE value
"""


def type_totals_all_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, the true total over all products and the number of products."""
    return cl.type_totals(tables.event_counts(spark, folder))


TYPE_TOTALS_ALL_PRODUCTS_SQL = f"""
SELECT eventType, sum(eventCount)::BIGINT AS total, count(*)::BIGINT AS products
FROM ({LATEST_SQL}) GROUP BY eventType
"""


def changelog_increments(spark: SparkSession, folder: str) -> DataFrame:
    """New events per key that each micro-batch brought."""
    return cl.increments(tables.event_counts(spark, folder))


CHANGELOG_INCREMENTS_SQL = f"""
SELECT product, eventType, batch_id, eventCount,
       eventCount - coalesce(lag(eventCount) OVER (PARTITION BY product, eventType ORDER BY batch_id), 0)
         AS increment
FROM ({COMPACT_SQL})
"""


def changelog_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: rows stored, keys touched and rows stored more than once."""
    return cl.batch_stats(tables.event_counts(spark, folder))


CHANGELOG_BATCH_STATS_SQL = """
SELECT batch_id, count(*)::BIGINT AS rows,
       count(DISTINCT (product, eventType))::BIGINT AS keys,
       (count(*) - count(DISTINCT (product, eventType, eventCount)))::BIGINT AS repeated_rows
FROM event_counts GROUP BY batch_id
"""


def overcount_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and metric: how far the summed dashboard numbers exceed true counts."""
    return cl.overcount(tables.event_counts(spark, folder))


OVERCOUNT_REPORT_SQL = f"""
SELECT product,
       CASE eventType WHEN 'PRODUCT_VIEWED' THEN 'viewed' WHEN 'PRODUCT_ADDED_TO_CART' THEN 'cart'
                      ELSE 'purchased' END AS metric,
       arg_max(eventCount, batch_id) AS latest, sum(eventCount)::BIGINT AS summed,
       (sum(eventCount) - arg_max(eventCount, batch_id))::BIGINT AS overcount
FROM ({COMPACT_SQL})
WHERE eventType IN ('PRODUCT_VIEWED', 'PRODUCT_ADDED_TO_CART', 'PRODUCT_PURCHASED')
GROUP BY product, eventType
"""


def changelog_snapshot_at_batch(spark: SparkSession, folder: str, batch_id: int = SNAPSHOT_BATCH) -> DataFrame:
    """Each key's running total as it stood after one micro-batch."""
    return cl.snapshot_at(tables.event_counts(spark, folder), batch_id)


CHANGELOG_SNAPSHOT_AT_BATCH_SQL = f"""
SELECT product, eventType, arg_max(eventCount, batch_id) AS eventCount, max(batch_id) AS as_of_batch
FROM ({COMPACT_SQL}) WHERE batch_id <= {SNAPSHOT_BATCH}
GROUP BY product, eventType
"""


def changelog_consistency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose running totals fall between batches or whose copies disagree."""
    return cl.consistency_violations(tables.event_counts(spark, folder))


CHANGELOG_CONSISTENCY_VIOLATIONS_SQL = """
WITH per_batch AS (
  SELECT product, eventType, batch_id, max(eventCount) AS c, count(DISTINCT eventCount) AS n
  FROM event_counts GROUP BY ALL),
ordered AS (
  SELECT *, lag(c) OVER (PARTITION BY product, eventType ORDER BY batch_id) AS prev FROM per_batch)
SELECT product, eventType,
       count(*) FILTER (WHERE n > 1)::BIGINT AS conflicting_batches,
       count(*) FILTER (WHERE c < prev)::BIGINT AS drops
FROM ordered GROUP BY product, eventType
HAVING count(*) FILTER (WHERE n > 1) > 0 OR count(*) FILTER (WHERE c < prev) > 0
"""


def compact_changelog(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Rewrite the stored changelog without the rows retried batches appended twice.

    ``name`` is the catalog table that readers use; without one, the folder's
    changelog is registered as a new table. The compacted rows are written to
    a new location, and the table is then pointed at it in one catalog
    operation, so readers see the old rows or the new ones, never a mix.
    """
    if name is None:
        table = CatalogTable.over(spark, tables.table_path(folder, "event_counts"), "event_counts")
    else:
        table = CatalogTable(spark, name, CHANGELOG_SCHEMA)
    table.replace_with(cl.compact(table.read()))
    return table.read()


COMPACT_CHANGELOG_SQL = COMPACT_SQL


# Batches that one merge takes: each rewrites the current counts once.
BATCHES_PER_MERGE = 500


def upsert_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A current-counts table kept by merging changelog batches in batch order."""
    table = CurrentCounts.create(spark)
    table.merge_in_order(tables.event_counts(spark, folder), BATCHES_PER_MERGE)
    return table.read()


UPSERT_CURRENT_COUNTS_SQL = """
SELECT product, eventType, arg_max(eventCount, batch_id) AS eventCount, max(batch_id) AS last_batch_id
FROM (SELECT product, eventType, batch_id, max(eventCount) AS eventCount FROM event_counts GROUP BY ALL)
GROUP BY product, eventType
"""



# Polls the live chart keeps.
POLL_POINTS = 20


def live_product_polling(
    spark: SparkSession, folder: str, product_id: str = LOOKED_UP_PRODUCT, points: int = POLL_POINTS
) -> DataFrame:
    """The live dashboard's reads of one product's counters, one per committed micro-batch.

    Each micro-batch the stream commits is one poll: the product's three true
    counters as they stood after that batch. The newest ``points`` polls are
    kept, as the chart does, with each metric's label and title.
    """
    return poll_series(tables.event_counts(spark, folder), product_id, points)


LIVE_PRODUCT_POLLING_SQL = f"""
WITH b AS (SELECT DISTINCT batch_id FROM event_counts ORDER BY batch_id DESC LIMIT {POLL_POINTS}),
r AS (SELECT CASE eventType WHEN 'PRODUCT_VIEWED' THEN 'viewed' WHEN 'PRODUCT_ADDED_TO_CART' THEN 'cart'
                            WHEN 'PRODUCT_PURCHASED' THEN 'purchased' END AS metric, batch_id, eventCount
      FROM event_counts WHERE product = '{LOOKED_UP_PRODUCT}'),
g AS (SELECT b.batch_id, m.metric FROM b, (VALUES ('viewed'), ('cart'), ('purchased')) m(metric))
SELECT '{LOOKED_UP_PRODUCT}' AS product, g.metric, g.batch_id,
       coalesce((SELECT arg_max(eventCount, r.batch_id) FROM r WHERE r.metric = g.metric AND r.batch_id <= g.batch_id), 0)::BIGINT
         AS value,
       upper(g.metric[1]) || g.metric[2:] AS label, upper(g.metric[1]) || g.metric[2:] || ' Events' AS title
FROM g
"""
