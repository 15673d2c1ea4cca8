"""Jobs answering logged product lookups from the stored changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.columns import summary_json
from shoptally.operators import changelog as cl
from shoptally.plans.changelog import LATEST_SQL
from shoptally.sources import by_product, tables
from shoptally.sources.workspace import new_folder


def _answer(spark: SparkSession, folder: str, mode: str, dedupe_batches: bool) -> DataFrame:
    lookups = tables.product_lookups(spark, folder).select("lookup_id", "product_id")
    changelog = tables.event_counts(spark, folder)
    wanted = lookups.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("product")).distinct()
    relevant = changelog.join(wanted, "product", "left_semi")
    summaries = cl.product_summary(relevant, mode=mode, dedupe_batches=dedupe_batches)
    return cl.summaries_for(summaries, lookups, "product_id")


def product_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered with the product's true counters and the JSON response.

    The changelog is first restricted to the products actually looked up
    (a semi-join on the distinct ids), then reduced to one summary row per
    product and joined back to the lookups.
    """
    answered = _answer(spark, folder, "latest", True)
    return answered.withColumn("json", summary_json("viewed_count", "cart_count", "purchased_count"))


def _responses_sql(rows: str, with_json: bool) -> str:
    json = (
        ", '{\"cart_count\":' || cart_count || ',\"purchased_count\":' || purchased_count"
        " || ',\"viewed_count\":' || viewed_count || '}' AS json"
        if with_json
        else ""
    )
    return f"""
WITH s AS (
  SELECT product,
         coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_VIEWED'), 0)::BIGINT AS v,
         coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART'), 0)::BIGINT AS c,
         coalesce(sum(eventCount) FILTER (WHERE eventType = 'PRODUCT_PURCHASED'), 0)::BIGINT AS p
  FROM ({rows}) GROUP BY product),
a AS (
  SELECT l.lookup_id, l.product_id,
         coalesce(s.v, 0)::BIGINT AS viewed_count, coalesce(s.c, 0)::BIGINT AS cart_count,
         coalesce(s.p, 0)::BIGINT AS purchased_count
  FROM product_lookups l LEFT JOIN s ON l.product_id = s.product)
SELECT *{json} FROM a
"""


PRODUCT_LOOKUP_RESPONSES_SQL = _responses_sql(LATEST_SQL, True)


def lookup_sum_mode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered as the original dashboard did: stored totals summed as stored."""
    return _answer(spark, folder, "sum", False)


LOOKUP_SUM_MODE_RESPONSES_SQL = _responses_sql("SELECT * FROM event_counts", False)


#: How many of the most looked-up products have their history listed.
MOST_WANTED = 10


def most_wanted_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts, batch by batch, of the ten products looked up most often; of equal ones, the first by id.

    The changelog is first laid out by product, and the answer then reads only the parts that hold these products.
    """
    store = new_folder(spark, "by-product")
    by_product.add_layer(tables.event_counts(spark, folder), store)
    asked = tables.product_lookups(spark, folder).where("product_id is not null").groupBy("product_id").count()
    wanted = asked.orderBy(F.desc("count"), "product_id").limit(MOST_WANTED)
    return by_product.rows_of(spark, store, [r["product_id"] for r in wanted.collect()])


MOST_WANTED_PRODUCT_HISTORY_SQL = f"""
SELECT * FROM event_counts WHERE product IN (
  SELECT product_id FROM product_lookups WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT {MOST_WANTED})
"""
