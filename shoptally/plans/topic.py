"""Jobs over the landed topic: decoding, counting, validating and profiling records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.columns import as_text, is_known_type
from shoptally.operators import counts, records
from shoptally.operators.backfill import daily_changelog
from shoptally.operators.lateness import lateness_profile
from shoptally.operators.trending import trending_products
from shoptally.plans.duck import DECODED, DISTINCT_RECORDS, KNOWN_TYPES, METRIC_CASE, text_of
from shoptally.sources import tables
from shoptally.sources.changelog import read_batches, write_batches
from shoptally.sources.workspace import new_folder

KEY_VALUE = ("key", "value")
KEY_VALUE_TIME = ("key", "value", "timestamp")


def decode_wire_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row as (eventType, product) text, copies included."""
    return records.decode_events(tables.wire_records(spark, folder))


DECODE_WIRE_RECORDS_SQL = f"SELECT {text_of('key')} AS eventType, {text_of('value')} AS product FROM wire_records"


def count_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records per product and event type over the whole landed topic, in one batch."""
    decoded = records.decode_events(records.distinct_records(tables.wire_records(spark, folder), KEY_VALUE))
    return counts.count_events(decoded).select("product", "eventType", "eventCount")


COUNT_EVENTS_SQL = f"""
SELECT product, eventType, count(*)::BIGINT AS eventCount
FROM ({DECODED}) GROUP BY product, eventType
"""


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records of the three known types, tagged with their dashboard metric."""
    decoded = records.decode_events(
        records.distinct_records(tables.wire_records(spark, folder), KEY_VALUE), keep=("topic", "partition", "offset")
    )
    return records.classify_events(decoded).select("topic", "partition", "offset", "product", "eventType", "metric")


CLASSIFY_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", product, eventType, {METRIC_CASE} AS metric
FROM ({DECODED}) WHERE eventType IN {KNOWN_TYPES}
"""


def pivot_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, its viewed, cart and purchased record counts side by side."""
    decoded = records.decode_events(records.distinct_records(tables.wire_records(spark, folder), KEY_VALUE))
    return counts.pivot_events(decoded)


PIVOT_EVENT_COUNTS_SQL = f"""
SELECT product,
       count(*) FILTER (WHERE eventType = 'PRODUCT_VIEWED')::BIGINT AS viewed_count,
       count(*) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART')::BIGINT AS cart_count,
       count(*) FILTER (WHERE eventType = 'PRODUCT_PURCHASED')::BIGINT AS purchased_count
FROM ({DECODED}) GROUP BY product
"""


def quarantine_wire_records(spark: SparkSession, folder: str, events: str | None = None) -> DataFrame:
    """Set aside records that cannot become a known product event, with the reason.

    Failing records are written to a quarantine table, which is returned as
    read back; the other records are written to the folder ``events`` as decoded events.
    """
    table = new_folder(spark, "quarantine")
    passed = records.quarantine(tables.wire_records(spark, folder), table)
    passed.hint("rebalance").write.parquet(events or new_folder(spark, "valid-events"))
    return spark.read.parquet(table).select(*records.QUARANTINED_COLUMNS)


QUARANTINE_WIRE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", key, value, reason FROM (
  SELECT *, CASE
      WHEN key IS NULL THEN 'null_key'
      WHEN key NOT IN ('PRODUCT_VIEWED'::BLOB, 'PRODUCT_ADDED_TO_CART'::BLOB, 'PRODUCT_PURCHASED'::BLOB)
        THEN 'unknown_type'
      WHEN value IS NULL THEN 'null_value'
      WHEN try(decode(value)) IS NULL THEN 'bad_utf8'
      WHEN octet_length(value) = 0 THEN 'empty_value'
    END AS reason
  FROM ({DISTINCT_RECORDS}))
WHERE reason IS NOT NULL
"""


def unknown_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event types outside the three known ones, with their records and distinct products."""
    decoded = records.decode_events(records.distinct_records(tables.wire_records(spark, folder), KEY_VALUE))
    unknown = decoded.where(~F.coalesce(is_known_type("eventType"), F.lit(False)))
    return unknown.groupBy("eventType").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("product").alias("products")
    )


UNKNOWN_EVENT_TYPE_COUNTS_SQL = f"""
SELECT eventType, count(*)::BIGINT AS records, count(DISTINCT product)::BIGINT AS products
FROM ({DECODED}) WHERE eventType IS NULL OR eventType NOT IN {KNOWN_TYPES}
GROUP BY eventType
"""


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records held, offset range and timestamp range."""
    return records.distinct_records(tables.wire_records(spark, folder), ("timestamp",)).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM wire_records GROUP BY topic, "partition"
"""


def duplicate_wire_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids landed more than once, with the number of copies."""
    wire = tables.wire_records(spark, folder)
    return (
        wire.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_WIRE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies
FROM wire_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def approx_products_per_type(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct products per event type, to size the streaming count's state.

    A HyperLogLog++ sketch per type merges across tasks without a shuffle of
    the product ids; copies of a record change nothing, so no de-duplication
    is needed first.
    """
    wire = tables.wire_records(spark, folder)
    return wire.groupBy(as_text("key").alias("eventType")).agg(
        F.approx_count_distinct(as_text("value"), relative_error).alias("products")
    )


APPROX_PRODUCTS_PER_TYPE_SQL = f"""
SELECT {text_of('key')} AS eventType, count(DISTINCT {text_of('value')})::BIGINT AS products
FROM wire_records GROUP BY 1
"""


def product_catalogue_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every product id seen on the topic, with first and last record time and record count."""
    decoded = records.decode_events(
        records.distinct_records(tables.wire_records(spark, folder), KEY_VALUE_TIME), keep=("timestamp",)
    )
    return (
        decoded.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("records"),
        )
    )


PRODUCT_CATALOGUE_FROM_EVENTS_SQL = f"""
SELECT product, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*)::BIGINT AS records
FROM ({DECODED}) WHERE product IS NOT NULL GROUP BY product
"""


def backfill_changelog_daily(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Batch layer: the changelog rebuilt as if each UTC day had been one micro-batch.

    Written partitioned by batch id with dynamic overwrite, so re-running a
    day replaces that day's rows. Returns the changelog read back.
    """
    target = target or new_folder(spark, "backfill")
    write_batches(daily_changelog(tables.wire_records(spark, folder), BACKFILL_EPOCH), target)
    return read_batches(spark, target)


# Day 0 of the backfilled changelog.
BACKFILL_EPOCH = "2026-03-02 00:00:00+00"

BACKFILL_CHANGELOG_DAILY_SQL = f"""
SELECT product, eventType,
       sum(count(*)) OVER (PARTITION BY product, eventType ORDER BY batch_id)::BIGINT AS eventCount, batch_id
FROM (SELECT *, floor((epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '{BACKFILL_EPOCH}')) / 86400000000)::BIGINT
                  AS batch_id
      FROM ({DECODED}))
GROUP BY product, eventType, batch_id
"""


def late_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, how many records arrived late and by how much at most.

    A record is late when a record at a lower offset of its partition has a
    later timestamp; the largest gap is the delay a watermark needs to lose
    no records.
    """
    return lateness_profile(tables.wire_records(spark, folder))


LATE_RECORD_PROFILE_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", epoch_us("timestamp") AS ts_us,
         max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us
  FROM (SELECT DISTINCT * FROM wire_records)),
l AS (SELECT *, floor(greatest(coalesce(before_us, 0) - ts_us, 0) / 1000)::BIGINT AS lateness_ms FROM r)
SELECT topic, "partition", count(*)::BIGINT AS records,
       count(*) FILTER (WHERE lateness_ms > 0)::BIGINT AS late_records,
       max(lateness_ms)::BIGINT AS max_lateness_ms
FROM l GROUP BY topic, "partition"
"""


def trending_products_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour, the ten products viewed most, with their cart and purchase counts in that hour."""
    return trending_products(tables.wire_records(spark, folder))


TRENDING_PRODUCTS_HOURLY_SQL = f"""
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY viewed_count DESC, product))::INTEGER AS rank,
       product, viewed_count, cart_count, purchased_count
FROM (SELECT date_trunc('hour', "timestamp") AS hour_start, product,
             count(*) FILTER (WHERE eventType = 'PRODUCT_VIEWED')::BIGINT AS viewed_count,
             count(*) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART')::BIGINT AS cart_count,
             count(*) FILTER (WHERE eventType = 'PRODUCT_PURCHASED')::BIGINT AS purchased_count
      FROM ({DECODED}) WHERE product IS NOT NULL GROUP BY 1, 2)
WHERE viewed_count > 0 QUALIFY rank <= 10
"""
