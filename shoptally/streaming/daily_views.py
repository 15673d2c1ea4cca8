"""Answers as of any moment from a batch view per UTC day and the stream since that day began.

The view of a day has each product's counters before midnight, by the records' own timestamps. The
stream's records of the day continue it. A request's day names both parts, so readers change to the newer view and
to the stream that continues it in one step, at midnight, and no record is in both parts or in neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.columns import epoch_micros, is_known_type
from shoptally.operators.asof import count_at
from shoptally.operators.counts import pivot_events
from shoptally.operators.records import decode_events, distinct_records
from shoptally.schema import COUNTER_OF_METRIC, EVENT_TYPES, METRIC_OF_TYPE

COUNTERS = tuple(COUNTER_OF_METRIC.values())
#: Events that one task orders are those of a product, a type and so many microseconds.
CHUNK_US = 600_000_000


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int"))


def _counted(records: DataFrame) -> DataFrame:
    """The records that some counter counts, with their day."""
    events = decode_events(records, keep=("timestamp",))
    return events.where(is_known_type("eventType") & F.col("product").isNotNull()).withColumn("view_day", utc_day("timestamp"))


def write_views(records: DataFrame, days: DataFrame, folder: str) -> None:
    """Store the view of every day from the first record to the last of ``days`` (view_day), replacing earlier ones.

    One pass over the records makes all views. They grow with products and days, not with records.
    """
    last = days.agg(F.max("view_day").alias("_last"))
    events = _counted(distinct_records(records, ("key", "value", "timestamp")))
    per_day = pivot_events(events, keys=("product", "view_day"))
    order = Window.partitionBy("product").orderBy("view_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("product", "view_day", F.lead("view_day").over(order).alias("_next"), *[F.sum(c).over(so_far).alias(c) for c in COUNTERS])
    # A total holds from the day after its last record to the next day with records.
    from_day, to_day = F.date_add("view_day", 1), F.least("_next", "_last")
    held = totals.join(F.broadcast(last)).where(from_day <= to_day)
    views = held.select("product", F.explode(F.sequence(from_day, to_day)).alias("view_day"), *COUNTERS)
    write = views.hint("rebalance", "view_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy("view_day").parquet(folder)


def answer(spark: SparkSession, views: str, streamed: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per lookup its day, the three counters as of its moment, and how many of their records the stream gave.

    ``streamed`` holds each record once, as the ledger lands them. ``lookups`` has lookup_id, product_id and
    requested_at. One without a product counts nothing.
    """
    asked = lookups.select("lookup_id", F.col("product_id").alias("product"), utc_day("requested_at").alias("view_day"), epoch_micros("requested_at").alias("t_us"))
    probes = asked.withColumn("eventType", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))
    wanted = F.broadcast(asked.select("product").distinct())
    points = _counted(streamed).join(wanted, "product", "left_semi").withColumn("t_us", epoch_micros("timestamp"))
    size = streamed.count() + len(EVENT_TYPES) * lookups.count()
    since = count_at(points, probes, ("product", "eventType", "view_day"), chunk_us=CHUNK_US, size=size)
    fresh = since.groupBy("lookup_id", "product", "view_day").agg(
        *[F.sum(F.when(F.col("eventType") == t, F.col("value")).otherwise(0)).alias(f"_{COUNTER_OF_METRIC[m]}") for t, m in METRIC_OF_TYPE.items()]
    )
    stored = spark.read.schema("product string, " + ", ".join(f"{c} long" for c in COUNTERS) + ", view_day date").parquet(views)
    return fresh.join(stored, ["product", "view_day"], "left").select(
        "lookup_id",
        F.col("product").alias("product_id"),
        "view_day",
        *[(F.coalesce(c, F.lit(0)) + F.col(f"_{c}")).alias(c) for c in COUNTERS],
        sum((F.col(f"_{c}") for c in COUNTERS), F.lit(0)).alias("stream_count"),
    )
