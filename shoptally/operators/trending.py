"""The most viewed products of each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.columns import is_known_type
from shoptally.operators.counts import pivot_events
from shoptally.operators.records import decode_events, distinct_records

HOUR = 3_600


def trending_products(records: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC hour of the records' own timestamps, the ``top`` products by views, with all their counters.

    Equal counts are ranked by product id, byte for byte. Records are
    counted per hour and product before the ranking, and the ranking keeps only the
    first rows of each task, so no task receives all products of an hour.
    """
    events = decode_events(distinct_records(records, ("key", "value", "timestamp")), keep=("timestamp",))
    known = events.where(is_known_type("eventType") & F.col("product").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(HOUR)) * F.lit(HOUR))
    hourly = pivot_events(known.withColumn("hour_start", hour), keys=("hour_start", "product"))
    order = Window.partitionBy("hour_start").orderBy(F.desc("viewed_count"), "product")
    ranked = hourly.where("viewed_count > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "hour_start", "rank", "product", "viewed_count", "cart_count", "purchased_count"
    )
