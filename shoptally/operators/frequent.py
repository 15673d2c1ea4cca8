"""Products with a large share of the records in any run of days, from one small summary per day.

A day's summary has the exact counts of the products above a small share of the day's records, of which there
can only be few, and drops the rest. Summaries of several days add up: what was dropped of a product
is at most that same share of all their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.columns import as_text
from shoptally.operators.records import distinct_records

#: A day's summary keeps products with more than one record in so many; it has fewer products than that.
PARTS = 2_000


def write_summaries(records: DataFrame, folder: str, parts: int = PARTS) -> None:
    """Store a summary for each UTC day of ``records``, replacing earlier ones of the same days.

    Days go by the records' own timestamps. Records without a value are ignored; those delivered twice count once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86_400)).cast("int"))
    sold = distinct_records(records.where(F.col("value").isNotNull()), ("value", "timestamp"))
    counts = sold.groupBy(day.alias("day"), as_text("value").alias("product")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("records"))
    frequent = F.when(F.col("n") * parts > F.col("records"), F.struct("product", "n"))
    summaries = counts.join(totals, "day").groupBy("day", "records").agg(F.collect_list(frequent).alias("products"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries: day, records, and products with their counts."""
    return spark.read.schema("records long, products array<struct<product: string, n: long>>, day date").parquet(folder)


def frequent_products(summaries: DataFrame, days: int = 7, share: int = 10, parts: int = PARTS) -> DataFrame:
    """For every day with records, the products that were frequent in the ``days`` days up to it.

    Every product with at least ``share`` in ``parts`` of the records is listed, and none with less than one part below that.
    ``eventCount`` is at most one part of the records too low, and never too high.
    """
    last_day = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    present = summaries.select(F.col("day").alias("last_day"))
    spread = summaries.withColumn("last_day", last_day).join(present, "last_day", "left_semi")
    records = spread.groupBy("last_day").agg(F.sum("records").alias("records"))
    counts = spread.select("last_day", F.inline("products")).groupBy("last_day", "product").agg(F.sum("n").alias("eventCount"))
    return counts.join(records, "last_day").where(F.col("eventCount") * parts >= F.col("records") * (share - 1))
