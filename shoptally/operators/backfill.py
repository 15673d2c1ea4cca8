"""The batch layer: a changelog rebuilt from the landed topic, one micro-batch per day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.columns import epoch_micros
from shoptally.operators.records import decode_events, distinct_records
from shoptally.operators.series import DAY, micros


def daily_changelog(records: DataFrame, epoch: datetime | str) -> DataFrame:
    """Per key and day with records, the key's count up to and including that day.

    ``batch_id`` is the number of whole UTC days from ``epoch`` to the record's
    own timestamp, so late records land in the day they were stamped. The
    running sum runs per key over its days, a window bounded by the number of
    days, not by the records.
    """
    start = datetime.fromisoformat(epoch) if isinstance(epoch, str) else epoch
    decoded = decode_events(distinct_records(records, ["key", "value", "timestamp"]), keep=("timestamp",))
    days = decoded.withColumn(
        "batch_id", F.floor((epoch_micros("timestamp") - F.lit(micros(start))) / F.lit(micros(DAY))).cast("long")
    )
    per_day = days.groupBy("product", "eventType", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("product", "eventType").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("product", "eventType", F.sum("_n").over(upto).alias("eventCount"), "batch_id")
