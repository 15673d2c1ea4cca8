"""How late records arrive: timestamps older than records at lower offsets.

Within a topic partition, offsets give arrival order. A record is late when
some record at a lower offset of its partition carries a later timestamp;
its lateness is that gap. The profile tells how long a watermark must wait
to lose no records.

A topic partition can hold most of the topic, since partitions follow the
key, so the running maximum over offsets is the chunked as-of operator, not
a window over a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.columns import epoch_micros
from shoptally.operators.asof import count_at
from shoptally.operators.records import distinct_records

OFFSETS_PER_CHUNK = 1 << 16


def record_lateness(records: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Each distinct record with ``lateness_ms``: how far its timestamp lags the latest at a lower offset.

    0 for a record that is not late, including the first of its partition.
    """
    d = distinct_records(records, ["timestamp"]).withColumn("ts_us", epoch_micros("timestamp"))
    keys = ["topic", "partition"]
    points = d.select(*keys, F.col("offset").alias("t"), "ts_us")
    probes = d.select(*keys, (F.col("offset") - 1).alias("t"), "offset", "timestamp", F.col("ts_us").alias("own_us"))
    latest_before = count_at(
        points, probes, keys, time="t", value="_before_us", chunk_us=offsets_per_chunk, weight="ts_us", agg="max"
    )
    lag_us = F.greatest(F.col("_before_us") - F.col("own_us"), F.lit(0))
    return latest_before.select(
        *keys, "offset", "timestamp", F.floor(lag_us / F.lit(1000)).cast("long").alias("lateness_ms")
    )


def lateness_profile(records: DataFrame) -> DataFrame:
    """Per topic partition: records, late records and the largest lateness in milliseconds."""
    return (
        record_lateness(records)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lateness_ms") > 0).cast("long").alias("late_records"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )
