"""A seeded generator of shop events, in batch or as a stream.

Each tick emits one event of each type, each for a product drawn uniformly
from ``"0"`` to ``"N-1"``. The draw is a hash of (seed, tick, type), not a
random stream, so the same seed and tick give the same events whatever the
partitioning, in batch and in the stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.schema import EVENT_TYPES

GENERATOR_EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def product_draw(seed: int, tick: Column, event_type: Column, n_products: int) -> Column:
    """Product id for one event: the first 8 hex digits of an md5 hash, modulo N, as text."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), tick.cast("string"), event_type))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(n_products)).cast("string")


def events_of_ticks(
    ticks: DataFrame, n_products: int = 5, event_types: Sequence[str] = EVENT_TYPES, seed: int = 0
) -> DataFrame:
    """One event of each type for each row of (tick, ts); no tick's events depend on another tick."""
    typed = ticks.select("tick", "ts", F.explode(F.array(*[F.lit(t) for t in event_types])).alias("eventType"))
    return typed.withColumn("product", product_draw(seed, F.col("tick"), F.col("eventType"), n_products))


def _with_time(ticks: DataFrame, start: datetime, interval: timedelta) -> DataFrame:
    step_us = int(interval / timedelta(microseconds=1))
    start_us = int((start - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return ticks.withColumn("ts", F.timestamp_micros(F.lit(start_us) + F.col("tick") * F.lit(step_us)))


def generate_events(
    spark: SparkSession,
    ticks: int,
    n_products: int = 5,
    event_types: Sequence[str] = EVENT_TYPES,
    seed: int = 0,
    start: datetime = GENERATOR_EPOCH,
    interval: timedelta = timedelta(seconds=1),
    partitions: int | None = None,
) -> DataFrame:
    """``ticks`` ticks of events: tick, ts, eventType, product; three rows per tick."""
    base = spark.range(0, ticks, 1, partitions).withColumnRenamed("id", "tick")
    return events_of_ticks(_with_time(base, start, interval), n_products, event_types, seed)


def generate_event_stream(
    spark: SparkSession,
    ticks_per_second: int = 1,
    n_products: int = 5,
    event_types: Sequence[str] = EVENT_TYPES,
    seed: int = 0,
    start: datetime = GENERATOR_EPOCH,
    interval: timedelta = timedelta(seconds=1),
    rows_per_batch: int | None = None,
) -> DataFrame:
    """The generator as an unbounded stream of ticks at a fixed rate.

    With ``rows_per_batch`` the ``rate-micro-batch`` source gives each
    micro-batch exactly that many ticks, for repeatable runs.
    """
    if rows_per_batch is not None:
        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    else:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", str(ticks_per_second)).load()
    timed = _with_time(ticks.select(F.col("value").alias("tick")), start, interval)
    return events_of_ticks(timed, n_products, event_types, seed)
