"""Telling which events the emitter lost while it runs.

The emitter's ticks and its events are read as two streams. Whatever shares a tick meets in one row of state,
which is looked at once and then forgotten when the wait for the tick's events is over. Time moves on
with the ticks and events. When the emitter stands still, heartbeats move it, so that its last ticks are reported too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptally.schema import EVENT_TYPES

LOST_SCHEMA = "tick long, ts timestamp, present long, missing array<string>"
HEARTBEATS = "ts timestamp"


def lost_events(
    ticks: DataFrame, events: DataFrame, heartbeats: DataFrame, wait: str, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Each tick that lacks an event of some type: tick, ts, present, and the missing types in text order.

    All three are streams with ``ts``, which events share with their tick. ``wait`` is how much later than the newest row of its
    stream a row may still arrive. Copies change nothing, and events of unknown ticks are ignored.
    """
    beats = heartbeats.selectExpr("cast(null as long) tick", "ts", "cast(null as string) eventType", "false known")
    timer = ticks.selectExpr("tick", "ts", "cast(null as string) eventType", "true known").unionByName(beats)
    sent = events.selectExpr("tick", "ts", "eventType", "false known").unionByName(beats)
    both = timer.withWatermark("ts", wait).unionByName(sent.withWatermark("ts", wait))
    types = sorted(event_types)
    seen = [F.coalesce(F.bool_or(F.col("eventType") == t), F.lit(False)).alias(f"_{i}") for i, t in enumerate(types)]
    met = both.groupBy("tick", "ts").agg(F.bool_or("known").alias("_known"), *seen).where("_known")
    missing = F.filter(F.array(*[F.when(~F.col(f"_{i}"), F.lit(t)) for i, t in enumerate(types)]), lambda t: t.isNotNull())
    told = met.select("tick", "ts", missing.alias("missing")).where(F.size("missing") > 0)
    return told.select("tick", "ts", (F.lit(len(types)) - F.size("missing")).cast("long").alias("present"), "missing")


def beat(spark: SparkSession, folder: str, at: datetime | None = None) -> None:
    """Write a heartbeat, or only make the folder that they are read from."""
    rows = [] if at is None else [(at,)]
    spark.createDataFrame(rows, HEARTBEATS).coalesce(1).write.mode("append").parquet(f"{folder}/heartbeats")


def start_watch(
    ticks: DataFrame, events: DataFrame, folder: str, wait: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Report lost events under ``folder``, each tick once, also after a restart."""
    spark = ticks.sparkSession
    beat(spark, folder)
    heartbeats = spark.readStream.schema(HEARTBEATS).parquet(f"{folder}/heartbeats")
    writer = lost_events(ticks, events, heartbeats, wait).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", f"{folder}/lost").option("checkpointLocation", f"{folder}/_checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def reported(spark: SparkSession, folder: str) -> DataFrame:
    """All lost events reported so far."""
    return spark.read.schema(LOST_SCHEMA).parquet(f"{folder}/lost")
