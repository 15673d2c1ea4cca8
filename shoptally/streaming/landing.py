"""Landing the topic as an events table: one decoded row per distinct record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.records import decode_events
from shoptally.sources.changelog import write_micro_batch
from shoptally.streaming.counter import distinct_stream, start

EVENT_COLUMNS = ("topic", "partition", "offset", "timestamp")
EVENTS_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, eventType string, product string, event_date date, batch_id long"


def decoded_records(records: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct streamed records with coordinates, timestamp, and key and value as text."""
    return decode_events(distinct_stream(records, copies), keep=EVENT_COLUMNS)


def start_landing(
    records: DataFrame,
    events: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Append decoded records to a Parquet events folder, partitioned by UTC event date.

    Each micro-batch is written under its own ``batch_id`` inside each
    ``event_date`` with dynamic partition overwrite, so a batch replayed after
    a failure replaces its first attempt. With the checkpoint, a restart
    neither loses nor repeats rows. The stream's own tasks write, and the
    ``event_date`` partitions let later jobs skip the days they do not read.
    """
    days = F.floor(F.unix_seconds("timestamp") / F.lit(86_400)).cast("int")
    dated = decoded_records(records, copies).withColumn("event_date", F.date_from_unix_date(days))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_micro_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), events, ("event_date", "batch_id"))

    return start(dated, write, checkpoint, trigger, output_mode="append")


def read_landed(spark: SparkSession, events: str) -> DataFrame:
    """The landed events, one row per distinct record."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(events).select(*EVENT_COLUMNS, "eventType", "product")
