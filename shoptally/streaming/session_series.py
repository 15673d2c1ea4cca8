"""Tracked-session series kept up to date as records stream in.

A session's sample at ``start + k`` seconds counts its product's events of
a metric up to that time, history before the start included. The stream keeps
what any session may need: under its batch id, each micro-batch writes its
events per (product, metric, event time). Sessions are only looked at when the
series is read, so one that starts, stops or arrives after its records streamed
gives the same series as the batch job. Totals are sums over batches: late
records add to the counts of their own time, and a replayed batch overwrites its own
partition, so the result does not depend on arrival order or on where
micro-batches end.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.columns import epoch_micros
from shoptally.operators.records import classify_events, dealt_out, decode_events
from shoptally.operators.series import SECOND, distinct_sessions, series_of_counts
from shoptally.sources.changelog import read_batches, write_batch
from shoptally.streaming.counter import distinct_stream, start

TIME_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("t_us", T.LongType(), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def start_session_series(
    records: DataFrame, folder: str, trigger: Mapping[str, object] | None = None, copies: bool = True
) -> StreamingQuery:
    """Start the stream, with its per-batch counts and checkpoint under ``folder``."""
    events = classify_events(decode_events(distinct_stream(records, copies), keep=("timestamp",)))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("product", "metric", "t_us").agg(F.count(F.lit(1)).alias("n"))
        write_batch(counts, batch_id, f"{folder}/time_counts")

    points = events.select("product", "metric", epoch_micros("timestamp").alias("t_us"))
    return start(points, write, f"{folder}/_checkpoint", trigger, output_mode="append")


def series_from_changelogs(
    spark: SparkSession, sessions: DataFrame, folder: str, step: timedelta = SECOND, newest: int | None = None
) -> DataFrame:
    """The sessions' series as of the latest committed micro-batch."""
    tracked = distinct_sessions(sessions).select("product").distinct()
    stored = read_batches(spark, f"{folder}/time_counts", TIME_COUNTS_SCHEMA)
    rows = stored.count()
    counts = dealt_out(stored.join(F.broadcast(tracked), "product", "left_semi"), ["product", "metric", "t_us"], rows)
    totals = counts.groupBy("product", "metric", "t_us").agg(F.sum("n").alias("n"))
    return series_of_counts(totals, sessions, step, newest, rows=rows)
