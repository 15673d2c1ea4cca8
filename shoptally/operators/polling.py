"""What live dashboards showed: polls of a product's counters, replayed from the changelog."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.columns import metric_label, metric_title
from shoptally.operators.asof import count_at
from shoptally.operators.changelog import compact, filter_product
from shoptally.operators.records import classify_events
from shoptally.operators.series import last_points, with_chart_labels, with_metrics
from shoptally.schema import METRIC_OF_TYPE


def poll_series(
    changelog: DataFrame,
    product_id: str,
    points: int | None = 20,
    metrics: Mapping[str, str] = METRIC_OF_TYPE,
) -> DataFrame:
    """One product's true counters after each micro-batch, newest ``points`` polls.

    Columns: product, metric, batch_id, value, label, title. A poll's value is
    the metric's count on its latest row at or before that batch, 0 before the
    first, so counts that fall after a stream lost its checkpoint show as they are.
    """
    rows = classify_events(filter_product(changelog, product_id), metrics).select(
        "metric", F.col("batch_id").alias("t"), "eventCount", F.lit(product_id).alias("product")
    )
    polls = changelog.select("batch_id").distinct()
    if points is not None:
        polls = polls.orderBy(F.col("batch_id").desc()).limit(points)
    probes = with_metrics(polls.withColumn("product", F.lit(product_id))).withColumnRenamed("batch_id", "t")
    both = rows.withColumn("poll", F.lit(0)).unionByName(probes.withColumn("poll", F.lit(1)), allowMissingColumns=True)
    # One product has at most a row per batch and metric.
    so_far = Window.partitionBy("metric").orderBy("t", "poll").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce(F.last("eventCount", ignorenulls=True).over(so_far), F.lit(0))
    return both.withColumn("value", latest).where("poll = 1").select(
        "product",
        "metric",
        F.col("t").alias("batch_id"),
        "value",
        metric_label("metric").alias("label"),
        metric_title("metric").alias("title"),
    )


#: Batches that a product's rows are cut into for the as-of lookup.
BATCH_CHUNK = 1_024


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Polls that share session_id and polled_at are copies of one."""
    return polls.select("session_id", "polled_at", "product_id", "batch_id").distinct()


def poll_charts(
    polls: DataFrame, changelog: DataFrame, points: int = 20, metrics: Mapping[str, str] = METRIC_OF_TYPE
) -> DataFrame:
    """The points on every dashboard's chart: its newest ``points`` successful polls, three counters each.

    A counter is the product's count on its newest changelog row at or before the poll's batch, 0 if
    there is none; a count that fell since, after a stream lost its checkpoint, shows as it was. Failed
    polls, whose batch is null, add no point. Many sessions may watch one product, so
    each (product, batch) that was polled is looked up once and then handed to its polls.
    """
    good = distinct_polls(polls).where("batch_id is not null").withColumnRenamed("product_id", "product")
    shown = last_points(good, ["session_id"], points, "polled_at")
    asked = shown.select("product", "batch_id").distinct()
    counted = compact(changelog).join(asked.select("product").distinct(), "product", "left_semi")
    rows = classify_events(counted, metrics).select("product", "metric", "batch_id", "eventCount")
    counts = count_at(
        rows, with_metrics(asked, list(metrics.values())), ["product", "metric"], "batch_id",
        chunk_us=BATCH_CHUNK, weight="eventCount", agg="last",
    )
    # Counts are gathered into one row per lookup, so that a product with many polls crosses the join once.
    found = counts.groupBy("product", "batch_id").agg(
        F.collect_list(F.struct("metric", F.coalesce("value", F.lit(0)).alias("value"))).alias("_counts")
    )
    joined = shown.join(found, ["product", "batch_id"]).select("*", F.explode("_counts").alias("_c"))
    series = joined.select("session_id", "product", "_c.metric", F.col("polled_at").alias("sample_ts"), "batch_id", "_c.value")
    return with_chart_labels(series).withColumnRenamed("sample_ts", "polled_at")


def watch_periods(polls: DataFrame, gap: timedelta = timedelta(seconds=2)) -> DataFrame:
    """When each product was being watched: its polls of all sessions, split where ``gap`` or more passes without one.

    Failed polls are polls too and keep a period going. Columns: product_id, started, stopped, sessions,
    polls, failed_polls. In a table, each session's polls are combined first, so a product that most
    sessions watch brings one row per session and not its polls. A stream, which needs a watermark on
    polled_at, gives the same periods.
    """
    rows = distinct_polls(polls).select(
        "product_id",
        "session_id",
        F.col("polled_at").alias("started"),
        F.col("polled_at").alias("stopped"),
        F.lit(1).cast("long").alias("polls"),
        F.col("batch_id").isNull().cast("long").alias("failed_polls"),
    )
    if not polls.isStreaming:
        rows = _merged(rows, ["product_id", "session_id"], gap)
    sessions = F.size(F.collect_set("session_id")).cast("long").alias("sessions")
    periods = _merged(rows, ["product_id"], gap, sessions)
    return periods.select("product_id", "started", "stopped", "sessions", "polls", "failed_polls")


def _merged(rows: DataFrame, keys: list[str], gap: timedelta, *more: Column) -> DataFrame:
    """Stretches from started to stopped, joined within their keys wherever less than ``gap`` lies between two."""
    # Windows that touch are merged too, so a window ends a microsecond before the gap is full.
    reach = F.unix_micros("stopped") - F.unix_micros("started") + int(gap.total_seconds() * 1_000_000) - 1
    window = F.session_window("started", F.concat(reach.cast("string"), F.lit(" microseconds")))
    return rows.groupBy(*keys, window).agg(
        F.min("started").alias("started"),
        F.max("stopped").alias("stopped"),
        F.sum("polls").alias("polls"),
        F.sum("failed_polls").alias("failed_polls"),
        *more,
    )
