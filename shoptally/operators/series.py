"""Sampled cumulative series of product metrics, and the chart helpers around them.

A series samples a cumulative counter at ``start + k * step`` for k = 0, 1, ...
while the sample is not after ``stop``. Each sample counts the events with
timestamp <= the sample time, so a quiet period repeats the last value, history
before the start shows from the first sample on, and a series never decreases.
Samples are defined on event time, in microseconds since the epoch, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.columns import (
    clock_label,
    epoch_micros,
    first_sample_at_or_after,
    from_epoch_micros,
    metric_label,
    metric_title,
    utc_clock_label,
)
from shoptally.operators.asof import HOUR_US, count_at
from shoptally.operators.records import dealt_out
from shoptally.schema import METRIC_OF_TYPE, METRICS, counter_column

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(value: datetime | timedelta) -> int:
    """Microseconds since the epoch of an instant (naive means UTC), or in a duration."""
    if isinstance(value, timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return micros(value - datetime(1970, 1, 1, tzinfo=timezone.utc))


def sample_grid(
    rows: DataFrame,
    start_us: Column,
    stop_us: Column,
    step_us: int,
    newest: int | None = None,
) -> DataFrame:
    """Add one row per sample ``k`` of each row's grid, with its time ``t_us``.

    Rows whose stop is before their start get no samples. With ``newest``,
    only the last ``newest`` samples of each grid are generated, which is the
    same as generating all of them and keeping the newest, without building
    the rest.
    """
    last = F.floor((stop_us - start_us) / F.lit(step_us)).cast("long")
    first = F.lit(0).cast("long") if newest is None else F.greatest(F.lit(0).cast("long"), last - (newest - 1))
    with_bounds = rows.withColumn("_start", start_us).withColumn("_last", last).where(F.col("_last") >= 0)
    return (
        with_bounds.withColumn("k", F.explode(F.sequence(first.cast("long"), F.col("_last"))))
        .withColumn("t_us", F.col("_start") + F.col("k") * F.lit(step_us))
        .drop("_start", "_last")
    )


def with_metrics(rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One copy of each row per metric."""
    return rows.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))


def points_in_micros(points: DataFrame) -> DataFrame:
    """``(product, metric, ts)`` points as ``(product, metric, t_us)``."""
    return points.select("product", "metric", epoch_micros("ts").alias("t_us"))


def count_series(
    points: DataFrame,
    start: datetime,
    stop: datetime,
    step: timedelta,
    newest: int | None = None,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Each product's cumulative count of each metric, sampled on one fixed grid.

    ``points`` holds ``(product, metric, ts)``. Every product with at least one
    point gets every metric and every sample, zeros included; NULL is a
    product of its own. Columns: product, metric, sample_ts, value.
    """
    start_us, stop_us, step_us = micros(start), micros(stop), micros(step)
    last = (stop_us - start_us) // step_us
    pts = points_in_micros(points)
    products = pts.select("product").distinct()
    # Each event counts from the first sample at or after it: a key has at most one row per sample.
    per_sample = (
        pts.withColumn("k", first_sample_at_or_after(F.col("t_us"), F.lit(start_us), step_us))
        .where(F.col("k") <= last)
        .groupBy("product", "metric", "k")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    probes = sample_grid(with_metrics(products, metrics), F.lit(start_us), F.lit(stop_us), step_us, newest)
    counted = count_at(
        per_sample, probes.drop("t_us"), ["product", "metric"], time="k", weight="n", chunk_us=max(last + 1, 1)
    )
    return counted.select(
        "product",
        "metric",
        from_epoch_micros(F.lit(start_us) + F.col("k") * F.lit(step_us)).alias("sample_ts"),
        "value",
    )


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id: rows repeating an id are exact copies."""
    return sessions.select("session_id", "product", "start", "stop").distinct()


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Tracking sessions that can produce a series: one row per id, stopped, not before start."""
    return distinct_sessions(sessions).where(
        F.col("stop").isNotNull() & (F.col("stop") >= F.col("start"))
    )


def tracked_chunks(sessions: DataFrame, chunk_us: int = HOUR_US, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The event-time chunks each valid session's samples fall in, per metric."""
    s = valid_sessions(sessions).select(
        "product", epoch_micros("start").alias("_s"), epoch_micros("stop").alias("_e")
    )
    first = F.floor(F.col("_s") / F.lit(chunk_us))
    last = F.floor(F.col("_e") / F.lit(chunk_us))
    return with_metrics(s, metrics).select("product", "metric", F.explode(F.sequence(first, last)).alias("_chunk"))


def sample_count(
    sessions: DataFrame, step: timedelta = SECOND, newest: int | None = None, metrics: Sequence[str] = METRICS
) -> int:
    """How many samples the series of all valid sessions have together."""
    each = F.floor((epoch_micros("stop") - epoch_micros("start")) / F.lit(micros(step))) + 1
    kept = each if newest is None else F.least(each, F.lit(newest))
    return len(metrics) * (valid_sessions(sessions).agg(F.sum(kept)).first()[0] or 0)


def tracked_probes(
    sessions: DataFrame,
    step: timedelta = SECOND,
    newest: int | None = None,
    metrics: Sequence[str] = METRICS,
    samples: int | None = None,
) -> DataFrame:
    """Sample times of each valid session's series: ``start + k * step`` up to ``stop``.

    Few sessions may have very many samples. Given the number of ``samples``, sessions are dealt out to as many tasks as those need.
    """
    s = valid_sessions(sessions).select(
        "session_id", "product", epoch_micros("start").alias("_s"), epoch_micros("stop").alias("_e")
    )
    if samples is not None:
        s = dealt_out(s, ["session_id"], samples)
    grid = sample_grid(with_metrics(s, metrics), F.col("_s"), F.col("_e"), micros(step), newest)
    return grid.select("product", "metric", "session_id", "k", "t_us")


def tracked_series(
    points: DataFrame,
    sessions: DataFrame,
    step: timedelta = SECOND,
    newest: int | None = None,
    metrics: Sequence[str] = METRICS,
    rows: int | None = None,
) -> DataFrame:
    """Each tracking session's product's cumulative counts, sampled from its start to its stop.

    A point belongs to a session when its product equals the session's
    exactly. Counts include everything before the start: a new session
    clears the chart, not the counters. ``rows`` may tell how many points there are at most, so that
    tasks hold a fixed number of them. Columns: session_id, product, metric, sample_ts, value.
    """
    tracked = distinct_sessions(sessions).select("product").distinct()
    own = points_in_micros(points).join(F.broadcast(tracked), "product", "left_semi")
    if rows is not None:
        own = dealt_out(own, ["product", "metric", "t_us"], rows)
    per_time = own.groupBy("product", "metric", "t_us").agg(F.count(F.lit(1)).alias("n"))
    return series_of_counts(per_time, sessions, step, newest, metrics, rows)


def series_of_counts(
    counts: DataFrame,
    sessions: DataFrame,
    step: timedelta = SECOND,
    newest: int | None = None,
    metrics: Sequence[str] = METRICS,
    rows: int | None = None,
) -> DataFrame:
    """The same series from events already counted: ``(product, metric, t_us, n)``, of which there are at most ``rows``."""
    samples = sample_count(sessions, step, newest, metrics)
    counted = count_at(
        counts,
        tracked_probes(sessions, step, newest, metrics, samples),
        ["product", "metric"],
        weight="n",
        probe_chunks=tracked_chunks(sessions, metrics=metrics),
        size=None if rows is None else rows + samples,
    )
    return counted.select(
        "session_id", "product", "metric", from_epoch_micros("t_us").alias("sample_ts"), "value"
    )


def final_counters(
    points: DataFrame,
    sessions: DataFrame,
    step: timedelta = SECOND,
    metrics: Mapping[str, str] = METRIC_OF_TYPE,
    rows: int | None = None,
) -> DataFrame:
    """What the dashboard showed when each session stopped: the counters at its last sample."""
    names = list(metrics.values())
    last = tracked_series(points, sessions, step, newest=1, metrics=names, rows=rows)
    return last.groupBy("session_id", "product").agg(
        F.max("sample_ts").alias("last_sample_ts"),
        *[
            F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0))
            .cast("long")
            .alias(counter_column(m))
            for m in names
        ],
    )


def last_points(series: DataFrame, keys: Sequence[str], n: int = 20, order: str = "sample_ts") -> DataFrame:
    """Keep the newest ``n`` points of each series; shorter series stay whole.

    Plans as a window group limit, which drops rows before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return series.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def label_times(series: DataFrame, pattern: str | None = None, zone: str = "UTC") -> DataFrame:
    """Add ``time_label``: each point's time of day, ``HH:mm:ss`` in UTC unless a pattern is given."""
    label = utc_clock_label("sample_ts") if pattern is None and zone == "UTC" else clock_label(
        "sample_ts", pattern or "HH:mm:ss", zone
    )
    return series.withColumn("time_label", label)


def label_metrics(series: DataFrame) -> DataFrame:
    """Add each metric's display name (``Cart``) and chart title (``Cart Events``)."""
    return series.withColumn("label", metric_label("metric")).withColumn("title", metric_title("metric"))


def with_chart_labels(series: DataFrame) -> DataFrame:
    """Add the chart's clock-time label, metric display name and title to each point."""
    return label_metrics(label_times(series))


def session_reason() -> Column:
    """Why a tracking session cannot produce a series, or NULL if it can.

    Checks in order: never stopped, stopped before it started, and a product
    id that is empty once surrounding white space is removed.
    """
    return (
        F.when(F.col("stop").isNull(), F.lit("not_stopped"))
        .when(F.col("stop") < F.col("start"), F.lit("stop_before_start"))
        .when(F.length(F.regexp_replace("product", r"(?U)^\s+|\s+$", "")) == 0, F.lit("empty_product"))
    )


def with_session_reason(sessions: DataFrame) -> DataFrame:
    """Distinct sessions with their quarantine reason."""
    return distinct_sessions(sessions).select(
        "session_id", "product", "start", "stop", session_reason().alias("reason")
    )


def quarantine_sessions(sessions: DataFrame, table: str) -> DataFrame:
    """Write failing sessions with their reason to the ``table`` folder; return valid sessions, each once."""
    checked = with_session_reason(sessions)
    checked.where(F.col("reason").isNotNull()).hint("rebalance").write.parquet(table)
    return checked.where(F.col("reason").isNull()).drop("reason")
