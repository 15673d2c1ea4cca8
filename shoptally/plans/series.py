"""Chart data: cumulative series of product metrics over event time, and tracked sessions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.columns import as_utf8
from shoptally.operators import records, series
from shoptally.plans.duck import DISTINCT_RECORDS, text_of
from shoptally.sources import tables
from shoptally.sources.workspace import new_folder

# The sampled range of the daily and hourly charts: the store's month, in UTC.
SERIES_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SERIES_STOP = datetime(2026, 3, 30, tzinfo=timezone.utc)

# Points the chart history keeps per series.
CHART_POINTS = 20


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return records.metric_points(tables.wire_records(spark, folder))


def _tracked_points(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The points of products that some session tracks, and how many there are at most.

    Other records are left out before copies are dropped.
    """
    tracked = tables.tracking_sessions(spark, folder).select(as_utf8("product").alias("value")).distinct()
    wire = tables.wire_records(spark, folder)
    # Sent to every task, the tracked ids spare the topic a shuffle by product, which would gather the hot ones.
    rows = wire.count()
    return records.metric_points(wire.join(F.broadcast(tracked), "value", "left_semi"), rows=rows), rows


def cumulative_count_series(
    spark: SparkSession, folder: str, start: datetime = SERIES_START, stop: datetime = SERIES_STOP
) -> DataFrame:
    """Each product's cumulative viewed, cart and purchased counts, sampled daily at 00:00 UTC."""
    return series.count_series(_points(spark, folder), start, stop, series.DAY)


def latest_twenty_hourly_samples(
    spark: SparkSession, folder: str, start: datetime = SERIES_START, stop: datetime = SERIES_STOP
) -> DataFrame:
    """The newest twenty points of each product and metric's hourly cumulative series."""
    return series.count_series(_points(spark, folder), start, stop, series.HOUR, newest=CHART_POINTS)


def chart_point_labels(
    spark: SparkSession, folder: str, start: datetime = SERIES_START, stop: datetime = SERIES_STOP
) -> DataFrame:
    """The daily cumulative series with each point's clock label, metric name and title."""
    return series.with_chart_labels(cumulative_count_series(spark, folder, start, stop))


def tracked_session_series(spark: SparkSession, folder: str) -> DataFrame:
    """For each tracking session, its product's cumulative counts sampled every second."""
    points, rows = _tracked_points(spark, folder)
    return series.tracked_series(points, tables.tracking_sessions(spark, folder), rows=rows)


def tracked_session_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's chart data: the newest twenty one-second samples per metric, labelled."""
    points, rows = _tracked_points(spark, folder)
    s = series.tracked_series(points, tables.tracking_sessions(spark, folder), newest=CHART_POINTS, rows=rows)
    return series.with_chart_labels(s)


def session_final_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The product's three counters at each session's last one-second sample."""
    points, rows = _tracked_points(spark, folder)
    return series.final_counters(points, tables.tracking_sessions(spark, folder), rows=rows)


def quarantine_tracking_sessions(spark: SparkSession, folder: str, valid: str | None = None) -> DataFrame:
    """Set aside tracking sessions that cannot produce a series, with the reason.

    Failing sessions are written to a quarantine table, which is returned as
    read back; valid sessions are written to the folder ``valid``, each once.
    """
    table = new_folder(spark, "session-quarantine")
    passed = series.quarantine_sessions(tables.tracking_sessions(spark, folder), table)
    passed.hint("rebalance").write.parquet(valid or new_folder(spark, "valid-sessions"))
    return spark.read.parquet(table)


QUARANTINE_TRACKING_SESSIONS_SQL = """
SELECT * FROM (
  SELECT session_id, product, start, stop, CASE
      WHEN stop IS NULL THEN 'not_stopped'
      WHEN stop < start THEN 'stop_before_start'
      WHEN trim(product, ' \t\n\r\v\f') = '' THEN 'empty_product'
    END AS reason
  FROM (SELECT DISTINCT * FROM tracking_sessions))
WHERE reason IS NOT NULL
"""

# Products are matched on their bytes, never on text: bytes that are not UTF-8
# only render as U+FFFD and must not meet a product typed with that character.
_BYTES_KEY = "CASE WHEN value IS NULL THEN 'N' ELSE 'V' || hex(value) END"

# Known-type points with the running count at each, ties sharing the count.
_POINTS_SQL = f"""
SELECT pkey, metric, ts,
       count(*) OVER (PARTITION BY pkey, metric ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n
FROM (SELECT {_BYTES_KEY} AS pkey,
             CASE WHEN key = 'PRODUCT_VIEWED'::BLOB THEN 'viewed'
                  WHEN key = 'PRODUCT_ADDED_TO_CART'::BLOB THEN 'cart'
                  WHEN key = 'PRODUCT_PURCHASED'::BLOB THEN 'purchased' END AS metric,
             "timestamp" AS ts
      FROM ({DISTINCT_RECORDS}))
WHERE metric IS NOT NULL
"""

_METRIC_PRODUCTS_SQL = f"""
SELECT DISTINCT {text_of('value')} AS product, {_BYTES_KEY} AS pkey FROM ({DISTINCT_RECORDS})
WHERE key IN ('PRODUCT_VIEWED'::BLOB, 'PRODUCT_ADDED_TO_CART'::BLOB, 'PRODUCT_PURCHASED'::BLOB)
"""

_METRICS_SQL = "(VALUES ('viewed'), ('cart'), ('purchased')) m(metric)"


def _grid_series_sql(first: str, step: str) -> str:
    return f"""
WITH p AS ({_POINTS_SQL}),
g AS (
  SELECT product, pkey, m.metric, s.sample_ts
  FROM ({_METRIC_PRODUCTS_SQL}),
       {_METRICS_SQL},
       generate_series(TIMESTAMPTZ '{first}', TIMESTAMPTZ '2026-03-30 00:00:00+00', INTERVAL {step}) s(sample_ts))
SELECT g.product, g.metric, g.sample_ts, coalesce(p.n, 0)::BIGINT AS value
FROM g ASOF LEFT JOIN p ON g.pkey = p.pkey AND g.metric = p.metric AND g.sample_ts >= p.ts
"""


CUMULATIVE_COUNT_SERIES_SQL = _grid_series_sql("2026-03-02 00:00:00+00", "1 DAY")

LATEST_TWENTY_HOURLY_SAMPLES_SQL = _grid_series_sql("2026-03-29 05:00:00+00", "1 HOUR")

_LABELS_SQL = """
strftime(sample_ts AT TIME ZONE 'UTC', '%H:%M:%S') AS time_label,
upper(metric[1]) || metric[2:] AS label,
upper(metric[1]) || metric[2:] || ' Events' AS title
"""

CHART_POINT_LABELS_SQL = f"SELECT *, {_LABELS_SQL} FROM ({CUMULATIVE_COUNT_SERIES_SQL})"

_VALID_SESSIONS_SQL = """
SELECT DISTINCT session_id, product, start, stop FROM tracking_sessions
WHERE stop IS NOT NULL AND stop >= start
"""


def _session_series_sql(newest: int | None) -> str:
    first = "0" if newest is None else f"greatest(0, last_k - {newest - 1})"
    return f"""
WITH p AS ({_POINTS_SQL}),
s AS (SELECT *, floor((epoch_us(stop) - epoch_us(start)) / 1000000)::BIGINT AS last_k FROM ({_VALID_SESSIONS_SQL})),
g AS (
  SELECT session_id, product, 'V' || hex(encode(product)) AS pkey, m.metric,
         make_timestamptz(epoch_us(start) + k * 1000000) AS sample_ts
  FROM s, {_METRICS_SQL}, generate_series({first}, last_k) t(k))
SELECT g.session_id, g.product, g.metric, g.sample_ts, coalesce(p.n, 0)::BIGINT AS value
FROM g ASOF LEFT JOIN p ON g.pkey = p.pkey AND g.metric = p.metric AND g.sample_ts >= p.ts
"""


TRACKED_SESSION_SERIES_SQL = _session_series_sql(None)

TRACKED_SESSION_CHARTS_SQL = f"SELECT *, {_LABELS_SQL} FROM ({_session_series_sql(CHART_POINTS)})"

SESSION_FINAL_COUNTERS_SQL = f"""
SELECT session_id, product, max(sample_ts) AS last_sample_ts,
       coalesce(max(value) FILTER (WHERE metric = 'viewed'), 0)::BIGINT AS viewed_count,
       coalesce(max(value) FILTER (WHERE metric = 'cart'), 0)::BIGINT AS cart_count,
       coalesce(max(value) FILTER (WHERE metric = 'purchased'), 0)::BIGINT AS purchased_count
FROM ({_session_series_sql(1)}) GROUP BY session_id, product
"""
