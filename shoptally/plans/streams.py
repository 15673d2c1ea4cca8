"""Streaming jobs run to the end of the landed topic.

Each job reads the store's topic table as a file stream, runs its streaming
query with an ``availableNow`` trigger (everything present, then stop) and
returns its result as read back from what the stream wrote. In production
the same functions run against a Kafka subscription with a processing-time
trigger and return the handle instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.changelog import summaries_to_json
from shoptally.operators.counts import pivot_counts
from shoptally.plans.audit import publish_emitted_events
from shoptally.plans.duck import DECODED
from shoptally.schema import TABLE_SCHEMAS
from shoptally.sources import tables
from shoptally.sources.topic import read_event_stream
from shoptally.sources.workspace import new_folder
from shoptally.streaming import counter, exact_counts, landing, ledger, lost_events, serving, session_series, summary

RUN_TO_END = {"availableNow": True}


def topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The store's landed topic as a stream of records."""
    # A pattern lists a single file and a folder of part files alike.
    return read_event_stream(spark, f"{folder}/wire_records.parque[t]", max_files_per_trigger=max_files_per_trigger)


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous count run over the whole topic: final counts from its changelog."""
    out = new_folder(spark, "event-counter")
    q = exact_counts.start_exact_counts(
        topic_stream(spark, folder), f"{out}/event_counts", f"{out}/_checkpoint", RUN_TO_END
    )
    q.awaitTermination()
    return counter.counts_from_changelog(spark, f"{out}/event_counts")


STREAM_EVENT_COUNTS_SQL = f"SELECT product, eventType, count(*)::BIGINT AS eventCount FROM ({DECODED}) GROUP BY ALL"


def land_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a Parquet events table, one decoded row per distinct record."""
    out = new_folder(spark, "landed")
    q = landing.start_landing(topic_stream(spark, folder), f"{out}/events", f"{out}/_checkpoint", RUN_TO_END)
    q.awaitTermination()
    return landing.read_landed(spark, f"{out}/events")


LAND_DECODED_EVENTS_SQL = f'SELECT topic, "partition", "offset", "timestamp", eventType, product FROM ({DECODED})'


def landed_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's records once each, and tell which offsets have landed and how often some came again."""
    out = new_folder(spark, "ledger")
    ledger.start_ledger(topic_stream(spark, folder), out, RUN_TO_END).awaitTermination()
    return ledger.landed_ranges(spark, out)


LANDED_OFFSET_RANGES_SQL = """
WITH counted AS (SELECT topic, "partition", "offset", count(*) AS n FROM wire_records GROUP BY ALL),
runs AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM counted)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, (sum(n) - count(*))::BIGINT AS repeats
FROM runs GROUP BY topic, "partition", run
"""


def stream_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's three counters kept current by a stream over the topic."""
    out = new_folder(spark, "product-summary")
    q = summary.start_product_summary(topic_stream(spark, folder), f"{out}/summary", f"{out}/_checkpoint", RUN_TO_END)
    q.awaitTermination()
    return summary.current_summary(spark, f"{out}/summary")


STREAM_PRODUCT_SUMMARY_SQL = f"""
SELECT product,
       count(*) FILTER (WHERE eventType = 'PRODUCT_VIEWED')::BIGINT AS viewed_count,
       count(*) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART')::BIGINT AS cart_count,
       count(*) FILTER (WHERE eventType = 'PRODUCT_PURCHASED')::BIGINT AS purchased_count
FROM ({DECODED}) GROUP BY product
"""


def stream_tracked_session_series(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked-session series kept current by a stream over the topic."""
    out = new_folder(spark, "session-series")
    sessions = tables.tracking_sessions(spark, folder)
    session_series.start_session_series(topic_stream(spark, folder), out, RUN_TO_END).awaitTermination()
    return session_series.series_from_changelogs(spark, sessions, out)


def _days(spark: SparkSession, folder: str) -> tuple[DataFrame, list[int]]:
    """The topic with each record's UTC day, and the days present, in order. There is one per day of data."""
    wire = tables.wire_records(spark, folder).withColumn("day", F.floor(F.unix_seconds("timestamp") / F.lit(86_400)))
    return wire, [r["day"] for r in wire.select("day").distinct().orderBy("day").collect()]


def _append(records: DataFrame, source: str) -> None:
    records.drop("day").write.mode("append").parquet(source)


def _count(spark: SparkSession, source: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    return exact_counts.start_exact_counts(read_event_stream(spark, source), f"{out}/event_counts", f"{out}/_checkpoint", trigger)


def resume_event_counts_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Count part of the topic, stop the running stream, and resume from its checkpoint once more has arrived."""
    wire, days = _days(spark, folder)
    source, out = new_folder(spark, "arriving-topic"), new_folder(spark, "resumed")
    middle = days[len(days) // 2]
    _append(wire.where(F.col("day") < middle), source)
    running = _count(spark, source, out)
    running.processAllAvailable()
    running.stop()
    _append(wire.where(F.col("day") >= middle), source)
    _count(spark, source, out, RUN_TO_END).awaitTermination()
    return counter.counts_from_changelog(spark, f"{out}/event_counts")


RESUME_EVENT_COUNTS_AFTER_STOP_SQL = STREAM_EVENT_COUNTS_SQL


def emitter_log_to_dashboard(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The whole system in one run: publish the emitter's log, count it as a stream, answer for every product.

    Topic, checkpoint and stored counts lie in the folder ``run``. A second run
    over the same folder publishes and counts only what is new in the log.
    """
    run = run or new_folder(spark, "dashboard")
    publish_emitted_events(spark, folder, f"{run}/topic")
    # The topic holds each event once, so the stream need not remember which it has seen.
    stream = read_event_stream(spark, f"{run}/topic")
    q = counter.run_pipeline(stream, f"{run}/event_counts", f"{run}/_checkpoint", RUN_TO_END, copies=False)
    q.awaitTermination()
    answers = pivot_counts(counter.counts_from_changelog(spark, f"{run}/event_counts"))
    return summaries_to_json(answers, keep=answers.columns)


EMITTER_LOG_TO_DASHBOARD_SQL = """
SELECT *, '{"cart_count":' || cart_count || ',"purchased_count":' || purchased_count
          || ',"viewed_count":' || viewed_count || '}' AS json
FROM (SELECT product,
             count(*) FILTER (WHERE eventType = 'PRODUCT_VIEWED')::BIGINT AS viewed_count,
             count(*) FILTER (WHERE eventType = 'PRODUCT_ADDED_TO_CART')::BIGINT AS cart_count,
             count(*) FILTER (WHERE eventType = 'PRODUCT_PURCHASED')::BIGINT AS purchased_count
      FROM (SELECT DISTINCT * FROM emitted_events) GROUP BY product)
"""

#: When the batch view of the serving layer ends, unless a caller says otherwise.
VIEW_CUTOFF = datetime(2026, 3, 28, 20, tzinfo=timezone.utc)


def lambda_serving_counts(spark: SparkSession, folder: str, cutoff: datetime = VIEW_CUTOFF) -> DataFrame:
    """Counts of a stored batch view and of the stream that goes on where it ends, and their sum.

    The view replaces one of the day before, which was served until the newer view's stream had caught up.
    """
    served = serving.ServedCounts(
        spark, new_folder(spark, "serving"), lambda: tables.wire_records(spark, folder), lambda: topic_stream(spark, folder)
    )
    for end in (cutoff - timedelta(days=1), cutoff):
        served.replace_view(end, RUN_TO_END)
    return served.read()


LAMBDA_SERVING_COUNTS_SQL = f"""
SELECT product, eventType, count(*) FILTER (WHERE NOT streamed)::BIGINT AS batch_count,
       count(*) FILTER (WHERE streamed)::BIGINT AS speed_count, count(*)::BIGINT AS eventCount
FROM (SELECT *, coalesce("offset" >= min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '{VIEW_CUTOFF}')
                                       OVER (PARTITION BY topic, "partition"), false) AS streamed
      FROM ({DECODED}))
GROUP BY product, eventType
"""

#: How late a tick or event may be, unless a caller says otherwise. Logs brought together from several machines may be in no order.
LATEST_ARRIVAL = timedelta(days=30)


def lost_events_live(spark: SparkSession, folder: str, wait: timedelta = LATEST_ARRIVAL) -> DataFrame:
    """Watch the emitter's log as it grows and report each tick that lost events, then let its clock run out."""
    out = new_folder(spark, "lost-events")

    def read(name: str) -> DataFrame:
        return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parque[t]")

    def watch() -> None:
        delay = f"{int(wait.total_seconds())} seconds"
        lost_events.start_watch(read("emitter_ticks"), read("emitted_events"), out, delay, RUN_TO_END).awaitTermination()

    watch()
    newest = tables.emitter_ticks(spark, folder).agg(F.max("ts")).first()[0]
    if newest is not None:
        lost_events.beat(spark, out, newest + wait + timedelta(seconds=1))
        watch()
    return lost_events.reported(spark, out)


LOST_EVENTS_LIVE_SQL = """
SELECT tick, t.ts, count(DISTINCT eventType)::BIGINT AS present,
       list_filter(['PRODUCT_ADDED_TO_CART', 'PRODUCT_PURCHASED', 'PRODUCT_VIEWED'],
                   lambda x: NOT coalesce(list_contains(list(eventType), x), false)) AS missing
FROM (SELECT DISTINCT * FROM emitter_ticks) t LEFT JOIN emitted_events e USING (tick)
GROUP BY tick, t.ts HAVING count(DISTINCT eventType) < 3
"""
