"""Topic records: identity, decoding, encoding, classification and validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.columns import as_text, as_utf8, is_known_type, metric_of
from shoptally.schema import EVENT_TYPES, METRIC_OF_TYPE, RECORD_ID


#: Records that one task holds at a time, however long the topic is.
RECORDS_PER_TASK = 400_000


def dealt_out(records: DataFrame, by: Sequence[str], rows: int | None = None) -> DataFrame:
    """Records dealt out by the ``by`` columns, in tasks of about ``RECORDS_PER_TASK``.

    Spark sizes tasks by compressed bytes. Records compress so well that such a task holds
    millions of them, and gigabytes once it tells them apart, so they are dealt out by number.
    They are counted for that, unless ``rows`` says how many there are at most.
    """
    tasks = ceil((records.count() if rows is None else rows) / RECORDS_PER_TASK)
    return records.repartition(max(tasks, records.sparkSession.sparkContext.defaultParallelism), *by)


def distinct_records(
    records: DataFrame,
    columns: Sequence[str] | None = None,
    record_id: Sequence[str] = RECORD_ID,
    rows: int | None = None,
) -> DataFrame:
    """One row per record, with the record id and ``columns`` (default: all).

    Rows sharing topic, partition and offset are exact copies of one record,
    so a distinct over the id and the columns a job needs is the same as
    de-duplicating on the id. It plans as hash aggregates with no aggregate
    buffers, and only the needed columns cross the network. Records are dealt
    out by their id first, so that no task has to remember more than its share.
    """
    wanted = [c for c in (columns or records.columns) if c not in record_id]
    return dealt_out(records.select(*record_id, *wanted), record_id, rows).distinct()


def decode_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key bytes become ``eventType`` and value bytes ``product``, both as text.

    One row per input row. Columns named in ``keep`` are carried along; all
    other columns are dropped.
    """
    return records.select(
        *keep,
        as_text("key").alias("eventType"),
        as_text("value").alias("product"),
    )


def encode_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Event type to ``key`` and product id to ``value``, as UTF-8 bytes."""
    return events.select(
        *keep,
        as_utf8("eventType").alias("key"),
        as_utf8("product").alias("value"),
    )


def classify_events(
    events: DataFrame,
    metrics: Mapping[str, str] = METRIC_OF_TYPE,
    event_type: str = "eventType",
) -> DataFrame:
    """Keep events of a known type and tag each with its dashboard metric.

    The match is exact: other spellings, NULL and empty types are dropped.
    """
    return events.where(is_known_type(event_type, tuple(metrics))).withColumn(
        "metric", metric_of(event_type, metrics)
    )


def metric_points(
    records: DataFrame, metrics: Mapping[str, str] = METRIC_OF_TYPE, rows: int | None = None
) -> DataFrame:
    """Distinct records of known types as ``(product, metric, ts)`` points."""
    decoded = decode_events(distinct_records(records, ["key", "value", "timestamp"], rows=rows), keep=("timestamp",))
    return classify_events(decoded, metrics).select(
        "product", "metric", F.col("timestamp").alias("ts")
    )


def quarantine_reason(event_types: Sequence[str] = EVENT_TYPES):
    """Why a record cannot become a known product event, or NULL if it can.

    Checks run in order and the first failure wins: NULL key, a key that is not
    exactly a known type name, NULL value, a value that is not valid UTF-8, and
    an empty value.
    """
    key, value = F.col("key"), F.col("value")
    known = F.array(*[F.lit(t.encode("utf-8")) for t in event_types])
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(~F.array_contains(known, key), F.lit("unknown_type"))
        .when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(as_text(value)), F.lit("bad_utf8"))
        .when(F.length(value) == 0, F.lit("empty_value"))
    )


def with_quarantine_reason(records: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    return records.withColumn("reason", quarantine_reason(event_types))


QUARANTINED_COLUMNS = ("topic", "partition", "offset", "key", "value", "reason")
PASSED_COLUMNS = ("topic", "partition", "offset", "timestamp", "eventType", "product")


def validate_records(records: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Distinct records with their raw bytes, decoded text, reason and ``outcome``.

    ``outcome`` is ``quarantined`` or ``passed``.
    """
    checked = with_quarantine_reason(distinct_records(records, ["key", "value", "timestamp"]), event_types)
    return checked.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        as_text("key").alias("eventType"),
        as_text("value").alias("product"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined")).alias("outcome"),
    )


def split_quarantine(
    records: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into (failing records with reason, decoded good events)."""
    checked = validate_records(records, event_types)
    failing = checked.where(F.col("outcome") == "quarantined").select(*QUARANTINED_COLUMNS)
    passing = checked.where(F.col("outcome") == "passed").select(*PASSED_COLUMNS)
    return failing, passing


def quarantine(records: DataFrame, table: str, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Write failing records with their reason to the ``table`` folder; return the passing events.

    The passing events stay lazy: whoever consumes them (a count, a landing
    table) reads the records again, so the quarantine write stays as small as
    the share of bad records.
    """
    failing, passing = split_quarantine(records, event_types)
    failing.hint("rebalance").write.parquet(table)
    return passing
