"""The continuous count: running counts per product and event type, appended as a changelog."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.changelog import latest_counts
from shoptally.operators.counts import count_events
from shoptally.operators.records import decode_events
from shoptally.schema import RECORD_ID
from shoptally.sources.changelog import changelog_writer, read_batches

# Stores a micro-batch: called with its rows and its batch id.
Sink = Callable[[DataFrame, int], None]


def distinct_stream(records: DataFrame, copies: bool = True) -> DataFrame:
    """Streamed records, each once.

    Files may hold copies at any distance, so every record id is remembered; no
    record is dropped as late. A Kafka subscription delivers each offset once per
    checkpoint: with ``copies=False`` the stream keeps no state per record.
    """
    return records.dropDuplicates(list(RECORD_ID)) if copies else records


def running_counts(records: DataFrame, copies: bool = True) -> DataFrame:
    """Stateful count of distinct records per (product, eventType); every type counts."""
    return count_events(decode_events(distinct_stream(records, copies)))


def start(
    frame: DataFrame,
    sink,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    output_mode: str = "update",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``frame`` with a ``foreachBatch`` sink and return the handle without blocking."""
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(sink).start()


def write_changelog(
    counts: DataFrame,
    changelog: str | Sink,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of a streaming count, in update mode, to a changelog under its batch id.

    ``changelog`` is a folder, or a function that stores a batch elsewhere, for
    instance in a database. A batch may be handed over again after a failure.
    """
    sink = changelog if callable(changelog) else changelog_writer(changelog)
    return start(counts, sink, checkpoint, trigger, "update", query_name)


def run_pipeline(
    records: DataFrame,
    changelog: str | Sink,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    copies: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the continuous count: each micro-batch appends its touched keys' cumulative counts.

    One checkpoint belongs to one changelog: batch ids restart at 0 with a
    new checkpoint, so reusing a changelog with a fresh checkpoint would mix
    two runs.
    """
    return write_changelog(running_counts(records, copies), changelog, checkpoint, trigger, query_name)


def counts_from_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """Current counts, read back from a changelog the counter wrote."""
    return latest_counts(read_batches(spark, changelog))
