"""The continuous count over a topic that may deliver a record again at any time.

What has been counted is remembered as ranges of offsets, not record by record, and
the totals are kept per product and event type. So the state grows with the gaps in the
topic and with the number of products, however many records pass. Every
step may be repeated after a failure: ranges are stored per micro-batch, and the totals take each micro-batch once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.counts import count_events
from shoptally.operators.records import decode_events
from shoptally.schema import COUNT_KEY, RECORD_ID
from shoptally.sources.changelog import changelog_writer, write_batch
from shoptally.sources.store import CurrentCounts
from shoptally.streaming.counter import Sink, start
from shoptally.streaming.ledger import new_records


def count_batch(batch: DataFrame, batch_id: int, state: str, sink: Sink) -> None:
    """Count a micro-batch's new records and hand the totals of its products and event types to ``sink``."""
    records = batch.select(*RECORD_ID, "key", "value").persist()
    new, ranges = new_records(records, batch_id, state)
    counts = count_events(decode_events(new)).persist()
    try:
        totals = CurrentCounts(batch.sparkSession, f"{state}/totals").add(counts, batch_id)
        sink(totals.select(*COUNT_KEY, "eventCount"), batch_id)
        # The counts were looked up in the stored ranges. Writing there would have Spark compute them again.
        counts.unpersist()
        write_batch(ranges, batch_id, f"{state}/ranges")
    finally:
        counts.unpersist()
        records.unpersist()


def start_exact_counts(
    records: DataFrame,
    changelog: str | Sink,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append, per micro-batch, the cumulative counts of the keys that it has new records of.

    ``changelog`` is a folder, or a function that stores a batch elsewhere; it may get a batch twice. Ranges and totals
    lie in the folder ``counted`` of the checkpoint, as the three belong together.
    """
    sink = changelog if callable(changelog) else changelog_writer(changelog)

    def write(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, f"{checkpoint}/counted", sink)

    return start(records, write, checkpoint, trigger, "append", query_name)
