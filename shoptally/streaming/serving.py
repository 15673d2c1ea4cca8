"""Batch counts and streamed counts that together count every record once.

A batch view holds the counts of each topic partition's records below an offset,
and those offsets. The stream counts the records from there on. Offsets, not times, part the
two, so a late record is on one side only. View, checkpoint and streamed
counts share one folder, a generation. A newer view begins a generation with a stream of its own, in a
new folder. Readers follow a pointer, which moves there in one step once that stream has
caught up: they see the old generation or the new one, never parts of both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.counts import count_events
from shoptally.operators.records import decode_events, distinct_records
from shoptally.schema import COUNT_KEY
from shoptally.sources.pointer import Pointer
from shoptally.sources.workspace import new_folder
from shoptally.streaming.counter import counts_from_changelog, run_pipeline
from shoptally.streaming.exact_counts import start_exact_counts

PARTITION = ("topic", "partition")


def view_ends(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Per topic partition, the offset at which the batch view ends and the stream begins.

    That is the first record stamped at or after ``cutoff``, or else the place after the last record.
    """
    first_new = F.min(F.when(F.col("timestamp") >= F.lit(cutoff), F.col("offset")))
    return records.groupBy(*PARTITION).agg(F.coalesce(first_new, F.max("offset") + 1).alias("end_offset"))


def _with_ends(records: DataFrame, ends: DataFrame) -> DataFrame:
    return records.join(ends, list(PARTITION), "left")


def write_batch_view(records: DataFrame, cutoff: datetime, view: str) -> None:
    """Store the ends of the view and the counts of the records before them, in a new folder."""
    view_ends(records, cutoff).write.parquet(f"{view}/ends")
    ends = records.sparkSession.read.parquet(f"{view}/ends")
    before = _with_ends(records, ends).where("offset < end_offset").select(*records.columns)
    counts = count_events(decode_events(distinct_records(before, ("key", "value"))))
    counts.write.parquet(f"{view}/counts")


def start_speed_counts(
    records: DataFrame, view: str, trigger: Mapping[str, object] | None = None, copies: bool = True
) -> StreamingQuery:
    """Count streamed records from the ends of the view on; those of a partition it does not know all count."""
    ends = records.sparkSession.read.parquet(f"{view}/ends")
    after = _with_ends(records, ends).where("end_offset is null or offset >= end_offset").select(*records.columns)
    if copies:
        return start_exact_counts(after, f"{view}/speed", f"{view}/_checkpoint", trigger)
    return run_pipeline(after, f"{view}/speed", f"{view}/_checkpoint", trigger, copies=False)


def serve_counts(spark: SparkSession, view: str) -> DataFrame:
    """Per product and event type, the view's count, the stream's count, and their sum."""
    none = F.lit(0).cast("long")
    batch = spark.read.parquet(f"{view}/counts").select(
        *COUNT_KEY, F.col("eventCount").alias("batch_count"), none.alias("speed_count")
    )
    speed = counts_from_changelog(spark, f"{view}/speed").select(
        *COUNT_KEY, none.alias("batch_count"), F.col("eventCount").alias("speed_count")
    )
    both = batch.unionByName(speed).groupBy(*COUNT_KEY)
    sums = both.agg(F.sum("batch_count").alias("batch_count"), F.sum("speed_count").alias("speed_count"))
    return sums.withColumn("eventCount", F.col("batch_count") + F.col("speed_count"))


class ServedCounts:
    """Counts that stay current while batch views are replaced.

    ``topic`` reads the landed topic, ``stream`` the same topic as a stream; both are called anew for each generation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topic: Callable[[], DataFrame], stream: Callable[[], DataFrame], copies: bool = True
    ):
        self.spark, self.topic, self.stream, self.copies = spark, topic, stream, copies
        self.pointer = Pointer(spark, f"{folder}/pointer")
        self.running: StreamingQuery | None = None

    def read(self) -> DataFrame:
        """The counts of the generation that readers see now."""
        return serve_counts(self.spark, self.pointer.read()["generation"])

    def replace_view(self, cutoff: datetime, trigger: Mapping[str, object] | None = None) -> str:
        """Store a view up to ``cutoff``, let a stream go on from its end, and hand readers over to both.

        Readers keep the earlier generation, whose stream runs on, until the new stream has counted everything
        that has arrived. Returns the new generation's folder.
        """
        generation = new_folder(self.spark, "generation")
        write_batch_view(self.topic(), cutoff, generation)
        query = start_speed_counts(self.stream(), generation, trigger, self.copies)
        if trigger and trigger.get("availableNow"):
            query.awaitTermination()
        else:
            query.processAllAvailable()
        self.pointer.move({"generation": generation})
        self.stop()
        self.running = query
        return generation

    def stop(self) -> None:
        """Stop the stream of the generation that readers see. Its counts stay readable."""
        if self.running is not None:
            self.running.stop()
            self.running = None
