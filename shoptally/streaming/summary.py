"""Per-product counters kept current as records stream in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.counts import pivot_events
from shoptally.operators.records import decode_events
from shoptally.schema import COUNTER_OF_METRIC, METRICS
from shoptally.sources.changelog import changelog_writer, read_batches
from shoptally.streaming.counter import distinct_stream, start

COUNTERS = [COUNTER_OF_METRIC[m] for m in METRICS]

SUMMARY_CHANGELOG_SCHEMA = T.StructType(
    [T.StructField("product", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in COUNTERS]
    + [T.StructField("batch_id", T.LongType(), True)]
)


def start_product_summary(
    records: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Each micro-batch appends the changed products' three counters under its batch id."""
    summary = pivot_events(decode_events(distinct_stream(records, copies)))
    return start(summary, changelog_writer(changelog), checkpoint, trigger, "update")


def current_summary(spark: SparkSession, changelog: str) -> DataFrame:
    """Each product's counters as of the latest batch that changed them."""
    rows = read_batches(spark, changelog, SUMMARY_CHANGELOG_SCHEMA)
    return rows.groupBy("product").agg(*[F.max_by(c, "batch_id").alias(c) for c in COUNTERS])
