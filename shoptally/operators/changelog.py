"""Operators over the changelog of running counts.

The streaming count appends, per micro-batch, each touched key's cumulative
count since the stream began, with the micro-batch id. Summing such rows
over-counts (three views in three batches read as 1 + 2 + 3 = 6), so the true
count of a key is its count on the row with the greatest batch id. Every
reduction here is a single partial-then-final hash aggregate per key. Rows one key has in one
batch are copies written by a retried batch; should they ever disagree, the largest count is taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.columns import metric_of, summary_json
from shoptally.operators.keys import full_join_on_keys
from shoptally.operators.ordered import with_previous
from shoptally.schema import COUNT_KEY, METRIC_OF_TYPE, counter_column


def latest_of_key(count: str = "eventCount", batch: str = "batch_id", where: Column | None = None) -> Column:
    """Aggregate giving a key's count at its greatest batch id, the largest one if copies of that batch differ.

    Batch and count are ordered as one number, which a hash aggregate can compare; a struct of both would be
    sorted. With ``where``, only rows that meet it count.
    """
    order = F.col(batch).cast("decimal(19,0)") * F.lit(str(1 << 63)).cast("decimal(19,0)") + F.col(count)
    return F.max_by(count, order if where is None else F.when(where, order))


def filter_product(df: DataFrame, product_id: str, column: str = "product") -> DataFrame:
    """Rows whose product equals ``product_id`` exactly, as text.

    The id is compared as a string literal, so ``"03"`` is not ``"3"``, quotes
    are plain characters and a NULL product never matches. The predicate is
    pushed to the Parquet scan or the database.
    """
    return df.where(F.col(column) == F.lit(str(product_id)))


def latest_counts(changelog: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Each key's current count: its ``eventCount`` at its greatest ``batch_id``."""
    return changelog.groupBy(*keys).agg(latest_of_key().alias("eventCount"))


def latest_rows(changelog: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Each key's current count with the batch it was last written in."""
    return changelog.groupBy(*keys).agg(
        latest_of_key().alias("eventCount"), F.max("batch_id").alias("batch_id")
    )


def snapshot_at(changelog: DataFrame, batch_id: int) -> DataFrame:
    """Counts as they stood after micro-batch ``batch_id``, with the batch each comes from."""
    rows = latest_rows(changelog.where(F.col("batch_id") <= F.lit(batch_id)))
    return rows.withColumnRenamed("batch_id", "as_of_batch")


def compact(changelog: DataFrame) -> DataFrame:
    """One row per (product, eventType, batch_id): rows a retried batch appended twice collapse.

    If copies disagree, the largest count is kept.
    """
    return changelog.groupBy(*COUNT_KEY, "batch_id").agg(F.max("eventCount").alias("eventCount")).select(
        *COUNT_KEY, "eventCount", "batch_id"
    )


def product_summary(
    changelog: DataFrame,
    mode: str = "latest",
    metrics: Mapping[str, str] = METRIC_OF_TYPE,
    dedupe_batches: bool = True,
    products: str | DataFrame | None = None,
) -> DataFrame:
    """Every product's viewed, cart and purchased counters from the changelog.

    ``mode="latest"`` gives true counts: each known type's count at its
    greatest batch id. ``mode="sum"`` gives the numbers the original dashboard
    showed, the sum of the stored running totals; with ``dedupe_batches`` a
    retried batch is summed once. Other types are ignored and a missing type
    is 0. NULL is one product.

    With ``products`` (one id, or a DataFrame whose first column holds ids),
    the result has exactly one row per requested id, zeros for an unknown
    one, and the changelog is first restricted to those ids.

    Latest mode is one hash aggregate keyed by product: each type's latest
    count is a conditional ``max_by``, so there is no second shuffle for the
    pivot.
    """
    if products is not None:
        if isinstance(products, str):
            spark = changelog.sparkSession
            ids = spark.createDataFrame([(products,)], "product string")
            rows = filter_product(changelog, products)
        else:
            ids = products.select(products.columns[0]).withColumnRenamed(products.columns[0], "product")
            rows = changelog.join(ids.where(F.col("product").isNotNull()).distinct(), "product", "left_semi")
        summaries = product_summary(rows, mode, metrics, dedupe_batches)
        return summaries_for(summaries, ids, "product", metrics)
    if mode == "latest":
        aggs = [
            F.coalesce(
                latest_of_key(where=F.col("eventType") == F.lit(t)),
                F.lit(0),
            )
            .cast("long")
            .alias(counter_column(m))
            for t, m in metrics.items()
        ]
        return changelog.groupBy("product").agg(*aggs)
    if mode == "sum":
        rows = compact(changelog) if dedupe_batches else changelog
        aggs = [
            F.coalesce(F.sum(F.when(F.col("eventType") == F.lit(t), F.col("eventCount"))), F.lit(0))
            .cast("long")
            .alias(counter_column(m))
            for t, m in metrics.items()
        ]
        return rows.groupBy("product").agg(*aggs)
    raise ValueError(f"mode must be 'latest' or 'sum', not {mode!r}")


def summaries_for(
    summaries: DataFrame,
    requests: DataFrame,
    id_column: str,
    metrics: Mapping[str, str] = METRIC_OF_TYPE,
) -> DataFrame:
    """Attach to each request the summary of the product it names.

    One output row per request row. An unknown product, or a NULL id, gets
    zeros. The join is left-outer and not null-safe on purpose: a NULL id
    matches nothing. Spark broadcasts the summaries only when its size
    estimate is under the broadcast threshold, and otherwise sort-merge joins
    them, with adaptive execution splitting a skewed id.
    """
    counters = [counter_column(m) for m in metrics.values()]
    s = summaries.select(F.col("product").alias("_product"), *[F.col(c).alias(f"_{c}") for c in counters])
    joined = requests.join(s, requests[id_column] == s["_product"], "left")
    return joined.select(
        *[requests[c] for c in requests.columns],
        *[F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("long").alias(c) for c in counters],
    )


def summaries_to_json(summary: DataFrame, keep: Sequence[str] = ("product",)) -> DataFrame:
    """Each summary as the dashboard's JSON document, next to the ``keep`` columns."""
    return summary.select(
        *keep, summary_json("viewed_count", "cart_count", "purchased_count").alias("json")
    )


def sum_counts_by_type(changelog: DataFrame, product_id: str) -> DataFrame:
    """The stored dashboard query: per event type, the sum of one product's stored counts.

    Every stored row is summed, repeated rows too, so a key seen in n
    batches with one event each reads n(n+1)/2. No rows for an unknown product.
    """
    return (
        filter_product(changelog, product_id)
        .groupBy("eventType")
        .agg(F.sum("eventCount").alias("count"))
        .select(F.col("eventType").alias("event_type"), "count")
    )


def unpivot_metrics(summary: DataFrame, metrics: Mapping[str, str] = METRIC_OF_TYPE) -> DataFrame:
    """Three points per product, one per metric, zeros included."""
    named = summary.select("product", *[F.col(counter_column(m)).alias(m) for m in metrics.values()])
    return named.unpivot(["product"], list(metrics.values()), "metric", "value")


def type_totals(changelog: DataFrame) -> DataFrame:
    """Per event type, the sum of latest counts over all products and the number of products."""
    return latest_counts(changelog).groupBy("eventType").agg(
        F.sum("eventCount").alias("total"), F.count(F.lit(1)).alias("products")
    )


def increments(changelog: DataFrame) -> DataFrame:
    """New events each micro-batch brought per key: the change of the running total.

    Copies of a (key, batch) collapse first. A key's first row keeps its count.
    """
    rows = compact(changelog)
    prev = with_previous(rows, COUNT_KEY, "batch_id", "eventCount", "_prev")
    return prev.select(
        *COUNT_KEY,
        "batch_id",
        "eventCount",
        (F.col("eventCount") - F.coalesce(F.col("_prev"), F.lit(0))).alias("increment"),
    )


def batch_stats(changelog: DataFrame) -> DataFrame:
    """Per micro-batch: stored rows, distinct keys touched, and rows stored more than once."""
    per_row = changelog.groupBy(*COUNT_KEY, "eventCount", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*COUNT_KEY, "batch_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per_key.groupBy("batch_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("repeated_rows"),
    )


def overcount(changelog: DataFrame, metrics: Mapping[str, str] = METRIC_OF_TYPE) -> DataFrame:
    """Per product and metric: true count, the original dashboard's sum, and their gap."""
    rows = compact(changelog).where(F.col("eventType").isin(*metrics))
    per_key = rows.groupBy("product", "eventType").agg(
        latest_of_key().alias("latest"), F.sum("eventCount").alias("summed")
    )
    return per_key.select(
        "product",
        metric_of("eventType", metrics).alias("metric"),
        "latest",
        F.col("summed").cast("long").alias("summed"),
        (F.col("summed") - F.col("latest")).cast("long").alias("overcount"),
    )


def consistency_violations(changelog: DataFrame) -> DataFrame:
    """Keys whose running totals fall between batches or whose copies disagree.

    ``conflicting_batches`` counts a key's batches holding two or more
    different counts; ``drops`` counts consecutive batches where the largest
    count at the later batch is below the largest at the earlier. Both are
    symptoms of a stream restarted without its checkpoint.
    """
    per_batch = changelog.groupBy(*COUNT_KEY, "batch_id").agg(
        F.max("eventCount").alias("eventCount"),
        F.min("eventCount").alias("_least"),
    )
    prev = with_previous(per_batch, COUNT_KEY, "batch_id", "eventCount", "_prev")
    per_key = prev.groupBy(*COUNT_KEY).agg(
        F.count_if(F.col("_least") != F.col("eventCount")).cast("long").alias("conflicting_batches"),
        F.count_if(F.col("eventCount") < F.col("_prev")).cast("long").alias("drops"),
    )
    return per_key.where((F.col("conflicting_batches") > 0) | (F.col("drops") > 0))


def merge_current(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changelog rows into a current-counts table keyed by (product, eventType).

    New keys are inserted; a present key takes the count of the change with
    the greatest batch id, unless the table already holds a later batch.
    Merging the same rows again, or merging batches out of order, changes
    nothing. Columns: product, eventType, eventCount, last_batch_id.
    """
    incoming = changes.select(*COUNT_KEY, "eventCount", F.col("batch_id").alias("last_batch_id"))
    both = current.select(*COUNT_KEY, "eventCount", "last_batch_id").unionByName(incoming)
    return both.groupBy(*COUNT_KEY).agg(
        latest_of_key(batch="last_batch_id").alias("eventCount"), F.max("last_batch_id").alias("last_batch_id")
    )


def reconcile(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Keys whose stored latest count differs from the count recomputed from the topic.

    ``stored`` and ``received`` are ``(product, eventType, eventCount)`` rows.
    A key present on one side only has NULL on the other and NULL difference.
    """
    s = stored.withColumnRenamed("eventCount", "stored")
    r = received.withColumnRenamed("eventCount", "received")
    both = full_join_on_keys(s, r, COUNT_KEY)
    return both.where(
        F.col("stored").isNull() | F.col("received").isNull() | (F.col("stored") != F.col("received"))
    ).select(*COUNT_KEY, "stored", "received", (F.col("stored") - F.col("received")).alias("difference"))

