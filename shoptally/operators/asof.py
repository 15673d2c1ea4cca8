"""As-of counting: for each probe, how many points share its key and lie at or before it.

This is the engine behind every cumulative series: a sample at time t of a
product's metric is the number of that product's events of the metric with
timestamp <= t. Spark has no as-of join, and joining points to probes on the
key alone would emit every pair within a key. Instead points and probes are
unioned and ordered, and a running sum is read off at each probe.

The running sum is split in two levels so that no key lands in one task:

1. per (key, time chunk), the number of points, and per key a running total
   over chunks (one row per chunk, so this stays small);
2. per (key, chunk), a running sum over the chunk's own points, started from
   the chunk's carried-in total.

A key's work is therefore spread over its chunks, and the cost grows with
points plus probes, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.operators.records import dealt_out

HOUR_US = 3_600_000_000

_POINT, _CARRY, _PROBE = 1, 0, 2


def count_at(
    points: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time: str = "t_us",
    value: str = "value",
    chunk_us: int = HOUR_US,
    weight: str | None = None,
    agg: str = "sum",
    probe_chunks: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Each probe row with ``value`` = number of points with equal keys and ``time`` <= its own.

    ``points`` and ``probes`` both hold ``keys`` and an integral ``time``
    column (microseconds unless stated otherwise); NULL key values match each
    other. Probe columns other than the keys and time are carried through
    unchanged. With ``weight``, points count that much instead of 1; with
    ``agg="max"``, ``value`` is the largest weight at or before the probe
    (the latest value of a counter that only grows), 0 if there is none. With
    ``agg="last"`` it is the weight of the last point at or before the probe, whatever
    it is, or null; ``time`` must then be unique within a key's points.

    ``probe_chunks`` (keys and ``_chunk``) may list the chunks that hold
    probes, when that is cheaper to derive than from the probes themselves,
    for instance from the start and stop of the ranges the probes sample.

    With ``size``, the number of points and probes at most, they are ordered in tasks
    of a fixed number of rows, however well the rows compress.
    """
    if agg not in ("sum", "max", "last"):
        raise ValueError("agg must be 'sum', 'max' or 'last'")
    last = agg == "last"
    combine = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}[agg]
    nothing = F.lit(None if last else 0).cast("long")
    keys = list(keys)
    payload = [c for c in probes.columns if c not in keys and c != time]
    if not payload:
        probes = probes.withColumn("_none", F.lit(True))

    pts = points.select(
        *keys,
        F.col(time).cast("long").alias("_t"),
        F.lit(_POINT).alias("_ord"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"),
        F.lit(None).alias("_p"),
    )
    prb = probes.select(
        *keys,
        F.col(time).cast("long").alias("_t"),
        F.lit(_PROBE).alias("_ord"),
        nothing.alias("_w"),
        F.struct(*(payload or ["_none"])).alias("_p"),
    )
    pts = pts.withColumn("_p", F.col("_p").cast(prb.schema["_p"].dataType))
    rows = pts.unionByName(prb).withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us)))

    if probe_chunks is None:
        markers = rows
    else:
        markers = pts.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us))).select(*keys, "_chunk", "_t", "_w")
        chunks = probe_chunks.select(*keys, "_chunk", F.lit(None).cast("long").alias("_t"), nothing.alias("_w"))
        markers = markers.unionByName(chunks)
    of_chunk = F.max_by("_w", F.when(F.col("_w").isNotNull(), F.col("_t"))) if last else combine("_w")
    per_chunk = markers.groupBy(*keys, "_chunk").agg(of_chunk.alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *keys,
        F.lit(None).cast("long").alias("_t"),
        F.lit(_CARRY).alias("_ord"),
        F.coalesce(combine("_n").over(earlier), nothing).cast("long").alias("_w"),
        F.lit(None).cast(prb.schema["_p"].dataType).alias("_p"),
        "_chunk",
    )

    within = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_ord_key", "_t", "_ord")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    everything = rows.unionByName(carry)
    if size is not None:
        everything = dealt_out(everything, (*keys, "_chunk"), size)
    running = (
        everything
        .withColumn("_ord_key", (F.col("_ord") != _CARRY).cast("int"))
        .withColumn(value, combine("_w").over(within))
    )
    return running.where(F.col("_ord") == _PROBE).select(
        *keys, F.col("_t").alias(time), *[F.col("_p")[c].alias(c) for c in payload], value
    )
