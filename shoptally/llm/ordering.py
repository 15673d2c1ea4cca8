"""Places in a total order of all rows, without one task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.tables import stored


def with_position(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """The rows with their place in the order, from 0, as a long.

    Rows are dealt into ranges of the order and sorted inside them; a place is one inside a
    range plus the sizes of the ranges before, of which there is one per partition. Rows that the
    order leaves equal get places in any order. ``rows`` is read twice, so it should be a stored table.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    part, inside = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = [(p, start) for (p, _), start in zip(sizes, before, strict=False)]
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    joined = placed.join(F.broadcast(starts), part == F.col("_part"))
    return joined.withColumn(name, F.col("_start") + inside).drop("_place", "_part", "_start")
