"""The changelog in a relational database, over JDBC.

Appends never update or delete a row; the first append creates the table, with
the database's own type for text of any length.
Reads can be split across tasks by ``batch_id`` ranges, and an equality
filter on ``product`` is handed to the database as a WHERE clause.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

def append_counts(
    rows: DataFrame,
    url: str,
    table: str = "event_counts",
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append changelog rows to ``table``, creating it when absent; writes run in parallel."""
    props = {"batchsize": str(batch_size)}
    props.update(properties or {})
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    rows.write.mode("append").jdbc(url, table, properties=props)


def read_counts(
    spark: SparkSession,
    url: str,
    table: str = "event_counts",
    properties: Mapping[str, str] | None = None,
    batch_bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Scan the stored changelog; with ``batch_bounds``, in parallel ranges of ``batch_id``."""
    props = dict(properties or {})
    if batch_bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lower, upper = batch_bounds
    return spark.read.jdbc(
        url,
        table,
        column="batch_id",
        lowerBound=lower,
        upperBound=upper + 1,
        numPartitions=num_partitions,
        properties=props,
    )
