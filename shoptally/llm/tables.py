"""Intermediate tables and joins with small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.sources.workspace import new_folder

#: A side of a join is broadcast only when it was counted to hold no more rows than this.
BROADCAST_ROWS = 20_000
#: The same for a side that is one column of ids, some tens of megabytes at most.
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if its row count is within the bound."""
    return F.broadcast(df) if df.count() <= rows else df
