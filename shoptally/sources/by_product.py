"""A changelog laid out so that looking up a few products reads little of it.

Rows are sorted by product into small row groups, each with a list of its products, or a Bloom filter of
them where they are many. Later micro-batches are added as further layers. Layers overlap, so the least and greatest
product of a row group say little; its list or filter tells that a product is not there, and
Spark then skips the row group without reading it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.schema import CHANGELOG_SCHEMA

#: Most ids that Spark hands to the Parquet reader one by one; above it, only their range would be.
IDS_AT_A_TIME = 10


def add_layer(changelog: DataFrame, path: str, row_group_bytes: int = 8 << 20, products: int = 100_000) -> None:
    """Add changelog rows to the store at ``path``.

    ``products`` is about how many different ones a row group holds; with more of them, lookups skip less but stay right.
    Rows are ranged over product, type and batch, so one product with very many rows is spread over several tasks.
    Rows that are added twice are copies, like those of a repeated micro-batch.
    """
    order = ("product", "eventType", "batch_id")
    (
        changelog.select(*CHANGELOG_SCHEMA.fieldNames())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("append")
        .option("parquet.bloom.filter.enabled#product", "true")
        .option("parquet.bloom.filter.expected.ndv#product", str(products))
        .option("parquet.block.size", str(row_group_bytes))
        .parquet(path)
    )


def rows_of(spark: SparkSession, path: str, products: Sequence[str]) -> DataFrame:
    """The stored rows of these products, compared as exact text. Null finds nothing; repeated ids count once."""
    ids = sorted({p for p in products if p is not None})
    rows = spark.read.schema(CHANGELOG_SCHEMA).parquet(path)
    parts = [rows.where(F.col("product").isin(ids[at : at + IDS_AT_A_TIME])) for at in range(0, len(ids), IDS_AT_A_TIME)]
    found = parts[0] if parts else rows.where(F.lit(False))
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
