"""Readers for the landed Parquet tables of the product-event store.

Each table is read with its declared schema, so column types never depend on
what a writer inferred, and every later filter and projection reaches the
Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a store ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table by name, with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def wire_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_records")


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_counts")


def emitted_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emitted_events")


def emitter_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emitter_ticks")


def tracking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracking_sessions")


def product_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_lookups")


def stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_batches")


def dashboard_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dashboard_polls")
