"""The event topic: reading records as a stream and publishing keyed records.

With a Kafka connector on the classpath, ``format="kafka"`` subscribes to the
topic; the default reads a landed folder of Parquet files with the Kafka
source's schema, which is also how tests feed repeatable micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptally.schema import TOPIC, WIRE_SCHEMA


def read_event_stream(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a streaming DataFrame with the Kafka source's columns.

    For Kafka, ``kafka.bootstrap.servers`` is taken from ``options``, or else from the
    environment variable KAFKA_BOOTSTRAP_SERVERS, or else is localhost:9092. The topic
    defaults to ``product-events`` and reading starts at the earliest offset,
    so records sent before the first start are counted. For files, ``glob``
    restricts the folder to matching file names.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("kafka.bootstrap.servers", os.environ.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092"))
        opts.setdefault("subscribe", TOPIC)
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(format).schema(WIRE_SCHEMA).options(**opts)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def publish_events(
    records: DataFrame,
    path: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    identity: tuple[str, ...] = (),
    checkpoint: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery | None:
    """Publish keyed records (``key``, ``value`` and optional columns).

    To a folder, records are added to those already there. With ``identity``, the
    columns that tell records apart, those published before are left out, so publishing the
    same events again does not add copies. To Kafka, records go to the topic
    in ``options`` (default ``product-events``); equal keys land in the same
    topic partition.

    A streaming ``records`` (for instance the event generator's stream,
    encoded) is published continuously with a checkpoint and the handle is
    returned: the file sink writes each micro-batch exactly once, and Kafka
    at least once.
    """
    opts = dict(options or {})
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint folder")
        if format == "kafka":
            opts.setdefault("topic", TOPIC)
            writer = records.select("key", "value").writeStream.format("kafka").options(**opts)
        else:
            writer = records.writeStream.format(format).options(**opts).option("path", path)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
        writer = writer.option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    if format == "kafka":
        opts.setdefault("topic", TOPIC)
        records.select("key", "value").write.format("kafka").options(**opts).save()
        return None
    if identity:
        # An empty append makes sure that there is a folder to read.
        records.limit(0).write.format(format).options(**opts).mode("append").partitionBy(*partition_by).save(path)
        before = records.sparkSession.read.format(format).schema(records.schema).load(path)
        records = records.join(before.select(*identity), list(identity), "left_anti").select(*records.columns)
    writer = records.hint("rebalance", *partition_by).write.format(format).options(**opts).mode("append")
    writer.partitionBy(*partition_by).save(path)
    return None


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records published to a folder, read back in batch; none if nothing was published."""
    return spark.read.schema(schema).parquet(path)
