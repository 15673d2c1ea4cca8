"""Landing every record once, remembering ranges of offsets instead of records.

A record that was delivered before is known by its offset, however long ago that was. What has
landed is kept as ranges: a topic partition without gaps takes one row, whatever its length. Each
micro-batch looks its offsets up in the ranges, writes the records that are new, and
stores the ranges with its own offsets added, all under its batch id. A micro-batch that is
repeated after a failure starts from the ranges of the one before it and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.records import dealt_out
from shoptally.schema import RECORD_ID, WIRE_SCHEMA
from shoptally.sources.changelog import write_batch
from shoptally.streaming.counter import start

PARTITION = ("topic", "partition")
#: Offsets that one task orders at a time.
CHUNK = 65_536

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("first_offset", T.LongType(), True),
        T.StructField("last_offset", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
RANGE_COLUMNS = ("topic", "partition", "first_offset", "last_offset", "rows")


def ranges_of(offsets: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The unbroken runs of offsets within each chunk, with the number of ``rows`` that they had.

    ``offsets`` has topic, partition, offset and rows; an offset may stand there more than once. A task gets
    whole chunks, so it adds up an offset's rows, orders the offsets and finds their runs on its own.
    """
    order = Window.partitionBy(*PARTITION, "_chunk").orderBy("offset")
    chunked = dealt_out(offsets.withColumn("_chunk", F.floor(F.col("offset") / chunk)), (*PARTITION, "_chunk"))
    counted = chunked.groupBy(*PARTITION, "_chunk", "offset").agg(F.sum("rows").alias("rows"))
    # Along a run, offset and row number rise together.
    runs = counted.withColumn("_run", F.col("offset") - F.row_number().over(order))
    return runs.groupBy(*PARTITION, "_chunk", "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("rows").alias("rows")
    ).select(*RANGE_COLUMNS)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges joined wherever they overlap or touch. A task holds one partition's ranges, not its offsets."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_begins", (F.col("first_offset") > before + 1) | before.isNull())
    numbered = marked.withColumn("_number", F.sum(F.col("_begins").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "_number").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("rows").alias("rows")
    ).select(*RANGE_COLUMNS)


def unseen(records: DataFrame, ranges: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The distinct ``records`` whose offset no range holds.

    Ranges lie apart, so only the last one that begins at or before an offset can hold it. They are cut at the ends
    of chunks and meet the records there, so records are dealt out once, both to drop copies and to look them up.
    """
    spans = F.sequence(F.floor(F.col("first_offset") / chunk), F.floor(F.col("last_offset") / chunk))
    cut = ranges.select(*PARTITION, "first_offset", F.col("last_offset").alias("_end"), F.explode(spans).alias("_chunk"))
    begins = cut.withColumn("offset", F.greatest("first_offset", F.col("_chunk") * chunk)).drop("first_offset")
    chunked = records.withColumn("_chunk", F.floor(F.col("offset") / chunk))
    both = dealt_out(chunked.unionByName(begins, allowMissingColumns=True), (*PARTITION, "_chunk")).distinct()
    # A range comes before the record at its first offset.
    order = Window.partitionBy(*PARTITION, "_chunk").orderBy("offset", F.col("_end").isNull())
    last = F.last("_end", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_last", last).where("_end is null and (_last is null or _last < offset)")
    return found.select(*records.columns)


def ranges_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The ranges as of the newest micro-batch, or the newest before ``batch_id``."""
    # An empty append makes sure that there is a folder to read.
    spark.createDataFrame([], RANGE_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(f"{folder}/ranges")
    stored = spark.read.schema(RANGE_SCHEMA).parquet(f"{folder}/ranges")
    earlier = stored if batch_id is None else stored.where(F.col("batch_id") < batch_id)
    newest = earlier.agg(F.max("batch_id")).first()[0]
    return earlier.where(F.col("batch_id") == (-1 if newest is None else newest)).select(*RANGE_COLUMNS)


def new_records(batch: DataFrame, batch_id: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """A micro-batch's records that no earlier one had, each once, and the ranges that hold once it is done."""
    before = ranges_before(batch.sparkSession, folder, batch_id)
    offsets = batch.select(*RECORD_ID, F.lit(1).alias("rows"))
    return unseen(batch, before), merged_ranges(before.unionByName(ranges_of(offsets)))


def land_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write a micro-batch's new records and the ranges that then have landed."""
    new, ranges = new_records(batch, batch_id, folder)
    write_batch(new.select(*WIRE_SCHEMA.fieldNames()), batch_id, f"{folder}/records")
    write_batch(ranges, batch_id, f"{folder}/ranges")


def start_ledger(records: DataFrame, folder: str, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Land streamed records under ``folder``, each once, with the ranges landed so far and the checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            land_batch(batch, batch_id, folder)
        finally:
            batch.unpersist()

    return start(records, write, f"{folder}/_checkpoint", trigger, "append")


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All landed records, each once."""
    return spark.read.schema(T.StructType([*WIRE_SCHEMA, RANGE_SCHEMA["batch_id"]])).parquet(f"{folder}/records").drop("batch_id")


def landed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per unbroken range of landed offsets, its ends and how many deliveries repeated a record of it."""
    repeats = F.col("rows") - (F.col("last_offset") - F.col("first_offset") + 1)
    return ranges_before(spark, folder).select(*RANGE_COLUMNS[:-1], repeats.alias("repeats"))
