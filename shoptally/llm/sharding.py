"""Sharding over fixed virtual slots.

Records are hashed into thousands of slots, and a small versioned map says which
shard owns each slot. Placing data needs the bytes per slot only; rebalancing
edits the map and moves whole slots, not single records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.llm.tables import stored

SLOTS = 4_096
#: A slot with more than this share of all bytes is cut into PARTS parts by more of the text's hash, and stays cut.
HOT_SHARE = 0.0025
PARTS = 256


@dataclass(frozen=True)
class SlotMap:
    """Which shard owns each slot (slot, part), as one version of the map."""

    shards: int
    owner: dict[tuple[int, int], int] = field(default_factory=dict)
    version: int = 0

    def rebalanced(self, slot_bytes: dict[tuple[int, int], int], shards: int | None = None) -> SlotMap:
        """The next version: new slots are placed and as few bytes as needed are moved.

        Slots go, largest first, to the shard with the fewest bytes. A slot stays
        with its owner while that shard is within its fair share.
        """
        count = shards or self.shards
        fair = sum(slot_bytes.values()) / count
        filled, owner, homeless = [0] * count, {}, []
        for slot, size in sorted(slot_bytes.items(), key=lambda s: (-s[1], s[0])):
            home = self.owner.get(slot)
            if home is not None and home < count and filled[home] + size <= fair:
                owner[slot] = home
                filled[home] += size
            else:
                homeless.append((slot, size))
        for slot, size in homeless:
            home = min(range(count), key=lambda s: (filled[s], s))
            owner[slot] = home
            filled[home] += size
        return SlotMap(count, owner, self.version + 1)

    def write(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map's table. Earlier versions stay, so a move can be traced or undone."""
        self.table(spark).withColumn("version", F.lit(self.version)).write.mode("append").partitionBy("version").parquet(path)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(slot, part, shard) for (slot, part), shard in sorted(self.owner.items())]
        return spark.createDataFrame(rows, "virtual_slot int, part int, shard int")

    @staticmethod
    def read(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version, the newest by default."""
        table = spark.read.schema("virtual_slot int, part int, shard int, version int").parquet(path)
        chosen = table.agg(F.max("version")).first()[0] if version is None else version
        rows = table.where(F.col("version") == chosen).collect()
        return SlotMap(1 + max(r["shard"] for r in rows), {(r["virtual_slot"], r["part"]): r["shard"] for r in rows}, chosen)


def text_size(text: str) -> Column:
    """UTF-8 bytes of the text, none for null, plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 8, before: SlotMap | None = None) -> tuple[DataFrame, SlotMap]:
    """Per document: doc_id, size, text_crc32, virtual_slot, part, shard and slot; and the slot map used.

    ``docs`` has doc_id and text. Shards get nearly equal bytes. Equal texts are in the same
    shard, unless a single text's copies have more bytes than a shard: these are dealt over parts of their own by
    doc_id. ``slot`` numbers the documents of a shard from 0 without gaps.
    Null texts have size 1 and no checksum. Repeated rows are placed like any
    others. Given an earlier map, slots stay where they are as far as balance allows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            "doc_id",
            text_size("text").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        ).withColumn("virtual_slot", F.pmod("text_hash", F.lit(SLOTS)).cast("int")),
        "sized",
    )
    # At most SLOTS rows, then at most SLOTS and PARTS for each hot slot, of which there are few by their share.
    slot_bytes = {r["virtual_slot"]: r["bytes"] for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(slot_bytes.values())
    cut = {s for s, part in before.owner if part} if before else set()
    hot = [s for s, size in slot_bytes.items() if s in cut or size > HOT_SHARE * total]
    by_text = 1 + F.pmod(F.floor(F.col("text_hash") / SLOTS), F.lit(PARTS))
    parted = sized.withColumn("part", F.when(F.col("virtual_slot").isin(hot), by_text).otherwise(0).cast("int"))
    part_bytes = parted.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"))
    large = {(r["virtual_slot"], r["part"]): r["bytes"] for r in part_bytes.where(F.col("bytes") > HOT_SHARE * total).collect()}

    # Fewer texts than shards can have more bytes than a shard.
    place_of = F.col("virtual_slot") * (PARTS + 1) + F.col("part")
    over = [slot * (PARTS + 1) + part for (slot, part), size in large.items() if size * shards > total]
    copies = parted.where(place_of.isin(over)).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    dealt = [r["text_hash"] for r in copies.where(F.col("bytes") * shards > total).collect()] if over else []
    by_id = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    placed = parted.withColumn("part", F.when(F.col("text_hash").isin(dealt), 1 + PARTS + by_id).otherwise(F.col("part")))
    # Large parts are numbered in pieces, so that no task orders them whole.
    pieces = [slot * (PARTS + 1) + part for slot, part in large]
    placed = placed.withColumn("piece", F.when((F.col("part") <= PARTS) & place_of.isin(pieces), by_id).otherwise(0))

    counts = placed.groupBy("virtual_slot", "part", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    sizes: dict[tuple[int, int], int] = {}
    for r in counts:
        sizes[r["virtual_slot"], r["part"]] = sizes.get((r["virtual_slot"], r["part"]), 0) + r["bytes"]
    slot_map = (before or SlotMap(shards)).rebalanced(sizes, shards)
    first, filled = [], [0] * shards
    for r in sorted(counts, key=lambda r: (r["virtual_slot"], r["part"], r["piece"])):
        shard = slot_map.owner[r["virtual_slot"], r["part"]]
        first.append((r["virtual_slot"], r["part"], r["piece"], shard, filled[shard]))
        filled[shard] += r["rows"]
    starts = spark.createDataFrame(first, "virtual_slot int, part int, piece int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("virtual_slot", "part", "piece").orderBy("doc_id", "size"))
    numbered = placed.withColumn("place", place).join(F.broadcast(starts), ["virtual_slot", "part", "piece"])
    return (
        numbered.select(
            "doc_id", "size", "text_crc32", "virtual_slot", "part", "shard", (F.col("first") + F.col("place") - 1).alias("slot")
        ),
        slot_map,
    )
