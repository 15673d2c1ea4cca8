"""A training corpus from raw documents, stage by stage.

Each stage takes what the one before it kept. Documents that are toxic go, then
lines repeated across documents, then near copies of documents; the rest is mixed
to target weights of its sources and encoded as SentencePiece ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm import mixing, near_duplicates, pieces, repeated_lines, toxicity
from shoptally.llm.jobs import piece_vocabulary, table
from shoptally.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are more likely clean than toxic, by a model fitted on all labels."""
    field = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, field).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document holds too.

    n_chars follows the text. A document of which nothing is left is dropped.
    """
    reduced = repeated_lines.drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    return reduced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles. Documents without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it; the copies are equal rows. Documents without an id take part."""
    taken = mixing.mix(docs, carry=True).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids that a model is trained on, in place of the text."""
    return pieces.encode(docs, piece_vocabulary()).select("doc_id", "lang", "source", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages in order over the folder's documents, each written and read again."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
