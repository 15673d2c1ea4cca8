"""The operators applied to a folder of tables: (spark, folder) -> DataFrame.

The folder holds documents, labels, pages and embeddings as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm import (
    embedding_duplicates,
    lexical_search,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    page_text,
    pieces,
    repeated_lines,
    resampling,
    sharding,
    token_store,
    toxicity,
)
from shoptally.sources.workspace import new_folder

#: The SentencePiece model's file in the folder of tokenizers.
PIECE_MODEL = "piece_bpe_32k.model"
#: The byte-level tokenizer's file there, and the id that ends each document.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_vocabulary(model: str | None = None) -> pieces.Vocabulary:
    """The vocabulary of a model file; by default PIECE_MODEL in the folder that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    rows = table(spark, folder, "embeddings")
    queries = rows.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return neighbours.search(neighbours.build_index(rows), queries)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources reach their target shares of words."""
    return mixing.mix(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that other documents hold too are dropped, as a digest."""
    reduced = repeated_lines.drop_repeated_lines(table(spark, folder, "documents"))
    return reduced.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text again."""
    vocabulary = piece_vocabulary(model)
    encoded = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    # The text's digest goes along with the ids, not the text itself, which would double the rows' size.
    digest = F.sha2(F.translate("text", pieces.BLANK, " "), 256)
    decoded = pieces.decode(encoded.select("doc_id", "ids", digest.alias("digest")), vocabulary)
    restored = F.sha2("decoded", 256).eqNullSafe(F.col("digest"))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), restored.alias("restored"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence each document is the text of, and those that its lines give notice of."""
    return licences.scan_documents(table(spark, folder, "documents"), licences.known_digests(spark))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    return page_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, fitted without the fifth of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents")
    field = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), field)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, by way of virtual slots."""
    placed, _ = sharding.assign_shards(table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "part",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_duplicates.near_duplicates(table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item's text."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they look like the benchmark's texts."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token ids, and what the written files hold of each."""
    path = new_folder(spark, "tokens")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        token_store.write_tokens(table(spark, folder, "documents"), path, file.read(), end=END_ID)
    read = token_store.read_documents(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
