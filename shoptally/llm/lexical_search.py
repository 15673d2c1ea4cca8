"""Ranked lexical search: the documents that score highest for each of many query texts.

A document is a vector of term impacts, a query one of term weights, and a score their inner
product in whole numbers. Only terms that some query holds can add to a score, so only they are
kept. Documents are dealt into buckets by the length of their vectors, longest first. By
Cauchy-Schwarz no document scores more than the product of both lengths, so a query skips
every bucket whose documents are too short for its best results so far. Inside a bucket its
heaviest terms are added up first; they bound what the others can still add. Documents
that may still get in are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.tables import stored
from shoptally.llm.words import words

#: Documents of a bucket.
BUCKET = 4_096
#: Distinct terms of the queries that are searched for at a time; more queries take further passes.
TERMS_AT_ONCE = 1_000_000
#: Share of a query's squared length that its heaviest terms make up, which are added up for every document of a bucket.
FOCUS = 0.6
#: Bounds are raised by this share, far more than the error of the doubles that they are computed in.
SLACK = 1e-9


@dataclass
class Queries:
    """Queries by number: their terms by number, the heaviest first, and each one's weight times its occurrences."""

    terms: list[np.ndarray]
    values: list[np.ndarray]
    lengths: np.ndarray

    @staticmethod
    def of(block: list[tuple[object, Counter[bytes]]], numbers: dict[bytes, int], weights: np.ndarray) -> Queries:
        terms, values = [], []
        for _, held in block:
            own = np.fromiter((numbers[t] for t in held), np.int64, len(held))
            value = weights[own] * np.fromiter(held.values(), np.int64, len(held))
            heaviest = np.argsort(-value, kind="stable")
            terms.append(own[heaviest])
            values.append(value[heaviest])
        return Queries(terms, values, np.array([np.linalg.norm(v.astype(np.float64)) for v in values]))


def blocks_of(queries: DataFrame, terms_at_once: int) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """The queries' ids and terms, so many at a time that a block's distinct terms stay within the bound."""
    block, held = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        terms = Counter(words(row["text"]))
        if block and held + len(terms) > terms_at_once:
            yield block
            block, held = [], 0
        block.append((row["item_id"], terms))
        held += len(terms)
    if block:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and how often it holds each of the numbered ones."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        number = known.value.get
        rows = []
        for text in texts:
            found = words(text)
            held = np.array([t for t in map(number, found) if t is not None], dtype=np.int32)
            rows.append((len(found), *np.unique(held, return_counts=True)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")


def impacts(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, terms, impacts, length): what each occurrence of a term in a query adds per unit of its weight.

    An impact rises with the term's occurrences and falls with the document's number of terms, relative to the mean.
    """
    size = F.expr(f"75 + (25 * n * {n_docs}L) div {n_terms}L")
    rows = counted.where(F.size("terms") > 0).withColumn("_m", size)
    rows = rows.withColumn("impacts", F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 12 * _m))"))
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return rows.select("doc_id", "terms", "impacts", length.alias("length"))


class Best:
    """The best results of every query so far, and the score that a further one must reach."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.floors, self.k = floors.copy(), k
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if query in self.found:
            scores, ids = (np.concatenate(both) for both in zip(self.found[query], (scores, ids), strict=True))
        keep = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[keep], ids[keep]
        if len(keep) == self.k:
            self.floors[query] = max(self.floors[query], scores[keep[-1]])


def search_bucket(
    ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], values: list[np.ndarray], queries: Queries, best: Best
) -> None:
    """Add a bucket's documents, longest first, to the results of the queries that they may belong to."""
    sizes = np.fromiter(map(len, terms), np.int64, len(terms))
    starts = np.cumsum(sizes) - sizes
    flat_terms, flat_values = np.concatenate(terms), np.concatenate(values).astype(np.int64)
    order = np.argsort(flat_terms, kind="stable")
    held, firsts = np.unique(flat_terms[order], return_index=True)
    ends = np.append(firsts[1:], len(order))
    rows, entries = np.repeat(np.arange(len(ids)), sizes)[order], flat_values[order]
    place = dict(zip(held.tolist(), range(len(held)), strict=True))
    weight_of = np.zeros(int(held[-1]) + 1, dtype=np.int64)
    reached = queries.lengths * lengths[0] * (1 + SLACK) >= best.floors
    for q in np.flatnonzero(reached & (queries.lengths > 0)):
        floor, own, weights = best.floors[q], queries.terms[q], queries.values[q]
        # Lengths fall, so the documents that are long enough come first.
        alive = int(np.searchsorted(-lengths, -floor / (queries.lengths[q] * (1 + SLACK)), side="right"))
        squares = np.cumsum(weights.astype(np.float64) ** 2)
        focus = int(np.searchsorted(squares, FOCUS * squares[-1])) + 1
        partial, met = np.zeros(len(ids)), np.zeros(len(ids))
        for term, weight in zip(own[:focus].tolist(), weights[:focus].tolist(), strict=True):
            if (at := place.get(term)) is not None:
                some, value = rows[firsts[at] : ends[at]], entries[firsts[at] : ends[at]].astype(np.float64)
                partial[some] += weight * value
                met[some] += value * value
        rest = np.sqrt(max(0.0, squares[-1] - squares[focus - 1]) * np.maximum(0.0, lengths**2 * (1 + SLACK) - met))
        close = np.flatnonzero((partial + rest)[:alive] * (1 + SLACK) >= floor)
        if not len(close):
            continue
        here = own < len(weight_of)
        weight_of[own[here]] = weights[here]
        inside = np.repeat(starts[close] - np.cumsum(sizes[close]) + sizes[close], sizes[close]) + np.arange(sizes[close].sum())
        products = weight_of[flat_terms[inside]] * flat_values[inside]
        scores = np.add.reduceat(products, np.cumsum(sizes[close]) - sizes[close])
        weight_of[own[here]] = 0
        good = scores >= max(floor, 1)
        if good.any():
            best.add(int(q), scores[good], ids[close[good]])


def search_vectors(vectors: DataFrame, queries: Queries, floors: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): for each partition and query, the k best documents that reach the query's floor."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, floors))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, start = shared.value
        best = Best(start, k)
        for batch in batches:
            batch = batch.sort_values("length", ascending=False)
            for at in range(0, len(batch), BUCKET):
                part = batch.iloc[at : at + BUCKET]
                search_bucket(
                    part["doc_id"].to_numpy(), part["length"].to_numpy(), list(part["terms"]), list(part["impacts"]), own, best
                )
        for query, (scores, ids) in best.found.items():
            yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores})

    return vectors.mapInPandas(run, "query int, doc_id long, score long")


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, block: list[tuple[object, Counter[bytes]]], k: int, id_type: str) -> DataFrame:
    """(item_id, rank, doc_id, score) for a block of queries."""
    spark = docs.sparkSession
    numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    counted = stored(term_counts(docs, numbers), "term-counts").where("n > 0")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    queries = Queries.of(block, numbers, weights)

    vectors = impacts(counted.where("doc_id is not null"), n_docs, max(1, n_terms))
    by_length = vectors.repartitionByRange(F.desc("length"), F.asc("doc_id"))
    vectors = stored(by_length.sortWithinPartitions(F.desc("length")), "impacts")
    # The longest vectors alone give every query a floor to start from.
    share = max(0.0, 1 - BUCKET / max(1, n_docs))
    longest = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0] or 0.0
    none = np.zeros(len(block), dtype=np.int64)
    first = top(search_vectors(vectors.where(F.col("length") >= longest), queries, none, k), k)
    floors = none.copy()
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    found = top(search_vectors(vectors, queries, floors, k), k)
    items = spark.createDataFrame(
        [(n, item) for n, (item, _) in enumerate(block)], f"query int, item_id {id_type}"
    )
    return found.join(items, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """Each query's k highest-scoring documents: (item_id, rank, doc_id, score), equal scores by ascending doc_id.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Only scores above 0 count, so a query without
    terms, or without a term that a document holds, has no rows. Documents without terms take no part in
    the statistics; those without an id count there but are never returned. Rows that share a
    doc_id are documents of their own, and rows that share an item_id are searched for one by one.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    found = [stored(search_block(docs, block, k, id_type), "found") for block in blocks_of(queries, terms_at_once)]
    if not found:
        empty = f"item_id {id_type}, rank int, doc_id long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
