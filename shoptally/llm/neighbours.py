"""Approximate nearest neighbours from sharded, robust-pruned graphs.

Vectors are dealt into shards by hash. Each shard gets its own graph, each
query searches every shard, and the shards' nearest are merged. Equal vectors
are indexed once, with as many of their ids as an answer can hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm import graph
from shoptally.llm.tables import stored
from shoptally.llm.vectors import is_usable, matrix

#: Vectors in a shard, and queries that one task takes to a shard: both bound a task's memory.
SHARD_ROWS = 8_000
QUERY_BLOCK = 20_000
SEARCH_BEAM = 128

INDEX = "dims int, shard int, shards int, place int, ids array<long>, embedding array<float>, near array<int>"
FOUND = "query_id long, ids array<long>, score double"


def build_index(embeddings: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index rows (dims, shard, shards, place, ids, embedding, near) for every usable vector.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Vectors
    that are null, empty, zero or hold null or non-finite components are left
    out. ``ids`` holds the k + 1 smallest ids of equal vectors, ``near`` the places of
    the vector's graph neighbours within its shard. Vectors of different lengths
    are in different shards. An empty table gives an empty index.
    """
    rows = embeddings.where(is_usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = stored(
        rows.withColumn("place", place)
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("dims", F.size("embedding")),
        "vectors",
    )
    shards = math.ceil(points.count() / shard_rows) or 1
    dealt = points.withColumn("shards", F.lit(shards)).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("dims", "shard").applyInPandas(_with_graph, INDEX), "index")


def _with_graph(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ids", key=lambda ids: ids.str[0], ignore_index=True)
    near = graph.build(matrix(rows["embedding"]).astype(np.float32))
    return rows.assign(near=list(near), place=range(len(rows)))[["dims", "shard", "shards", "place", "ids", "embedding", "near"]]


def search(index: DataFrame, queries: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
    """Each query's k nearest others: query_id, rank (from 1), vec_id, score (Euclidean distance).

    ``queries`` has query_id and embedding. Unusable queries find nothing. A vector with the
    query's own id is never an answer. Ties go to the smaller vec_id; an id with
    several vectors counts by its nearest. With fewer than k candidates, all are
    returned. ``exact`` compares each query with every row instead, in blocks, to
    audit the recall of the graph search.
    """
    asked = queries.where(is_usable("embedding") & F.col("query_id").isNotNull()).select("query_id", "embedding").distinct()
    shards = index.agg(F.max("shards")).first()[0] or 1
    blocks = math.ceil(asked.count() / QUERY_BLOCK) or 1
    spread = asked.select(
        "query_id",
        "embedding",
        F.size("embedding").alias("dims"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (
        copies.groupBy("dims", "shard", "block")
        .cogroup(spread.groupBy("dims", "shard", "block"))
        .applyInPandas(_searcher(k, exact), FOUND)
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id <> query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(k: int, exact: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def nearest(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object)
        block = block.sort_values("place")
        points, wanted = matrix(block["embedding"]), matrix(queries["embedding"])
        rough = points.astype(np.float32)
        near, start = np.stack(block["near"].to_numpy()), np.array([graph.medoid(rough)])
        out = []
        for at in range(0, len(wanted), graph.BATCH):
            part = wanted[at : at + graph.BATCH]
            if exact:
                far = (points**2).sum(axis=1) - 2 * part @ points.T
                rows = np.argsort(far, axis=1)[:, : 2 * k + 2]
            else:
                rows = graph.beam_search(rough, near, part.astype(np.float32), start, SEARCH_BEAM)[0][:, : 2 * k + 2]
            score = np.sqrt(((points[rows] - part[:, None, :]) ** 2).sum(axis=2))
            score[rows < 0] = np.inf
            # Places follow the smallest ids, so equal distances go to smaller ids.
            order = np.lexsort((rows, score))[:, : k + 1]
            last = np.take_along_axis(score, order, axis=1)[:, -1]
            tied = np.isfinite(last) & (np.where(np.isfinite(score), score, -1).max(axis=1) <= last * (1 + 1e-6)) & (len(points) > rows.shape[1])
            rows, score = np.take_along_axis(rows, order, axis=1), np.take_along_axis(score, order, axis=1)
            # More rows at the last distance than were looked at: all rows of the shard are measured.
            for query in np.flatnonzero(tied):
                every = np.sqrt(((points - part[query]) ** 2).sum(axis=1))
                rows[query] = np.argsort(every, kind="stable")[: rows.shape[1]]
                score[query] = every[rows[query]]
            real = np.isfinite(score)
            ids = np.repeat(queries["query_id"].to_numpy()[at : at + graph.BATCH], real.sum(axis=1))
            out.append(pd.DataFrame({"query_id": ids, "ids": block["ids"].to_numpy()[rows[real]], "score": score[real]}))
        return pd.concat(out)

    return nearest
