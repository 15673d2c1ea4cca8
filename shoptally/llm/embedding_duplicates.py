"""Near-duplicate embeddings, found on one flat graph built from overlapping clusters.

Every distinct vector belongs to the shards of its nearest centroids. Each shard
builds a robust-pruned graph; a vector's neighbour lists from all its shards are
united into one. A range-expanding greedy search over the united lists then
finds the vectors within the similarity, and the links it finds are verified in
double precision. Links are counted group by group, in blocks, and a sample
is audited against all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm import graph
from shoptally.llm.components import connected_components
from shoptally.llm.tables import stored
from shoptally.llm.vectors import is_usable, matrix

SIMILARITY = 0.9
#: Vectors that a shard holds on average, times the number of shards each vector is in.
SHARD_ROWS = 8_000
OVERLAP = 2
#: The centroids are fitted on at most this many vectors; every vector is assigned to them.
SAMPLE_ROWS = 20_000
DEGREE = 16
BEAM = 48
#: A sample of this many vectors is compared with every row. If fewer of its links were found than this share,
#: the search is repeated on other shards and its links are added.
AUDIT_ROWS = 500
RECALL = 0.999
ATTEMPTS = 3
#: Rows of a group that are compared with one another at a time.
BLOCK_ROWS = 2_000


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per vec_id: n_links, component_id and kept.

    Two vectors are linked if their cosine is at least ``similarity``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest vec_id reachable over links, the vector's own included; ``kept`` marks
    that one. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Repeated rows count once
    and give one row; an id with several vectors gives a row for each. Rows
    without an id are left out. Other columns are ignored.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    usable = rows.where(is_usable("embedding"))
    points = stored(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")), "vectors"
    )
    links = None
    for attempt in range(ATTEMPTS):
        found = search_links(points, similarity, shard_rows, attempt)
        links = stored(found if links is None else links.unionByName(found), "links")
        counted = count_links(points, connected_components(links), similarity)
        if audit_recall(counted, similarity) >= RECALL:
            break
    alone = rows.where(~is_usable("embedding")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    linked = usable.join(counted, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    return alone.unionByName(linked).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def audit_recall(counted: DataFrame, similarity: float) -> float:
    """The share of a sample's true links that were counted.

    The sample is at most AUDIT_ROWS vectors in order of a hash, each compared
    with every row.
    """
    sample = counted.orderBy(F.xxhash64("point", F.lit(1)), "point").limit(AUDIT_ROWS).toPandas()
    if sample.empty:
        return 1.0
    found = int(sample["n_links"].sum())

    def true_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch["embedding"].str.len()):
                some = sample["embedding"][sample["embedding"].str.len() == dims]
                if len(some):
                    near = _unit(matrix(some)) @ _unit(matrix(rows["embedding"])).T >= similarity
                    yield pd.DataFrame({"links": [int((near @ rows["copies"].to_numpy()).sum())]})

    true = counted.select("embedding", "copies").mapInPandas(true_links, "links long").agg(F.sum("links")).first()[0]
    return min(1.0, (found + len(sample)) / true)


def search_links(points: DataFrame, similarity: float, shard_rows: int, seed: int = 0) -> DataFrame:
    """Verified links (a, b) that join every group the search finds, at most one per vector and shard.

    ``points`` has point (an id) and embedding, each vector once.
    """
    centres = fit_centroids(points, shard_rows, seed)
    members = stored(
        points.select("point", "embedding").mapInPandas(
            _assigner(centres), "dims int, shard int, point long, embedding array<float>"
        ),
        "shards",
    )
    lists = members.groupBy("dims", "shard").applyInPandas(_neighbour_lists(seed), "point long, near array<long>")
    united = lists.groupBy("point").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return (
        members.join(united, "point")
        .groupBy("dims", "shard")
        .applyInPandas(_range_search(similarity), "a long, b long")
    )


def fit_centroids(points: DataFrame, shard_rows: int, seed: int) -> dict[int, np.ndarray]:
    """Unit centroids per vector length, about one for each ``shard_rows`` vectors.

    They start from, and are fitted on, a sample of at most SAMPLE_ROWS vectors
    in order of a hash. A crowded region gets as many centroids as
    its share of the sample, so no shard takes more than its part of one.
    """
    sizes = {r["dims"]: r["count"] for r in points.groupBy(F.size("embedding").alias("dims")).count().collect()}
    sample = points.orderBy(F.xxhash64("point", F.lit(seed)), "point").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    lengths, centres = sample.str.len(), {}
    for dims, count in sizes.items():
        some = sample[lengths == dims]
        if some.empty:
            continue
        unit = _unit(matrix(some)).astype(np.float32)
        own = unit[: min(len(unit), math.ceil(count / shard_rows))]
        for _ in range(5):
            nearest = (unit @ own.T).argmax(axis=1)
            sums = np.zeros_like(own)
            np.add.at(sums, nearest, unit)
            own = _unit(np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, own))
        centres[dims] = own
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def _assigner(centres: dict[int, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch["embedding"].str.len()):
                own = centres.get(dims, np.ones((1, dims), dtype=np.float32))
                near = np.argsort(-(_unit(matrix(rows["embedding"])) @ own.T), axis=1)[:, :OVERLAP]
                for shard in near.T:
                    yield rows.assign(dims=dims, shard=shard)[["dims", "shard", "point", "embedding"]]

    return assign


def _neighbour_lists(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point", ignore_index=True)
        ids = rows["point"].to_numpy()
        order = int(rows["shard"].iloc[0]) + 1000 * seed
        near = graph.build(_unit(matrix(rows["embedding"])).astype(np.float32), DEGREE, BEAM, order)
        return pd.DataFrame({"point": ids, "near": [ids[own[own >= 0]] for own in near]})

    return build


def _range_search(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point", ignore_index=True)
        ids, exact = rows["point"].to_numpy(), _unit(matrix(rows["embedding"]))
        points = exact.astype(np.float32)
        count = rows["near"].str.len().to_numpy()
        source, target = np.repeat(np.arange(len(ids)), count), np.concatenate(rows["near"].to_numpy())
        place = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
        here = ids[place] == target
        source, place = source[here], place[here]
        degree = np.bincount(source, minlength=len(ids))
        near = np.full((len(ids), max(1, degree.max())), -1, dtype=np.int32)
        near[source, np.arange(len(source)) - np.repeat(degree.cumsum() - degree, degree)] = place
        root = np.arange(len(ids))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        def link(a: np.ndarray, b: np.ndarray) -> None:
            good = (exact[a] * exact[b]).sum(axis=1) >= similarity
            for x, y in zip(a[good].tolist(), b[good].tolist(), strict=True):
                x, y = top(x), top(y)
                root[max(x, y)] = min(x, y)

        start = np.array([graph.medoid(points)])
        for at in range(0, len(ids), graph.BATCH):
            own = np.arange(at, min(at + graph.BATCH, len(ids)))
            met, far, _ = graph.beam_search(points, near, points[own], start, BEAM // 2)
            # A search widens from every vector in range, the one it looks for included, to that vector's own list.
            inside = (far <= 2 - 2 * similarity + 1e-4) & (met >= 0)
            a, b = np.repeat(own, inside.sum(axis=1)), met[inside]
            link(a, b)
            a, b = np.concatenate([a, own]), np.concatenate([b, own])
            wider = near[b]
            a, b = np.repeat(a, (wider >= 0).sum(axis=1)), wider[wider >= 0]
            link(a, b)
        tops = np.array([top(x) for x in range(len(ids))], dtype=np.int64)
        joined = tops != np.arange(len(ids))
        return pd.DataFrame({"a": ids[joined], "b": ids[tops[joined]]})

    return search


def count_links(points: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """The points with their component and n_links, the number of other vectors linked directly.

    Small groups share a task; a large one is cut into blocks, and each pair of
    its blocks is a task of its own.
    """
    size = groups.groupBy("component").agg(F.count("*").alias("size"))
    joined = points.join(groups.withColumnRenamed("node", "point"), "point").join(size, "component")
    bins = math.ceil(groups.count() / BLOCK_ROWS) or 1
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    task = F.when(F.col("size") > BLOCK_ROWS, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins)))
    links = (
        joined.withColumn("task", task)
        .withColumn("own", F.pmod(F.xxhash64("point"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .groupBy("task", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInPandas(_counter(similarity), "point long, component long, links long")
        .groupBy("point", "component")
        .agg(F.sum("links").alias("links"))
    )
    return stored(
        points.join(links, "point", "left").select(
            "point",
            "embedding",
            "copies",
            F.coalesce("component", "point").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "groups",
    )


def _counter(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in rows.groupby(rows["embedding"].str.len()):
            block = block.sort_values(["own", "component", "point"], ignore_index=True)
            unit, copies, own = _unit(matrix(block["embedding"])), block["copies"].to_numpy(), block["own"].to_numpy()
            component, across = block["component"].to_numpy(), own[0] != own[-1]
            links = np.zeros(len(block), dtype=np.int64)
            for at in range(0, len(block), 500):
                part = slice(at, at + 500)
                near = (unit[part] @ unit.T >= similarity) & (component[part, None] == component)
                near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
                if across:
                    near &= own[part, None] != own
                links[part] = near @ copies
            out.append(block[["point", "component"]].assign(links=links))
        return pd.concat(out)

    return count
