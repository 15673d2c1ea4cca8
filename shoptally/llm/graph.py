"""Robust-pruned directed graphs over one block of vectors, held by one task.

Greedy searches propose neighbours for each point, relaxed distance pruning
keeps a diverse few of them, and every kept edge is mirrored. Searches run in
lockstep over many queries, so each step is a few array operations.

A block is a float32 matrix whose rows are points. Graphs are int32 matrices of
neighbour rows, -1 where a point has fewer neighbours than the degree.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 96
RELAXATION = 1.2
BATCH = 512
WAY = 6


def medoid(points: np.ndarray) -> int:
    """The row nearest to the block's mean."""
    return int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())


def squared(points: np.ndarray, norms: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its own list of rows."""
    dots = np.matmul(points[rows], queries[:, :, None])[:, :, 0]
    return norms[rows] - 2 * dots + (queries**2).sum(axis=1)[:, None]


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int = BEAM, width: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``beam`` rows each greedy search met, nearest first, their squared distances, and its way there.

    Searches start from ``starts`` and expand the ``width`` nearest unexpanded
    rows of their beam at a time, until a beam holds expanded rows only. The way
    holds the rows expanded in the first WAY steps. Missing places hold row -1, at infinite distance.
    """
    norms = (points**2).sum(axis=1)
    n, m = len(points), len(queries)
    rows = np.full((m, beam), -1, dtype=np.int64)
    dist = np.full((m, beam), np.inf, dtype=np.float32)
    done = np.ones((m, beam), dtype=bool)
    seen = np.zeros((m, n + 1), dtype=bool)
    seen[:, n] = True  # the place of missing neighbours
    k = min(beam, len(starts))
    rows[:, :k] = starts[:k]
    dist[:, :k] = squared(points, norms, rows[:, :k], queries)
    done[:, :k] = False
    seen[:, starts[:k]] = True
    way, step = np.full((m, WAY, width), -1, dtype=np.int64), 0
    live = np.arange(m)
    while len(live):
        open_dist = np.where(done[live], np.inf, dist[live])
        take = np.argpartition(open_dist, width, axis=1)[:, :width]
        real = np.isfinite(np.take_along_axis(open_dist, take, axis=1))
        chosen = np.where(real, rows[live[:, None], take], -1)
        done[live[:, None], take] = True
        if step < WAY:
            way[live, step] = chosen
            step += 1
        near = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(live), -1).astype(np.int64)
        near[near < 0] = n
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[live[:, None], near]] = n
        seen[live[:, None], near] = True
        fresh = near < n
        far = np.where(fresh, squared(points, norms, np.where(fresh, near, 0), queries[live]), np.inf)
        all_dist = np.concatenate([dist[live], far.astype(np.float32)], axis=1)
        all_rows = np.concatenate([rows[live], np.where(fresh, near, -1)], axis=1)
        all_done = np.concatenate([done[live], ~fresh], axis=1)
        best = np.argpartition(all_dist, beam - 1, axis=1)[:, :beam]
        dist[live] = np.take_along_axis(all_dist, best, axis=1)
        rows[live] = np.take_along_axis(all_rows, best, axis=1)
        done[live] = np.take_along_axis(all_done, best, axis=1)
        live = live[~done[live].all(axis=1)]
    order = np.argsort(dist, axis=1, kind="stable")
    return np.take_along_axis(rows, order, axis=1), np.take_along_axis(dist, order, axis=1), way.reshape(m, -1)


def robust_prune(points: np.ndarray, own: np.ndarray, rows: np.ndarray, dist: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point of ``own``.

    Takes the nearest candidate left, then drops every candidate that is nearer to
    the taken one than to the point. Places left over go to candidates that
    the same rule keeps once it is relaxed by a factor. A crowd of close points
    so leaves room for edges that lead out of it.
    """
    dist = np.where((rows < 0) | (rows == own[:, None]), np.inf, dist)
    order = np.argsort(dist, axis=1, kind="stable")
    rows, dist = np.take_along_axis(rows, order, axis=1), np.take_along_axis(dist, order, axis=1)
    twice = np.zeros_like(rows, dtype=bool)
    by_row = np.argsort(rows, axis=1, kind="stable")
    ordered = np.take_along_axis(rows, by_row, axis=1)
    np.put_along_axis(twice, by_row[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
    dist = np.where(twice, np.inf, dist)
    block = points[np.maximum(rows, 0)]
    norms = (block**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(block, block.transpose(0, 2, 1))
    out = np.full((len(own), degree), -1, dtype=np.int32)
    every, strict, relaxed = np.arange(len(own)), dist.copy(), dist.copy()
    for k in range(degree):
        first = np.where(np.isfinite(strict).any(axis=1), strict.argmin(axis=1), relaxed.argmin(axis=1))
        left = np.isfinite(relaxed[every, first])
        if not left.any():
            break
        out[left, k] = rows[every, first][left]
        apart = between[every, first]
        strict[apart <= dist] = np.inf
        relaxed[RELAXATION**2 * apart <= dist] = np.inf
        strict[every, first] = relaxed[every, first] = np.inf
    return out


def mirror(points: np.ndarray, graph: np.ndarray, own: np.ndarray, degree: int) -> None:
    """Add the reverse of each edge that leaves ``own``, pruning lists that grow past the degree."""
    source = np.repeat(own, graph.shape[1])
    target = graph[own].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    heads, first, count = np.unique(target, return_index=True, return_counts=True)
    norms = (points**2).sum(axis=1)
    for size in np.unique(np.minimum(count, 4 * degree)):
        hit = np.flatnonzero(np.minimum(count, 4 * degree) == size)
        for part in np.array_split(hit, max(1, len(hit) // BATCH)):
            # A point met by very many new edges keeps an evenly spread choice of them to prune from.
            spread = (np.arange(size) * count[part][:, None]) // size
            incoming = source[first[part][:, None] + spread]
            rows = np.concatenate([graph[heads[part]].astype(np.int64), incoming], axis=1)
            dist = squared(points, norms, np.maximum(rows, 0), points[heads[part]])
            graph[heads[part]] = robust_prune(points, heads[part], rows, dist, degree)


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> np.ndarray:
    """The block's graph. Points join in batches that double up to a fixed size, in an order set by the seed."""
    n, norms = len(points), (points**2).sum(axis=1)
    graph = np.full((n, degree), -1, dtype=np.int32)
    order = np.random.default_rng(seed).permutation(n)
    start = medoid(points)
    order = np.concatenate([[start], order[order != start]])
    at, step = 1, 1
    while at < n:
        own = order[at : at + step]
        rows, dist, way = beam_search(points, graph, points[own], np.array([start]), beam)
        rows = np.concatenate([rows, way], axis=1)
        dist = np.concatenate([dist, np.where(way < 0, np.inf, squared(points, norms, way, points[own]))], axis=1)
        graph[own] = robust_prune(points, own, rows, dist, degree)
        mirror(points, graph, own, degree)
        at, step = at + step, min(2 * step, BATCH)
    return graph
