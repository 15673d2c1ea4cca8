"""Importance resampling: draw documents whose word features look like those of target texts.

Features are runs of consecutive words, hashed into buckets by CRC-32. The CRCs of a
portion of texts are computed together: its distinct features are grouped by their length
in bytes into two-dimensional arrays, and every group's CRCs take one column of bytes at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.ordering import with_position
from shoptally.llm.tables import stored
from shoptally.llm.words import portions, words

BUCKETS = 10_000
LONGEST_RUN = 2
#: Features longer than this are rare, and too few to gain from being hashed together.
LONG_BYTES = 512


def crc_table() -> np.ndarray:
    """What each byte does to a CRC-32, by its reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = crc_table()


def crc32_columns(columns: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings of equal length; ``columns[i]`` holds byte i of every string."""
    crc = np.full(columns.shape[1], 0xFFFFFFFF, dtype=np.uint32)
    for column in columns:
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def run_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """CRC-32 of runs of words joined by blanks.

    ``data`` holds the distinct words, each followed by a blank; ``runs`` one row of word
    numbers per run.
    """
    ends = np.cumsum(sizes[runs] + 1, axis=1)
    length = ends[:, -1] - 1
    out = np.empty(len(runs), dtype=np.uint32)
    order = np.argsort(length, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        if not len(group):
            continue
        n = int(length[group[0]])
        if n > LONG_BYTES:
            for g in group:
                out[g] = zlib.crc32(b" ".join(data[starts[w] : starts[w] + sizes[w]].tobytes() for w in runs[g]))
            continue
        place = np.arange(n)[:, None]
        at = starts[runs[group, 0]] + place
        for k in range(1, runs.shape[1]):
            into = place - ends[group, k - 1]
            at = np.where(into < 0, at, starts[runs[group, k]] + into)
        out[group] = crc32_columns(data[at])
    return out


def feature_buckets(texts: list[str | None], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of words; the bucket of every feature, repeats included; and whose feature each is."""
    found = [words(text) for text in texts]
    n_words = np.array([len(f) for f in found], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    if not len(owner):
        return n_words, owner, owner
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(found)), np.int64, len(owner))
    data = np.frombuffer(b" ".join([*numbers, b""]), dtype=np.uint8)
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    starts = np.cumsum(sizes + 1) - sizes - 1
    # run_of holds, for every word that begins a run within its text, the number of that run among the distinct ones.
    runs, begins, run_of = np.arange(len(numbers))[:, None], np.arange(len(flat)), flat
    hashed, owners = [], []
    for size in range(1, longest + 1):
        if size > 1:
            # A run is a shorter one and the word after it, if that is of the same text.
            last = begins + size - 1
            inside = last < len(flat)
            inside[inside] = owner[last[inside]] == owner[begins[inside]]
            begins = begins[inside]
            distinct, run_of = np.unique(run_of[inside] * len(numbers) + flat[begins + size - 1], return_inverse=True)
            runs = np.column_stack([runs[distinct // len(numbers)], distinct % len(numbers)])
        hashed.append((run_crcs(data, starts, sizes, runs) % buckets)[run_of])
        owners.append(owner[begins])
    return n_words, np.concatenate(hashed).astype(np.int64), np.concatenate(owners)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one row per bucket at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in portions(batch["text"]):
                counts += np.bincount(feature_buckets(some, buckets, longest)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    totals = np.zeros(buckets, dtype=np.int64)
    counted = texts.select("text").mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier its features are in the target than in the source."""
    n, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def importance(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document: how much it looks like the target texts.

    Both tables have ``text``. The weight is the mean gain of the document's features, rounded
    down, in thousandths; 0 without features, so for null and empty texts. Texts are read twice, once to count
    features and once to weigh them, rather than stored as features.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for some in portions(texts):
            n_words, hashed, owner = feature_buckets(some, buckets, longest)
            count = np.bincount(owner, minlength=len(some))
            # Sums of whole numbers this small are exact as doubles.
            total = np.bincount(owner, weights=gain[hashed], minlength=len(some)).astype(np.int64)
            parts.append(pd.DataFrame({"n_words": n_words, "n_features": count, "weight": total // np.maximum(count, 1)}))
        return pd.concat(parts, ignore_index=True)

    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement and in proportion to their importance.

    Returns (doc_id, n_words, n_features, weight, score, rank) for every document. The score adds noise that
    follows from seed and doc_id to the weight, and the highest scores are drawn; rank counts from 1 and
    is null for documents that aren't drawn. Documents with fewer than ``least_words`` words
    take no part, nor do those without an id, whose score is null. Rows that share an id
    each count.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = importance(docs, target, buckets, longest).withColumn("score", F.col("weight") + noise)
    scored = stored(scored, "importance")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    placed = with_position(scored.withColumn("_apart", ~eligible), F.asc("_apart"), F.desc("score"), F.asc("doc_id"))
    return placed.select(
        *scored.columns, F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    )


def drawn_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """The documents that :func:`resample` drew, with all their columns. Rows that share an id come together."""
    return docs.join(resampled.where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
