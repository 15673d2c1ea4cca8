"""Dropping lines that repeat across documents.

Lines are exploded, normalised and hashed; documents are counted per hash by
their least and greatest id, which combine before the shuffle however common
a line is. Dropped lines travel as positions, so texts are only joined once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoptally.llm.tables import stored

#: Lines shorter than this are kept wherever they are.
LEAST_LENGTH = 10

#: Lines with more than this share of all lines are joined by a broadcast of at most 1 / HOT_SHARE rows.
HOT_SHARE = 0.001

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _keys(least_length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per line that is long enough: its document, its place in it, and its key's 128-bit hash.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """

    def hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, text in enumerate(batch["text"]):
                for at, line in enumerate((text or "").split("\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= least_length:
                        rows.append(row)
                        places.append(at)
                        hashes.append(xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()))
            keys = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            own = batch[["doc_id", "row_text"]].iloc[rows]
            yield own.assign(at=np.array(places, dtype=np.int32), k1=keys[:, 0], k2=keys[:, 1])

    return hash_lines


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The documents with text reduced, and n_lines and n_dropped added.

    ``docs`` has doc_id and text. A line whose key has at least ``least_length`` characters
    and is found in several documents stays only in the one with the smallest doc_id, as often as
    it stands there. The other lines stay in their order, joined by line feeds. A null or
    empty text is one empty line. ``n_lines`` counts the lines before dropping. Rows with the same
    doc_id are one document here. Rows without a doc_id keep all their lines and do not count.
    All other columns are kept, but for old n_lines and n_dropped.
    """
    # Rows are told apart by their id and text, so repeated ids with different texts stay apart. The
    # columns of docs travel in a struct, where no name of theirs can clash.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("row_text"))
    hashed = stored(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("row_text"), "text")
        .mapInPandas(_keys(least_length), "doc_id long, row_text long, at int, k1 long, k2 long"),
        "lines",
    )
    repeated = stored(
        hashed.groupBy("k1", "k2")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
        .where("keeper < last")
        .drop("last"),
        "repeated-lines",
    )
    # Few lines can have more than this share of all rows. They are broadcast, as a task each would be slow.
    frequent = F.col("rows") > HOT_SHARE * hashed.count()
    hot = F.broadcast(repeated.where(frequent).withColumnRenamed("keeper", "hot_keeper").drop("rows"))
    known = hashed.join(hot, ["k1", "k2"], "left")
    rare = known.where("hot_keeper is null").drop("hot_keeper").join(repeated.where(~frequent).drop("rows"), ["k1", "k2"])
    dropped = (
        rare.unionByName(known.where("hot_keeper is not null").withColumnRenamed("hot_keeper", "keeper"))
        .where("doc_id <> keeper")
        .groupBy("doc_id", "row_text")
        .agg(F.collect_set("at").alias("dropped"))
    )
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    joined = keyed.join(dropped, ["doc_id", "row_text"], "left").withColumn("lines", F.split(text, "\n", -1))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n")
    own = {c: F.col("row")[c] for c in docs.columns if c not in ("n_lines", "n_dropped")}
    own["text"] = F.when(F.col("dropped").isNull(), text).otherwise(kept)
    return joined.select(
        *[column.alias(name) for name, column in own.items()],
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
