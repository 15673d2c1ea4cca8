"""Near-duplicate documents by MinHash bands, odd sketches and exact verification.

Documents with equal shingle sets are taken together first. Of the others, those
that share a band of MinHash samples meet in a bucket. Each set's samples are
folded into a small bitmap of parities, an odd sketch: the number of bits in
which two of them differ tells how many samples differ, most precisely for very similar sets. A bucket
first proposes a spanning tree of its closest sketches rather than all pairs, and
every proposed link is verified on the full sets. This joins most of each group. Where
close members of a bucket are still in different groups, every such pair is then
tested on the full sets, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.components import connected_components
from shoptally.llm.tables import BROADCAST_IDS, small, stored

#: Five words and 80 percent unless a caller asks for something else.
WORDS = 5
PERCENT = 80
#: Samples of a set; bands of ROWS samples each.
BANDS = 21
ROWS = 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: Sketches are compared down to this much less similarity than is asked for, which covers their error.
SLACK = 0.2
#: Members of a bucket that are compared at a time, and those that carry a group over to the next such part.
CHUNK = 4_096
CARRIED = 16
#: Besides the tree, each member of a bucket is linked with so many of its closest.
CLOSEST = 2
#: A bucket that still holds several groups is compared in blocks of at most about so many shingles. Each
#: member counts as MEMBER_WEIGHT shingles more, which bounds a block's members too.
BLOCK_SHINGLES = 500_000
MEMBER_WEIGHT = 500

_rng = np.random.default_rng(7)
FACTORS = _rng.integers(1, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)
MIXERS = _rng.integers(1, 2**63, max(SAMPLES, 16), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES[IS_SPACE] = 0
BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(BASE, 2**17), _powers(pow(BASE, -1, 2**64), 2**17)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word. Words are split at ASCII white space; A-Z count as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = POWERS, INVERSES
    if len(data) > len(powers):
        powers, inverses = _powers(BASE, len(data)), _powers(pow(BASE, -1, 2**64), len(data))
    # Bytes weigh a power for their place in the text; dividing a word's sum by that of its start leaves the word's own hash.
    values = BYTE_VALUES[data]
    values *= powers[: len(data)]
    return np.add.reduceat(values, starts) * inverses[starts]


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles.

    A text with fewer words than a shingle has is one shingle; one without words
    has none.
    """
    each = word_hashes(text)
    if not len(each):
        return np.empty(0, dtype=np.int64)
    width = min(words, len(each))
    mixed = np.full(len(each) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ each[k : len(each) - width + 1 + k]) * MIXERS[k % len(MIXERS)]
        mixed ^= mixed >> np.uint64(32)
    mixed = np.sort(mixed.view(np.int64))
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def min_hashes(shingle_set: np.ndarray) -> np.ndarray:
    """The set's least value under each of SAMPLES hash functions."""
    low = (shingle_set.view(np.uint64) >> np.uint64(16)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 512):
        values = low[at : at + 512] * FACTORS[:, None]
        values += OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap that holds, per bit, the parity of the samples hashed to it."""
    mixed = (samples.astype(np.uint64) + MIXERS[:SAMPLES]) * MIXERS[0]
    bits = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def differing_bits(similarity: float) -> float:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per doc_id: n_shingles, component_id and kept.

    ``docs`` has doc_id (long) and text. Two documents are linked if 100 times the size of
    their sets' intersection is at least ``percent`` times that of the union.
    ``component_id`` is the smallest doc_id reachable over links, the document's own included;
    ``kept`` marks that one. Null, empty and blank texts have no shingles and
    link with nothing. Rows without a doc_id are left out. Repeated rows give
    one row. Other columns are ignored.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sets = stored(texts.mapInPandas(_signatures(words), "doc_id long, n_shingles long, digest string, sketch binary, bands array<long>"), "signatures")
    first = F.min_by(F.struct("n_shingles", "sketch", "bands"), "doc_id")
    leaders = stored(
        sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), first.alias("s")).select("digest", "id", "s.*"),
        "leaders",
    )
    proposed = stored(propose_links(leaders.select("id", "sketch", F.explode("bands").alias("band")), percent / 100), "proposed")
    groups = connected_components(verify_links(texts, proposed, leaders, words, percent))
    more = missed_links(texts, leaders, groups, words, percent)
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = leaders.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .distinct()
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _signatures(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.arange(BANDS, dtype=np.int64)[:, None]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = shingles(text, words)
                if not len(own):
                    out.append((doc_id, 0, None, None, []))
                    continue
                samples = min_hashes(own)
                keyed = np.concatenate([places, samples.reshape(BANDS, ROWS).astype(np.int64)], axis=1)
                bands = [xxhash.xxh64_intdigest(k.tobytes()) - 2**63 for k in keyed]
                out.append((doc_id, len(own), xxhash.xxh128_hexdigest(own.tobytes()), odd_sketch(samples), bands))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "sketch", "bands"])

    return sign


def propose_links(members: DataFrame, similarity: float) -> DataFrame:
    """Distinct likely links (a, b) among the members (id, sketch, band) of each band's bucket.

    Buckets are cut where partitions and chunks end, so a very large one is
    spread over tasks. Each part hands on a few members of each group it
    found, which meet in a second, much smaller pass.
    """
    most = float(differing_bits(max(0.0, similarity - SLACK)))
    shape = "band long, a long, b long, sketch binary"
    spread = members.repartitionByRange("band", F.xxhash64("id", "band")).sortWithinPartitions("band")
    first = stored(spread.mapInPandas(_bucket_trees(most), shape), "trees")
    carried = first.where("b is null").select(F.col("a").alias("id"), "sketch", "band")
    second = carried.repartition("band").sortWithinPartitions("band").mapInPandas(_bucket_trees(most), shape)
    return first.where("b is not null").unionByName(second.where("b is not null")).select("a", "b").distinct()


def _bucket_trees(most: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, at_start = None, True
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = rows["band"].searchsorted(rows["band"].iloc[-1])
            if cut == 0 and len(rows) < CHUNK:
                rest = rows
                continue
            if cut == 0:
                found = _trees(rows, most, carry=[rows["band"].iloc[0]])
                kept = rows["id"].isin(found["a"][found["b"].isna()])
                rest = rows[kept] if kept.sum() < CHUNK // 2 else rows[:0]
            else:
                found = _trees(rows[:cut], most, carry=[rows["band"].iloc[0]] if at_start else [])
                rest, at_start = rows[cut:], False
            yield found
        if rest is not None and len(rest):
            yield _trees(rest, most, carry=[rest["band"].iloc[0], rest["band"].iloc[-1]])

    return links


def _trees(rows: pd.DataFrame, most: float, carry: list[int]) -> pd.DataFrame:
    """Links within the buckets of sorted rows; for buckets to carry on, also members with b null."""
    band, ids = rows["band"].to_numpy(), rows["id"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint64).reshape(len(rows), SKETCH_BITS // 64)
    starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    sizes = np.diff(np.append(starts, len(rows)))
    two = starts[sizes == 2]
    near = np.bitwise_count(sketches[two] ^ sketches[two + 1]).sum(axis=1) <= most
    a, b = [ids[two[near]]], [ids[two[near] + 1]]
    carried = [np.flatnonzero(band == key) for key in dict.fromkeys(carry)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        own = np.arange(start, start + size)
        x, y = _closest(sketches[own], most)
        a.append(ids[own[x]])
        b.append(ids[own[y]])
    pairs = np.unique(np.sort(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=1), axis=0)
    out = pd.DataFrame({"band": 0, "a": pairs[:, 0], "b": pairs[:, 1], "sketch": None}).astype({"b": "Int64"})
    for own in carried:
        some = own[_spread(sketches[own], most)]
        on = pd.DataFrame({"band": band[some], "a": ids[some], "b": pd.NA, "sketch": rows["sketch"].to_numpy()[some]})
        out = pd.concat([out, on.astype({"b": "Int64"})]) if len(out) else on.astype({"b": "Int64"})
    return out


def _closest(sketches: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the closest sketches, and each one's closest few."""
    m = len(sketches)
    left, far, nearest = np.ones(m, dtype=bool), np.full(m, 10**6), np.zeros(m, dtype=np.int64)
    a, b, at = [], [], 0
    for _ in range(m):
        left[at] = False
        apart = np.bitwise_count(sketches ^ sketches[at]).sum(axis=1).astype(np.int64)
        apart[at] = 10**6
        few = np.argpartition(apart, min(CLOSEST, m - 1))[:CLOSEST]
        few = few[apart[few] <= most]
        a.append(np.full(len(few), at))
        b.append(few)
        closer = left & (apart < far)
        far[closer], nearest[closer] = apart[closer], at
        if not left.any():
            break
        at = int(np.where(left, far, 10**7).argmin())
        if far[at] <= most:
            a.append(np.array([at]))
            b.append(nearest[[at]])
    return np.concatenate(a), np.concatenate(b)


def _spread(sketches: np.ndarray, most: float) -> np.ndarray:
    """A few members of each group of close sketches."""
    group, count = np.full(len(sketches), -1), 0
    out = []
    while (group < 0).any():
        first = int(np.flatnonzero(group < 0)[0])
        own = (group < 0) & (np.bitwise_count(sketches ^ sketches[first]).sum(axis=1) <= most)
        own[first] = True
        group[own] = count
        count += 1
        out.append(np.flatnonzero(own)[:: max(1, own.sum() // CARRIED)][:CARRIED])
    return np.concatenate(out)


def verify_links(texts: DataFrame, links: DataFrame, leaders: DataFrame, words: int, percent: int) -> DataFrame:
    """The links (a, b) whose full shingle sets are similar enough.

    Links that share a neighbour are tested in the same task, so that most sets are sent once. The links around
    a document with very many are cut into several tasks. ``leaders`` has the id and n_shingles of each document.
    """
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    hubs = ends.groupBy("id").agg(F.least("id", F.min("other")).alias("hub")).join(leaders.select("id", "n_shingles"), "id")
    named = stored(
        links.join(hubs.select(F.col("id").alias("a"), F.col("hub").alias("x"), F.col("n_shingles").alias("m")), "a")
        .join(hubs.select(F.col("id").alias("b"), F.col("hub").alias("y"), F.col("n_shingles").alias("n")), "b")
        .select("a", "b", F.least("x", "y").alias("hub"), (F.col("m") + F.col("n")).alias("weight")),
        "hubs",
    )
    bins = int((named.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    large = named.groupBy("hub").agg(blocks).where("blocks > 1")
    block = F.xxhash64("hub", F.pmod(F.xxhash64("b"), "blocks"))
    task = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("hub"), F.lit(bins))).otherwise(block)
    dealt = stored(named.join(large, "hub", "left").select("a", "b", task.alias("task")), "dealt")

    wanted = stored(
        dealt.select(F.explode(F.array("a", "b")).alias("doc_id"), "task").groupBy("doc_id").agg(F.collect_set("task").alias("tasks")), "ends"
    )
    own = texts.join(small(wanted, BROADCAST_IDS), "doc_id")
    sets = own.mapInPandas(_sets(words, "tasks"), "id long, s array<long>, tasks array<long>")
    sent = sets.select("id", "s", F.explode("tasks").alias("task"))
    return dealt.groupBy("task").cogroup(sent.groupBy("task")).applyInPandas(_similar(percent), "a long, b long")


def _similar(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def test(links: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        own = dict(zip(sets["id"], sets["s"], strict=True))
        found = []
        for a, b in zip(links["a"], links["b"], strict=True):
            shared = len(np.intersect1d(own[a], own[b], assume_unique=True))
            if shared * 100 >= percent * (len(own[a]) + len(own[b]) - shared):
                found.append((a, b))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return test


def shingle_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, s), the shingle sets of the documents whose doc_id is among ``ids``."""
    wanted = stored(ids.distinct(), "ends")
    # Few documents are in a proposed link. While their ids fit a broadcast, the texts of all others need no shuffle.
    own = texts.join(small(wanted, BROADCAST_IDS), "doc_id").dropDuplicates(["doc_id"])
    return stored(own.mapInPandas(_sets(words), "id long, s array<long>"), "sets")


def _sets(words: int, *keep: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", *keep]].rename(columns={"doc_id": "id"}).assign(s=[shingles(text, words) for text in batch["text"]])

    return build


def missed_links(texts: DataFrame, leaders: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join what ``groups`` (node, component) still keeps apart.

    ``leaders`` has id, n_shingles, sketch and bands. Within each bucket, every pair of close sketches from
    different components is tested on the full sets, unless links found before it in the same task join
    the two. A large bucket is cut into blocks, and each pair of its blocks is a task of its own; the
    largest component of a bucket is not compared with itself.
    """
    named = leaders.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = stored(named.withColumn("weight", F.col("n_shingles") + MEMBER_WEIGHT), "named")
    parts = named.select("component", "weight", F.explode("bands").alias("band")).groupBy("band", "component").agg(F.sum("weight").alias("weight"))
    buckets = parts.groupBy("band").agg(
        F.max_by("component", "weight").alias("main"), F.max("weight").alias("main_weight"), F.sum("weight").alias("weight")
    )
    mixed = stored(buckets.where("weight > main_weight"), "buckets")
    large = F.col("weight") > BLOCK_SHINGLES
    bins = int((mixed.agg(F.sum(F.when(~large, F.col("weight")))).first()[0] or 0) // BLOCK_SHINGLES) + 1
    cut = mixed.select(
        "band",
        "main",
        F.when(large, F.col("band")).otherwise(F.pmod("band", F.lit(bins))).alias("task"),
        F.when(large, F.ceil(F.col("main_weight") / BLOCK_SHINGLES)).otherwise(0).alias("main_blocks"),
        F.when(large, F.ceil((F.col("weight") - F.col("main_weight")) / BLOCK_SHINGLES)).otherwise(1).alias("blocks"),
    )
    in_main = (F.col("component") == F.col("main")) & (F.col("main_blocks") > 0)
    place = F.xxhash64("id", "band")
    own = F.when(in_main, F.pmod(place, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(place, "blocks"))
    others = F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0), F.col("main_blocks") + F.col("blocks") - 1)
    # Only ids go to the buckets. Sketches and bands follow for members of mixed buckets, which are few.
    named = named.withColumn("text", F.xxhash64("digest"))
    members = (
        named.select("id", "text", "component", F.explode("bands").alias("band"))
        .join(small(cut), "band")
        .withColumn("own", own)
        .join(named.select("id", "text", "sketch", "bands"), ["id", "text"])
        .withColumn("other", F.explode(others))
        .select("task", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "band", "own", "id", "component", "sketch", "bands")
    )
    tasks, shape = ["task", "low", "high"], "task long, low long, high long, band long, own long, id long, component long"
    most = float(differing_bits(max(0.0, percent / 100 - SLACK)))
    apart = stored(members.groupBy(*tasks).applyInPandas(_still_apart(most), shape), "apart")
    sets = shingle_sets(texts, apart.select(F.col("id").alias("doc_id")), words)
    return stored(apart.join(sets, "id").groupBy(*tasks).applyInPandas(_joining_links(percent), "a long, b long"), "missed")


def _still_apart(most: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The members of a task that are close to one of another component. A pair counts in the first band it shares."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("band", ignore_index=True)
        band, own, component = (rows[c].to_numpy() for c in ("band", "own", "component"))
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint64).reshape(len(rows), SKETCH_BITS // 64)
        bands, across = np.stack(rows["bands"].to_list()), rows["low"].iloc[0] != rows["high"].iloc[0]
        starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        found = np.zeros(len(rows), dtype=bool)
        for start, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
            for at in range(start, end, 64):
                some, rest = slice(at, min(at + 64, end)), slice(at, end)
                open_pairs = component[some, None] != component[rest]
                if across:
                    open_pairs &= own[some, None] != own[rest]
                x, y = np.nonzero(open_pairs)
                x, y = x + at, y + at
                near = np.bitwise_count(sketches[x] ^ sketches[y]).sum(axis=1) <= most
                x, y = x[near], y[near]
                shared = (bands[x] == bands[y]).argmax(axis=1)
                first = bands[x, shared] == band[start]
                found[x[first]] = found[y[first]] = True
        return rows.loc[found, ["task", "low", "high", "band", "own", "id", "component"]]

    return find


def _joining_links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Verified links that join all components of a task's buckets that any of its pairs links."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        links, across = [], rows["low"].iloc[0] != rows["high"].iloc[0]
        for _, bucket in rows.sort_values(["band", "own"], ascending=False).groupby("band", sort=False):
            ids, own, group = bucket["id"].to_numpy(), bucket["own"].to_numpy(), bucket["component"].to_numpy().copy()
            sizes = bucket["s"].str.len().to_numpy()
            ends = sizes.cumsum()
            values, codes = np.unique(np.concatenate(bucket["s"].to_list()), return_inverse=True)
            for x in range(len(ids) - 1):
                apart = group[x + 1 :] != group[x]
                if across:
                    apart &= own[x + 1 :] != own[x]
                if not apart.any():
                    continue
                held = np.zeros(len(values), dtype=bool)
                held[codes[ends[x] - sizes[x] : ends[x]]] = True
                shared = np.add.reduceat(held[codes[ends[x] :]], ends[x:-1] - ends[x], dtype=np.int64)
                linked = apart & (shared * 100 >= percent * (sizes[x] + sizes[x + 1 :] - shared))
                for y in np.flatnonzero(linked) + x + 1:
                    if group[y] != group[x]:
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return join
