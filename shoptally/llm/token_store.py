"""Token ids of whole texts as binary blocks on disk, compressed by grammars and read back at any place.

Documents are encoded in the order of their ids. A block holds whole documents, up to a number of token
ids or one document that has more, as one row: the documents' ids and numbers of tokens, and the grammar of
all their token ids. Blocks are written by Spark's own writer, so a lost task leaves no half block.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptally.llm.grammar import Grammar, compress

#: Token ids of a block, after which the next document begins another.
BLOCK = 250_000
#: Distinct words after which a task forgets those that it hasn't met since it last held so many.
WORDS_KEPT = 600_000
#: Distinct words that the tokenizer gets as one text.
WORDS_AT_ONCE = 20_000
#: Characters of texts that are encoded at a time, which bounds the memory for their words.
SIZE_AT_ONCE = 6_000_000
LETTERS = frozenset(string.ascii_letters)

SCHEMA = (
    "doc_ids array<long>, sizes array<int>, before long, n_tokens long, first int, "
    "rules binary, lengths binary, symbols binary"
)


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer, and remembers the words.

    No token reaches across a blank that follows a character other than white space, so a text's
    ids are those of its first word and of every later word with the blank before it. None joins a letter with
    a punctuation mark after it either, so a word that ends a clause takes the ids of the plain word and the mark.
    """

    def __init__(self, model: str) -> None:
        self.model = model
        self.tokenizer = Tokenizer.from_str(model)
        size = self.tokenizer.get_vocab_size()
        #: Tokens that begin with a blank. The tokenizer shows a blank as U+0120.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        # Added tokens are found before words are, whatever characters they hold.
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = [mark for mark in ".,;:!?)" if mark not in added]
        self.marks = dict(zip(marks, self.whole(marks), strict=True))
        #: The ids of words after a blank; no ids for words next to further white space, which only the whole text settles.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.model,)

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def learn(self, fresh: Iterable[str]) -> None:
        """Have the tokenizer encode words, and remember them."""
        plain = []
        for word in fresh:
            if word and not word[-1].isspace():
                plain.append(word)
            else:
                self.words[word] = b""
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at : at + WORDS_AT_ONCE]
            ids = np.frombuffer(self.whole([" " + " ".join(some)])[0], dtype="<u4")
            starts = np.flatnonzero(self.begins[ids])
            if len(starts) == len(some):
                packed, ends = ids.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(ids)]
                found = [packed[a:b] for a, b in zip((4 * starts).tolist(), ends, strict=True)]
            else:
                found = self.whole([" " + w for w in some])
            self.words.update(zip(some, found, strict=True))

    def recall(self, words: Iterable[str]) -> None:
        """See to it that all of these words are remembered."""
        # Subtracting the dictionary's keys instead would go through all of them.
        fresh = set(words).difference(self.words)
        met = {word: self.older[word] for word in fresh if word in self.older}
        self.words.update(met)
        fresh.difference_update(met)
        marked = [word for word in fresh if word[-1:] in self.marks and word[-2:-1] in LETTERS]
        if marked:
            self.recall([word[:-1] for word in marked])
            self.words.update({word: self.words[word[:-1]] + self.marks[word[-1]] for word in marked})
            fresh.difference_update(marked)
        self.learn(fresh)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit numbers."""
        if not len(texts):
            return []
        if len(self.words) > WORDS_KEPT:
            self.words, self.older = {}, self.words
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        distinct, numbers = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        firsts = [distinct[n] for n in numbers[bounds[:-1]].tolist()]
        self.recall(distinct)
        # The first words have no blank before them. They are numbered after the others.
        numbers[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(texts))
        packed = [*map(self.words.__getitem__, distinct), *self.whole(firsts)]
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        begins, size = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        ends = np.append(0, np.cumsum(size))
        found = ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], size)].tobytes()

        unsettled = size == 0
        unsettled[bounds[:-1]] = [first == "" or first[-1].isspace() for first in firsts]
        # A first word alone is its whole text.
        unsettled[bounds[:-1][np.diff(bounds) == 1]] = False
        again = np.logical_or.reduceat(unsettled, bounds[:-1]).tolist()
        places = (4 * ends[bounds]).tolist()
        return [
            self.whole([text])[0] if other else found[a:b]
            for text, other, a, b in zip(texts, again, places, places[1:], strict=False)
        ]


def encode_blocks(docs: DataFrame, tokenizer: str, end: int, block: int = BLOCK) -> DataFrame:
    """Blocks of the documents' token ids, in the order of rows within each partition; see SCHEMA.

    ``before`` is the number of token ids in the partition's earlier blocks.
    ``tokenizer`` is the text of a tokenizer's JSON file. ``end`` follows each document's ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))
    first = Tokenizer.from_str(tokenizer).get_vocab_size()

    def row(ids: list, packed: list[bytes], before: int) -> pd.DataFrame:
        numbers = np.frombuffer(b"".join(packed), dtype="<u4")
        made = compress(numbers, first)
        return pd.DataFrame(
            {
                "doc_ids": [ids],
                "sizes": [[len(p) // 4 for p in packed]],
                "before": before,
                "n_tokens": len(numbers),
                "first": first,
                "rules": made.rules.astype("<u4").tobytes(),
                "lengths": made.lengths.astype("<u4").tobytes(),
                "symbols": made.symbols.astype("<u4").tobytes(),
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, last = shared.value, end.to_bytes(4, "little")
        ids, packed, size, before = [], [], 0, 0
        for batch in batches:
            part = batch["text"].str.len().fillna(0).astype("int64").cumsum() // SIZE_AT_ONCE
            for _, some in batch.groupby(part.to_numpy()):
                texts = [t or "" for t in some["text"]]
                for doc, own in zip(some["doc_id"], encoder.encode(texts), strict=True):
                    ids.append(None if pd.isna(doc) else int(doc))
                    packed.append(own + last)
                    size += len(own) // 4 + 1
                    if size >= block:
                        yield row(ids, packed, before)
                        ids, packed, size, before = [], [], 0, before + size
        if ids:
            yield row(ids, packed, before)

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0, block: int = BLOCK) -> None:
    """Write the token ids of all texts to a new folder, in ascending order of doc_id.

    A null text counts as an empty one, which has only the end id. Documents without an id come
    first; rows that share an id stand next to each other.
    """
    order = (F.asc("doc_id"), F.xxhash64("text").asc())
    ranges = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # The high bits of a place are its partition's number, so places rise with doc_id.
    placed = encode_blocks(ranges, tokenizer, end, block).withColumn("place", F.monotonically_increasing_id())
    placed.write.option("compression", "zstd").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of token ids in all blocks before."""
    blocks = spark.read.parquet(path)
    part = F.shiftright("place", 33)
    # One row per partition that was written.
    sizes = sorted(tuple(r) for r in blocks.groupBy(part.alias("part")).agg(F.sum("n_tokens")).collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = [(part, start) for (part, _), start in zip(sizes, before, strict=False)]
    starts = F.broadcast(spark.createDataFrame(starts, "_part long, _start long"))
    joined = blocks.join(starts, part == F.col("_part"))
    return joined.withColumn("start", F.col("_start") + F.col("before")).drop("_part", "_start")


def grammar_of(block: pd.Series) -> Grammar:
    rules, lengths, symbols = (np.frombuffer(block[c], dtype="<u4") for c in ("rules", "lengths", "symbols"))
    return Grammar(int(block["first"]), rules.reshape(-1, 2), lengths.astype(np.int64), symbols)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids as little-endian 32-bit numbers, the end id included.

    ``start`` is the number of token ids of all documents before it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                packed = grammar_of(block).expand().astype("<u4").tobytes()
                sizes = np.asarray(block["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = [packed[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                doc_ids = pd.array([None if pd.isna(i) else int(i) for i in block["doc_ids"]], dtype="Int64")
                yield pd.DataFrame(
                    {"doc_id": doc_ids, "start": block["start"] + ends - sizes, "n_tokens": sizes, "ids": ids}
                )

    return read_blocks(spark, path).mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The token ids from start to stop, counted over all documents. Reads only the blocks and symbols that hold them."""
    held = read_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    parts = [np.zeros(0, dtype=np.uint32)]
    for row in held.orderBy("start").toLocalIterator():
        block = pd.Series(row.asDict())
        parts.append(grammar_of(block).expand(max(0, start - row["start"]), stop - row["start"]))
    return np.concatenate(parts)
