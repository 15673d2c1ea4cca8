"""SentencePiece encoding and decoding with a Viterbi search that shares prefixes.

Texts are cut into marked words, the runs of blanks and other characters that no
piece crosses. Each batch's new words are sorted, which puts them in the order
of a depth-first walk of their trie: a word starts from the forward states that
it shares with the word before it, and only its own suffix is searched.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
MARKED_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
#: Words that a task remembers, and pairs of pieces whose compatibility it remembers.
WORDS_KEPT = 200_000
PAIRS_KEPT = 500_000
#: Characters or ids of texts that are worked on at a time, which bounds the memory for their words.
SIZE_AT_ONCE = 1_000_000
#: A character without a piece of its own scores so much less than the worst piece of a unigram model.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces: ids and scores of the ordinary ones, ids of the 256 byte pieces.

    In a ``unigram`` model scores are log-probabilities and the best sum wins. In a merge
    model (BPE) they are priorities, and the segmentation is the one that merging leads to.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unigram: bool = False

    @staticmethod
    def load(path: str, unigram: bool = False) -> Vocabulary:
        """Read a model file on the driver; tasks get the pieces, not the file."""
        model = SentencePieceProcessor(model_file=path)
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(model.get_piece_size())]
        ids = {model.id_to_piece(i): i for i, other in enumerate(special) if not other}
        if any(BLANK in piece.lstrip(BLANK) for piece in ids):
            raise ValueError("the model has pieces that cross from one word into the next")
        return Vocabulary(
            ids,
            {piece: model.get_score(i) for piece, i in ids.items()},
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            unigram,
        )

    def packed_ids(self, piece: str) -> bytes:
        """A piece's id, or those of its bytes, as 32-bit integers."""
        own = self.ids.get(piece)
        ids = [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")] if own is None else [own]
        return struct.pack(f"={len(ids)}i", *ids)


class Segmenter:
    """Segments words, and remembers what it has found from batch to batch.

    The forward state of a prefix is its score and the last piece of its best
    segmentation. In a merge model a segmentation is right exactly if every two
    neighbouring pieces would be left standing side by side by merging, so the
    one compatible last piece is the best.

    Pieces are numbered. Characters that are found in pieces but are none count as pieces here;
    all others share the last number.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        scores = vocabulary.scores
        self.names = [*scores, *sorted(set("".join(scores)) - scores.keys()), "?"]
        self.packed = [vocabulary.packed_ids(piece) for piece in self.names]
        unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.weights = [scores.get(piece, unknown) for piece in self.names[:-1]] + [unknown]
        self.numbers = {piece: n for n, piece in enumerate(self.names[:-1])}
        self.openings = {piece[:k] for piece in self.names[:-1] for k in range(len(piece) + 1)} | {""}
        # States of a walk along a text: the longest opening of a piece that ends here, what follows on each
        # character, and the length and number of every piece that ends here. States are added as they are met.
        self.reached: list[str] = [""]
        self.following: list[dict[str, int]] = [{}]
        self.ending: list[list[tuple[int, int]]] = [[]]
        self.places = {"": 0}
        self.words: dict[str, bytes] = {}
        self.histories: dict[str, tuple[bool, list[float], list[str], list[str]]] = {}
        self.pairs: dict[int, bool] = {}

    def history(self, piece: str) -> tuple[bool, list[float], list[str], list[str]]:
        """How merging builds a piece from its characters, best score first, leftmost on ties.

        Whether it ends in the whole piece, the scores of its merges, and its first
        and last part before each merge and at the end.
        """
        if piece not in self.histories:
            scores, parts = self.vocabulary.scores, list(piece)
            merges, firsts, lasts = [], [parts[0]], [parts[-1]]
            while len(parts) > 1:
                joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                top = max(joined)
                if top == -np.inf:
                    break
                at = joined.index(top)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                merges.append(top)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.histories[piece] = len(parts) == 1, merges, firsts, lasts
        return self.histories[piece]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces leads to just these two."""
        _, before, _, lasts = self.history(left)
        whole, after, firsts, _ = self.history(right)
        i = j = 0
        while whole:
            across = self.vocabulary.scores.get(lasts[i] + firsts[j], -np.inf)
            a = before[i] if i < len(before) else -np.inf
            b = after[j] if j < len(after) else -np.inf
            if across > a and across >= b:
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                i += 1
            else:
                j += 1
        return False

    def follow(self, state: int, character: str) -> int:
        """The state that a character leads to."""
        text = self.reached[state] + character
        while text not in self.openings:
            text = text[1:]
        if text not in self.places:
            self.places[text] = len(self.reached)
            self.reached.append(text)
            self.following.append({})
            ends = [(n, text[-n:]) for n in range(1, len(text) + 1)]
            self.ending.append([(n, self.numbers[piece]) for n, piece in ends if piece in self.numbers])
        place = self.following[state][character] = self.places[text]
        return place

    def merged_end(self, ending: list[tuple[int, int]], last: list[int]) -> int:
        """The last piece that merging leaves of a text, of those that end it, given the last pieces of its prefixes."""
        other = len(self.names) - 1
        for size, own in ending:
            before, piece = last[-size], self.names[own]
            pair = before * len(self.names) + own
            if pair not in self.pairs:
                # Nothing merges across the start of a word or a character that is in no piece.
                self.pairs[pair] = self.history(piece)[0] if before == other else self.compatible(self.names[before], piece)
            if self.pairs[pair]:
                return own
        return other

    def likeliest_end(self, ending: list[tuple[int, int]], best: list[float]) -> int:
        """The last piece of a text's likeliest segmentation, whose score joins those of its prefixes."""
        choice = len(self.names) - 1
        top = best[-1] + self.weights[choice]
        for size, own in ending:
            if best[-size] + self.weights[own] > top:
                top, choice = best[-size] + self.weights[own], own
        best.append(top)
        return choice

    def segment_sorted(self, words: Iterable[str]) -> Iterator[bytes]:
        """The packed piece ids of each of some sorted words."""
        following, endings, pairs, unigram = self.following, self.ending, self.pairs, self.vocabulary.unigram
        packed, sizes, count = self.packed, [len(piece) for piece in self.names], len(self.names)
        before, last, best, states = "", [count - 1], [0.0], [0]
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], best[shared + 1 :], states[shared + 1 :]
            state = states[-1]
            for character in word[shared:]:
                after = following[state].get(character)
                state = self.follow(state, character) if after is None else after
                states.append(state)
                if unigram:
                    last.append(self.likeliest_end(endings[state], best))
                    continue
                for size, own in endings[state]:
                    if pairs.get(last[-size] * count + own):
                        break
                else:
                    own = self.merged_end(endings[state], last)
                last.append(own)
            before, end, ids = word, len(word), []
            while end:
                own = last[end]
                ids.append(packed[own] if own < count - 1 else self.vocabulary.packed_ids(word[end - 1]))
                end -= sizes[own]
            ids.reverse()
            yield b"".join(ids)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray | None]:
        """The piece ids of each text."""
        marked = [MARKED_WORD.findall(BLANK + t.replace(" ", BLANK)) if t else ([] if t == "" else None) for t in texts]
        if len(self.words) > WORDS_KEPT:
            self.words = {}
        if len(self.pairs) > PAIRS_KEPT:
            self.pairs = {}
        fresh = sorted(set(chain.from_iterable(words for words in marked if words)) - self.words.keys())
        self.words.update(zip(fresh, self.segment_sorted(fresh), strict=True))
        known = self.words.__getitem__
        return [None if words is None else np.frombuffer(b"".join(map(known, words)), dtype=np.int32) for words in marked]


def _parts(batch: pd.DataFrame, sizes: pd.Series) -> Iterator[pd.DataFrame]:
    """The batch's rows in order, a bounded size at a time, or one row that is larger."""
    part = sizes.fillna(0).astype("int64").cumsum() // SIZE_AT_ONCE
    return (some for _, some in batch.groupby(part.to_numpy()))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``ids array<int>`` added, the pieces of the whole text.

    ``docs`` has text. A null text has null ids, an empty one none. Characters without a piece
    become their UTF-8 bytes. All other columns are kept, but for an old ids.
    """
    kept = docs.drop("ids")
    shape = kept.withColumn("ids", F.lit(None).cast("array<int>")).schema
    # A broadcast of bounded size, the vocabulary's. A worker process keeps its copy, and what it remembers, for all its tasks.
    segmenter = docs.sparkSession.sparkContext.broadcast(Segmenter(vocabulary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _parts(batch, batch["text"].str.len()):
                yield some.assign(ids=segmenter.value.encode(some["text"]))

    return kept.mapInPandas(run, shape)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows with ``decoded string`` added, the text that their ``ids`` stand for.

    Gives back every encoded text, except that U+2581 becomes a blank. Null ids
    decode to null. Bytes that are not UTF-8 become U+FFFD, ids that are not in the
    vocabulary are left out. All other columns are kept, but for an old decoded.
    """
    kept = encoded.drop("decoded")
    shape = kept.withColumn("decoded", F.lit(None).cast("string")).schema
    table = {i: piece.replace(BLANK, " ").encode("utf-8") for piece, i in vocabulary.ids.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def text(ids: np.ndarray | None) -> str | None:
        if ids is None:
            return None
        return b"".join([table.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")[1:]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _parts(batch, batch["ids"].str.len()):
                yield some.assign(decoded=[text(ids) for ids in some["ids"]])

    return kept.mapInPandas(run, shape)
