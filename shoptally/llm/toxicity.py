"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so tokens are labelled first: in a toxic document
those whose word or word beginning is found almost only in toxic ones, none
elsewhere. The field is fitted to these labels. Each line of a text is one chain;
forward and backward sums over all lines of a batch run side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|\n")
#: The model is fitted on at most this many labelled documents, in order of a hash.
SAMPLE_DOCS = 6_000
#: Lengths of the word beginnings that are features beside the word itself.
BEGINNINGS = (4, 5, 6, 7)
#: A feature labels tokens if so many toxic documents have it and it is so much likelier there, as a logarithm.
LEAST_DOCS = 6
LEAST_ODDS = 3.0
STEPS = 25
#: Documents whose chains run side by side in a task.
DOCS_AT_ONCE = 1_000


def features(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class TokenField:
    """A two-state chain: weights of features for the toxic state, and log-weights of the state changes.

    ``final`` turns the strongest token and the expected number of toxic tokens of
    a document into its log-odds.
    """

    weights: dict[str, float]
    bias: float
    change: np.ndarray
    final: np.ndarray

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, scores: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """The log-odds of the toxic state for each token, given all of its chain.

        ``chains`` numbers the tokens' chains in ascending order.
        """
        if not len(scores):
            return scores
        starts = np.flatnonzero(np.concatenate([[True], chains[1:] != chains[:-1]]))
        sizes = np.diff(np.append(starts, len(scores)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        (stay, enter), (leave, go_on) = np.exp(self.change)
        forward, backward = scores.copy(), np.zeros(len(scores))
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        for at in range(1, sizes[0]):
            here = starts[: live[at]] + at
            x = np.exp(np.clip(forward[here - 1], -30, 30))
            forward[here] += np.log((enter + go_on * x) / (stay + leave * x))
        for at in range(sizes[0] - 2, -1, -1):
            here = starts[: live[at + 1]] + at
            x = np.exp(np.clip(scores[here + 1] + backward[here + 1], -30, 30))
            backward[here] = np.log((leave + go_on * x) / (stay + enter * x))
        return forward + backward

    def document_odds(self, texts: list[tuple[list[str], np.ndarray]]) -> list[np.ndarray]:
        """The marginals of the tokens of each tokenized text."""
        known: dict[str, float] = {}
        scores, chains, chain = [np.empty(0)], [np.empty(0, dtype=np.int64)], 0
        for words, lines in texts:
            for word in words:
                if word not in known:
                    known[word] = self.word_score(word)
            scores.append(np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words)))
            chains.append(lines + chain)
            chain += int(lines[-1]) + 1 if len(words) else 0
        odds = self.marginals(np.concatenate(scores), np.concatenate(chains))
        return np.split(odds, np.cumsum([len(words) for words, _ in texts])[:-1]) if texts else []


def tokenize(text: str | None) -> tuple[list[str], np.ndarray]:
    """Lower-case words of letters, and the line each is in."""
    words = TOKEN.findall((text or "").lower())
    ends = np.fromiter((w == "\n" for w in words), dtype=bool, count=len(words))
    return [w for w in words if w != "\n"], np.cumsum(ends)[~ends]


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TokenField:
    """A field fitted on the labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null, which is ignored). With
    no toxic or no clean document, every score is near the share of toxic ones.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    sample = sample.sample(frac=1.0, random_state=0)
    toxic, texts = sample["toxic"].to_numpy(dtype=bool), sample["text"].to_numpy()
    # The chain learns from three quarters; how its marginals speak for a document shows on the rest.
    learns = np.arange(len(sample)) % 4 > 0
    lexicon = _telling_features(texts[learns & toxic], texts[learns & ~toxic])
    fitted = learns & (toxic | (np.arange(len(sample)) % 8 == 1))
    field = _fit_chain(texts[fitted], toxic[fitted].tolist(), lexicon)
    strengths = [
        _strength(own)
        for part in np.array_split(texts[~learns], 1 + len(texts) // 1_000)
        for own in field.document_odds([tokenize(t) for t in part])
    ]
    field.final = _fit_final(np.array(strengths).reshape(-1, 2), toxic[~learns])
    return field


def _telling_features(toxic: np.ndarray, clean: np.ndarray) -> dict[str, float]:
    """Log-odds of the features that are found almost only in toxic texts."""
    bad: Counter[str] = Counter()
    for text in toxic:
        bad.update({f for w in set(tokenize(text)[0]) for f in features(w)})
    bad = Counter({f: n for f, n in bad.items() if n >= LEAST_DOCS})
    good: Counter[str] = Counter()
    for text in clean:
        good.update({f for w in set(tokenize(text)[0]) for f in features(w) if f in bad})
    base = np.log(max(1, len(clean)) / max(1, len(toxic)))
    odds = {f: base + np.log((n + 0.5) / (good[f] + 0.5)) for f, n in bad.items()}
    return {f: float(x) for f, x in odds.items() if x >= LEAST_ODDS}


def _fit_chain(texts: np.ndarray, toxic: list[bool], lexicon: dict[str, float]) -> TokenField:
    """Fit weights and state changes to the token labels by gradient ascent on their likelihood."""
    names = {f: i for i, f in enumerate(lexicon)}
    places, owners, labels, chains, at, chain = [], [], [], [], 0, 0
    for text, label in zip(texts, toxic, strict=True):
        words, lines = tokenize(text)
        for word, line in zip(words, lines.tolist(), strict=True):
            own = [names[f] for f in features(word) if f in names]
            places += own
            owners += [at] * len(own)
            labels.append(label and bool(own))
            chains.append(chain + line)
            at += 1
        chain += int(lines[-1]) + 1 if len(lines) else 0
    places, owners = np.array(places, dtype=np.int64), np.array(owners, dtype=np.int64)
    y, chains = np.array(labels, dtype=float), np.array(chains, dtype=np.int64)
    weights, bias = np.zeros(len(names)), -3.0
    follows = chains[1:] == chains[:-1]
    pairs = np.bincount((2 * y[:-1] + y[1:]).astype(int)[follows], minlength=4).reshape(2, 2) + 0.5
    change = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    field = TokenField({}, bias, change, np.zeros(3))
    scale, total = np.full(len(names), 1e-6), 1e-6
    for _ in range(STEPS if len(y) else 0):
        scores = bias + np.bincount(owners, weights[places], minlength=len(y))
        wrong = y - 1 / (1 + np.exp(-np.clip(field.marginals(scores, chains), -30, 30)))
        slope = np.bincount(places, wrong[owners], minlength=len(names)) - 0.1 * weights
        scale += slope**2
        total += wrong.sum() ** 2
        weights += slope / np.sqrt(scale)
        bias += wrong.sum() / np.sqrt(total)
    return TokenField({f: float(weights[i]) for f, i in names.items()}, float(bias), change, np.zeros(3))


def _strength(odds: np.ndarray) -> tuple[float, float]:
    if not len(odds):
        return -12.0, 0.0
    expected = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).sum()
    return float(np.clip(odds.max(), -12, 12)), float(np.log1p(expected))


def _fit_final(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton steps of bounded length."""
    x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
    out = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * out
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        out = out + step / max(1.0, np.abs(step).max())
    return out


def score(docs: DataFrame, field: TokenField) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``spans`` added.

    ``docs`` has text. ``spans`` are the start and end, in characters, of each token that is more likely
    toxic than not. Null and empty texts have a low score of their own and no
    spans. All other columns are kept, but for an old score and spans.
    """
    kept = docs.drop("score", "spans")
    added = "score double, spans array<struct<start: int, end: int>>"
    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), added])
    return kept.mapInPandas(_scorer(docs.sparkSession.sparkContext.broadcast(field)), shape)


def _scorer(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        field = shared.value
        for batch in batches:
            odds = []
            for at in range(0, len(batch), DOCS_AT_ONCE):
                odds += field.document_odds([tokenize(t) for t in batch["text"].iloc[at : at + DOCS_AT_ONCE]])
            final = np.array([field.final @ [1.0, *_strength(own)] for own in odds])
            spans = [_spans(text, own) if len(own) and own.max() > 0 else [] for text, own in zip(batch["text"], odds, strict=True)]
            yield batch.assign(score=1 / (1 + np.exp(-np.clip(final, -30, 30))), spans=spans)

    return run


def _spans(text: str, odds: np.ndarray) -> list[dict[str, int]]:
    # Lower-casing can change a text's length, so tokens are found again in the text itself.
    found = [m.span() for m in TOKEN.finditer(text) if m[0] != "\n"]
    return [{"start": found[i][0], "end": found[i][1]} for i in np.flatnonzero(odds > 0) if i < len(found)]
