"""Lexical search, importance resampling and token files against plain versions of the same."""

import json
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptally.llm import jobs, lexical_search, resampling, token_store
from shoptally.llm.grammar import compress

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Made up for the tests: null, empty and repeated texts, one very long word, and ids that repeat or are missing.
ODD_DOCS = [
    (1, "The cat sat on the mat. The end.", "own"),
    (2, "the cat sat on the mat. the end!", "own"),
    (3, None, None),
    (4, "", "own"),
    (5, "...!?  \n\t", "own"),
    (6, "Été où ÀÉ 漢字 漢字 cat", None),
    (7, "x" * 3000 + " cat " + "y" * 700, "own"),
    (8, "cat " * 5000, "own"),
    (None, "a cat without an id", "own"),
    (9, "dog", "own"),
    (9, "dog and cat", "own"),
]
DOC_SCHEMA = "doc_id long, text string, rank string"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items, k):
    found = [(doc, Counter(words_of(text))) for doc, text in docs]
    found = [(doc, tf, sum(tf.values())) for doc, tf in found if tf]
    total, df = sum(n for *_, n in found), Counter(t for _, tf, _ in found for t in tf)
    results = []
    for item, text in items:
        scores = []
        for doc, tf, n in found:
            m = 75 + (25 * n * len(found)) // total
            score = 0
            for t, times in Counter(words_of(text)).items():
                if t in tf:
                    w = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1)))
                    score += times * w * ((1_000_000_000 * tf[t]) // (1000 * tf[t] + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        results += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(results)


def pairs(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


@pytest.mark.parametrize("terms_at_once", [1_000_000, 60])
@pytest.mark.parametrize("bucket", [4096, 7])
def test_search_equals_scoring_every_document(spark, data_dir, monkeypatch, bucket, terms_at_once):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    docs = jobs.table(spark, f"{data_dir}/sf0.001", "documents")
    items = jobs.table(spark, f"{data_dir}/sf0.001", "benchmark").limit(25 if terms_at_once == 60 else 1000)
    got = pairs(lexical_search.search(docs, items, 20, terms_at_once), "item_id", "rank", "doc_id", "score")
    assert sorted(got) == plain_search(pairs(docs, "doc_id", "text"), pairs(items, "item_id", "text"), 20)


def test_search_with_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCS, DOC_SCHEMA)
    items = [(1, "cat dog the the"), (2, None), (3, "..."), (4, "nowhere"), (5, "漢字 ÀÉ x")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = sorted(pairs(lexical_search.search(docs, queries, 3), "item_id", "rank", "doc_id", "score"))
    assert got == plain_search([r[:2] for r in ODD_DOCS], items, 3)
    assert {r[0] for r in got} == {1, 5}
    for none in (docs.limit(0), docs.where("doc_id = 4")):
        assert lexical_search.search(none, queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def plain_features(text):
    held = words_of(text)
    return held, held + [f"{a} {b}" for a, b in zip(held, held[1:])]


def plain_resample(docs, target, percent, least_words):
    def buckets(features):
        return [zlib.crc32(f.encode()) % 10_000 for f in features]

    own = [(doc, *plain_features(text)) for doc, text in docs]
    s = Counter(b for _, _, f in own for b in buckets(f))
    t = Counter(b for text in target for b in buckets(plain_features(text)[1]))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in s}
    rows = []
    for doc, held, features in own:
        weight = sum(gain[b] for b in buckets(features)) // len(features) if features else 0
        h = int(sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(features), weight, score if doc is not None else None, len(held)])
    able = sorted((r for r in rows if r[4] >= least_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    rank = {id(r): n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*r[:4], rank.get(id(r))) for r in rows]


def key(row):
    return tuple((x is None, x or 0) for x in row)


def test_resampling_equals_the_plain_version(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = pairs(jobs.resampled_documents(spark, folder), "doc_id", "n_features", "weight", "score", "rank")
    docs = pairs(jobs.table(spark, folder, "documents"), "doc_id", "text")
    target = [text for _, text in pairs(jobs.table(spark, folder, "benchmark"), "item_id", "text")]
    assert sorted(got, key=key) == sorted(plain_resample(docs, target, 25, 20), key=key)
    assert sum(r[4] is not None for r in got) > 20


def test_resampling_with_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCS, DOC_SCHEMA)
    target = spark.createDataFrame([("cat dog",), (None,), ("",)], "text string")
    got = resampling.resample(docs, target, percent=50, least_words=3)
    plain = plain_resample([r[:2] for r in ODD_DOCS], ["cat dog", None, ""], 50, 3)
    assert sorted(pairs(got, "doc_id", "n_features", "weight", "score", "rank"), key=key) == sorted(plain, key=key)
    assert resampling.resample(docs.limit(0), target).count() == 0
    drawn = resampling.drawn_documents(docs, got)
    ids = {r[0] for r in plain if r[4] is not None}
    assert drawn.columns == docs.columns
    assert sorted(pairs(drawn, "doc_id", "text")) == sorted(r[:2] for r in ODD_DOCS if r[0] in ids)


def test_three_word_features_are_hashed_by_length():
    text = "Ab c ab c ab " + "z" * 600 + " c"
    n_words, hashed, owner = resampling.feature_buckets([text, None, "one"], 10_000, 3)
    held = words_of(text)
    runs = [" ".join(held[i : i + n]) for n in (1, 2, 3) for i in range(len(held) - n + 1)]
    assert n_words.tolist() == [7, 0, 1]
    assert Counter(hashed[owner == 0].tolist()) == Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)
    assert hashed[owner == 2].tolist() == [zlib.crc32(b"one") % 10_000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def plain_tokens(model, docs):
    tokenizer, start, rows, all_ids = Tokenizer.from_str(model), 0, [], []
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        packed = np.array(ids, dtype="<u4").tobytes()
        rows.append((doc, start, len(ids), zlib.crc32(packed)))
        start += len(ids)
        all_ids += ids
    return rows, all_ids


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_written_tokens_equal_the_tokenizer(spark, data_dir, model, store):
    folder = f"{data_dir}/{store}"
    docs = sorted(pairs(jobs.table(spark, folder, "documents"), "doc_id", "text"), key=lambda r: r[0])
    got = pairs(jobs.document_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(got) == plain_tokens(model, docs)[0]


def test_any_range_of_written_tokens_is_read_back(spark, scratch, model):
    # Made up: white space of every kind around blanks, special tokens, and characters beyond ASCII.
    texts = ["a  b   c\n d \n\n e\t f ", " lead", "", None, "tail ", "x  y　 z  w", "<|endoftext|> it's <|endoftext|>",
             "\x1c \x1d a", "l'été 漢字 12 345 !? ...", "cat sat " * 4000, "don't  stop\r\n now", "\n \n", " ", "  "]
    rows = [(n, text, "kept out") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    path = f"{scratch}/tokens"
    token_store.write_tokens(docs, path, model, end=0, block=50)
    expected, ids = plain_tokens(model, [r[:2] for r in rows])
    read = token_store.read_documents(spark, path)
    assert sorted((r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in read.collect()) == expected
    for start, stop in [(0, len(ids)), (3, 4), (17, 90), (len(ids) - 5, len(ids) + 9), (40, 40)]:
        assert token_store.read_range(spark, path, start, stop).tolist() == ids[start:stop]


def test_a_known_word_before_a_mark_is_not_encoded_again(model, monkeypatch):
    encoder = token_store.WordEncoder(model)
    encoder.encode(["some words"])
    learned = []
    monkeypatch.setattr(encoder, "learn", learned.extend)
    text = "some words, words. words; words"
    assert encoder.encode([text]) == encoder.whole([text]) and not learned


def test_tokens_of_repeated_missing_and_no_documents(spark, scratch, model):
    docs = spark.createDataFrame([(None, "b"), (7, "a a"), (7, "a a"), (None, None)], "doc_id long, text string")
    token_store.write_tokens(docs, f"{scratch}/some", model)
    got = token_store.read_documents(spark, f"{scratch}/some").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, 7, 7] and [r["n_tokens"] for r in got[2:]] == [3, 3]
    token_store.write_tokens(docs.limit(0), f"{scratch}/none", model)
    assert token_store.read_documents(spark, f"{scratch}/none").count() == 0
    assert len(token_store.read_range(spark, f"{scratch}/none", 0, 5)) == 0


def test_grammars_give_back_any_part():
    rng = np.random.default_rng(3)
    for numbers in (rng.integers(0, 4, 3000), np.zeros(999), np.arange(50), np.zeros(0), rng.zipf(1.5, 5000) % 90):
        numbers = numbers.astype(np.uint32)
        made = compress(numbers, 100)
        assert made.expand().tolist() == numbers.tolist()
        for start, stop in rng.integers(0, len(numbers) + 5, (20, 2)):
            assert made.expand(start, stop).tolist() == numbers[start:stop].tolist()
        uses = defaultdict(int)
        for symbol in made.symbols.tolist() + made.rules.ravel().tolist():
            uses[symbol] += 1
        assert all(uses[100 + n] for n in range(len(made.rules)))
    assert len(compress(np.tile(np.arange(8), 500).astype(np.uint32), 100).symbols) < 600


def test_tokenizer_file_is_byte_level(model):
    assert json.loads(model)["pre_tokenizer"]["type"] == "ByteLevel"
