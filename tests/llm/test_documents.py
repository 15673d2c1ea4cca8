"""Document operators on small tables with null, empty, long and repeated texts."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from shoptally.llm import licences, mixing, near_duplicates, page_text, pieces, repeated_lines, sharding, toxicity

# Made-up texts; the last columns clash with names the operators use inside.
SCHEMA = "doc_id long, text string, source string, size int, ids string, lines string"
LONG = " ".join(f"w{i}" for i in range(30_000))
ODD = [(1, None, None), (2, "", "a"), (3, " \n ", "b"), (4, LONG, "a"), (5, LONG + " end", "b"), (5, LONG + " end", "b"), (None, "no id here", "c")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "x", "y") for i, t, s in rows], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for group in range(25):
        base = [f"g{group}w{rng.randrange(60)}" for _ in range(80)]
        for copy in range(rng.choice([1, 2, 6])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                own[rng.randrange(80)] = "changed"
            rows.append((100 + len(rows), " ".join(own), "a"))
    rows += ODD
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark, rows), words=3, percent=85).collect()}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := words(t)) else set() for i, t, _ in rows if i}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_a_copy_that_only_the_original_links_joins_its_group(spark):
    rng = random.Random(1)
    original = [f"w{i}" for i in range(600)]

    def changed(places, copy):
        return " ".join(f"c{copy}x{i}" if i in places else w for i, w in enumerate(original))

    copies = [changed(set(rng.sample(range(600), 3)), n) for n in range(400)]
    # Far from one another, so that each of the last copies' changes costs three shingles.
    last = [changed({20 + k + 38 * i for i in range(15)}, 1000 + k) for k in range(12)]
    rows = [(i, t, "a") for i, t in enumerate([" ".join(original), *copies, *last])]
    got = near_duplicates.near_duplicates(table(spark, rows), words=3, percent=85)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_large_buckets_are_compared_block_by_block(spark, monkeypatch):
    rng = random.Random(8)
    original = [f"w{i}" for i in range(300)]
    copies = []
    for copy in range(120):
        changed = set(rng.sample(range(300), 3))
        copies.append(" ".join(f"c{copy}x{i}" if i in changed else w for i, w in enumerate(original)))
    # Only the copies up to the hundredth are proposed to one another; blocks must join the others to them.
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)], "a long, b long")
    monkeypatch.setattr(near_duplicates, "propose_links", lambda members, similarity: chain)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    rows = [(i, t, "a") for i, t in enumerate([*copies, "quite another text"])]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table(spark, rows), words=3, percent=85).collect()}
    assert got == {i: 0 for i in range(120)} | {120: 120}


def test_sources_are_mixed_to_their_targets(spark):
    rng = random.Random(5)
    rows = [(100 + i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", "c"])) for i in range(3000)] + ODD[:3]
    docs = table(spark, rows)
    got = mixing.mix(docs).toPandas()
    assert (got["size"] == [len(words(t)) for i in got["doc_id"] for t in [next(t for d, t, _ in rows if d == i)]]).all()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(got["size"].sum())
    assert (abs(by["taken"] - by["target"]) <= 40).all() and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert got["copies"].max() <= 3
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert sorted(zip(got["doc_id"], got["taken"])) == sorted(zip(again["doc_id"], again["taken"]))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_need_no_id_of_their_own(spark):
    rows = [(None, f"no id {i}", "a") for i in range(20)] + [(1, f"same id {i}", "a") for i in range(20)]
    docs = table(spark, rows)
    # One source alone is taken once, whole.
    got = corpus_pipeline.mix_sources(spark, docs, "")
    assert got.columns == docs.columns and sorted(r["text"] for r in got.collect()) == sorted(t for _, t, _ in rows)


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = [(1, "A common line\nown text of one\na COMMON line ", "a"), (2, " a common line\nshort\nmine alone", "a"),
            (3, "short\n\nA common LINE", "b"), (None, "a common line", "b"), (9, None, "b"), (8, "", "b")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in repeated_lines.drop_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("short\nmine alone", 3, 1), 3: ("short\n", 3, 1),
                   None: ("a common line", 1, 0), 9: ("", 1, 0), 8: ("", 1, 0)}
    assert repeated_lines.drop_repeated_lines(table(spark, ODD)).count() == len(ODD)


def lines_by_hand(rows, least=10):
    """The reduced texts by a plain reading of the rule; doc_ids are unique."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)

    def stays(doc_id, line):
        return len(key(line)) < least or min(holders[key(line)]) == doc_id

    return {i: "\n".join(line for line in (t or "").split("\n") if stays(i, line)) for i, t, _ in rows}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_repeated_lines_equal_a_plain_reading_and_other_columns_stay(spark, ansi):
    rng = random.Random(9)
    lines = ["short", "", "  Padded passage one ", "padded PASSAGE one", *[f"made-up passage {i}" for i in range(40)]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9))), "a") for i in range(300)]
    names = ("row", "row_text", "dropped", "keeper", "k1", "at", "hot_keeper")
    docs = table(spark, rows).selectExpr("*", *[f"concat('{n} ', doc_id) {n}" for n in names])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    wanted = lines_by_hand(rows)
    assert {i: r["text"] for i, r in got.items()} == wanted
    for i, text, _ in rows:
        assert got[i]["lines"] == "y" and all(got[i][n] == f"{n} {i}" for n in names)
        assert got[i]["n_lines"] == text.count("\n") + 1 and 0 <= got[i]["n_dropped"] <= got[i]["n_lines"]


def test_equal_texts_share_a_shard_unless_they_outgrow_it(spark):
    rng = random.Random(4)
    rows = [(i, f"made-up text {rng.randrange(300)} " * 5, "a") for i in range(1500)] + [(2000 + i, "z" * 200, "a") for i in range(400)]
    got = sharding.assign_shards(table(spark, rows))[0].toPandas()
    spread = got.groupby("text_crc32")["shard"].nunique()
    large = got.groupby("text_crc32")["size"].sum() * 8 > got["size"].sum()
    assert large.sum() == 1 and (spread[~large] == 1).all() and spread[large].item() > 1
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.02 * sizes.mean()


def test_shards_hold_equal_bytes_and_maps_move_little(spark, scratch):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200) if i % 3 else "the same text", "a") for i in range(3000)] + ODD[:3]
    placed, slots = sharding.assign_shards(table(spark, rows), shards=8)
    got = placed.toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.01 * sizes.mean() and got["size"].sum() == sum(len(t or "") + 1 for _, t, _ in rows)
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    slots.write(spark, f"{scratch}/map")
    _, more = sharding.assign_shards(table(spark, rows), shards=9, before=sharding.SlotMap.read(spark, f"{scratch}/map"))
    moved = [s for s, shard in more.owner.items() if slots.owner.get(s) != shard]
    assert more.version == 2 and len(moved) < len(slots.owner) / 3


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdeethinroé  漢.,01AB\n\t") for _ in range(rng.randrange(50))) for _ in range(500)]
    texts += [" " * 40, "a" * 300, "   x", "\x00", "𝔸"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)] + [(-1, None, "a")])
    got = {r["doc_id"]: r for r in pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()}
    assert all(got[i]["ids"] == library.encode(t) and got[i]["decoded"] == t for i, t in enumerate(texts))
    assert got[-1]["ids"] is None and got[-1]["decoded"] is None


def test_unigram_models_take_the_best_sum():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -2.1, "bab": -6.0}
    model = pieces.Vocabulary({p: i for i, p in enumerate(scores)}, scores, list(range(100, 356)), unigram=True)

    def best(text):
        if not text:
            return 0.0
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=-np.inf)

    marked = sorted("▁" + w for w in ["a", "ab", "abab", "abba", "babab", "bbaab"])
    for word, packed in zip(marked, pieces.Segmenter(model).segment_sorted(marked)):
        found = [list(scores)[i] for i in np.frombuffer(packed, dtype=np.int32)]
        assert "".join(found) == word and sum(scores[p] for p in found) == pytest.approx(best(word))


def test_licences_match_in_any_spelling(spark):
    mit = "Copyright (c) 2020 Some Body\n\n" + licences.TEXTS["MIT"].upper().replace("\n", "  ")
    rows = [(11, mit, "a"), (12, "words\nreleased under the MIT licence\nwords", "a"), (13, licences.TEXTS["MIT"] + " more", "a"), *ODD[:3]]
    known = licences.known_digests(spark, {"Own": ["Own terms, version 1"]})
    got = {r["doc_id"]: (r["text_licence"], r["notices"]) for r in licences.scan_documents(table(spark, [*rows, (7, "own terms v 1", "a")]), known).collect()}
    assert got[11][0] == "MIT" and got[12] == (None, ["MIT"]) and got[7] == ("Own", ["Own"])
    assert all(got[r[0]] == (None, []) for r in ODD[:3]) and got[13][0] is None


def test_common_licence_texts_and_notices_are_known(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    names = sorted(os.listdir(folder))
    rows = [(i, open(os.path.join(folder, name), encoding="utf-8").read(), "a") for i, name in enumerate(names)]
    apache = rows[names.index("Apache-2.0.txt")][1]
    rows += [
        (100, apache[: apache.index("END OF TERMS AND CONDITIONS")] + "END OF TERMS AND CONDITIONS\n", "a"),
        (101, "MIT License\n\nCopyright (c) 2021 Some Body\n\n" + licences.TEXTS["MIT"], "a"),
        (102, "# SPDX-License-Identifier: MIT\ncode", "a"),
        (103, "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause */", "a"),
        (104, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not', "a"),
    ]
    got = {r["doc_id"]: r for r in licences.scan_documents(table(spark, rows), licences.known_digests(spark)).collect()}
    assert [got[i]["text_licence"] for i in range(len(names))] == [name.removesuffix(".txt") for name in names]
    assert (got[100]["text_licence"], got[101]["text_licence"]) == ("Apache-2.0", "MIT")
    assert [got[i]["notices"] for i in (102, 103, 104)] == [["MIT"], ["BSD-2-Clause", "GPL-2.0-only"], ["Apache-2.0"]]


def test_pages_lose_their_template_and_side_parts(spark):
    page = """<html><head><title>t</title><script>var x="<p>no</p>"</script></head><body><div class="menu">menu {0}</div>
    <div id="c"><h1>Head {0}</h1><div class="txt"><p>Body&nbsp;{0} &amp; more<br>text<p>last <b>line</b></div><div class="k9">Same everywhere</div>
    <div class="comments">reader {0}</div></div><footer>foot {0}</footer></body></html>"""
    rows = [(i, f"http://h.example/{i}", page.replace("{0}", str(i))) for i in range(5)]
    rows += [(10, None, None), (11, "http://x.example/", ""), (12, "http://y.example/", "<p>only <i>this</i>")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nBody {i} & more text\nlast line" for i in range(5))
    assert (got[10], got[11], got[12]) == ("", "", "only this")


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        own = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            own[rng.randrange(30)] = rng.choice(["zzinsult", "zzinsulting"])
        rows.append((i, " ".join(own), "a"))
        labels.append((i, int(i % 4 == 0)))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, rows)
    field = toxicity.fit(docs, marks.where("doc_id < 400"))
    got = {r["doc_id"]: r for r in toxicity.score(docs.unionByName(table(spark, [(1000, None, "a"), (1001, "", "a")])), field).collect()}
    assert np.mean([(got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    span = got[400]["spans"][0]
    assert re.match("zzinsult", rows[400][1][span["start"] : span["end"]])
    assert got[1000]["score"] < 0.5 and got[1001]["spans"] == []
    assert 0 <= toxicity.score(docs, toxicity.fit(docs, marks.limit(0))).first()["score"] <= 1


def test_buckets_of_near_duplicates_get_ids_and_no_sketches(spark, monkeypatch, capsys):
    stored = near_duplicates.stored

    def shown(df, name):
        if name == "apart":
            df.explain()
        return stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", shown)
    docs = [(i, f"a few made up words and then the number {i}") for i in range(20)]
    near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Generate explode(bands#" in line]
    assert dealt and not any("sketch#" in line for line in dealt)
