"""Licence texts in other line breaks and spellings."""

import textwrap

from shoptally.llm import licences

SCHEMA = "doc_id long, text string"


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    rows = licences.scan_documents(docs, licences.known_digests(spark)).collect()
    return [r["text_licence"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_line_breaks_do_not_matter(spark):
    known = dict((name, text) for text, name in reversed(licences.full_texts()))
    texts, names = [], []
    for name, text in known.items():
        for width in (40, 50, 57, 64, 72, 80, 93, 120, 10_000_000):
            texts.append(textwrap.fill(" ".join(text.split()), width, break_long_words=False, break_on_hyphens=False))
            names.append(name)
    assert found(spark, texts) == names


def test_notices_of_holders_are_left_out(spark):
    # Holders made up for the test.
    notices = [
        "Copyright (c) 2020 Some Body", "Copyright 2019-2021 Some Body", "© 2020 Some Body", "Copyright (c) Some Company, Inc. and its affiliates.",
        "Copyright (c) 2020 A Company with a Very Long Name\nand Several Subsidiaries Ltd.",
    ]
    assert found(spark, [f"{notice}\n\n{licences.TEXTS['MIT']}" for notice in notices]) == ["MIT"] * len(notices)
    less = licences.TEXTS["MIT"].replace("The above copyright notice", "The notice")
    assert found(spark, [less]) == [None]


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([("Released under the MIT License.", "mine", "too")], "text string, digest string, digest_ string")
    assert licences.scan(rows, licences.known_digests(spark)).select("digest", "digest_", "licence").first()[:] == ("mine", "too", "MIT")
