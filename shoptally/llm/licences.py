"""Licence scans by canonical digest.

Whole texts are normalised so that wording alone counts, hashed, and joined with
the digests of known licence texts and notices. No text is compared with another.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "merchantibility": "merchantability",
    "favour": "favor",
    "https": "http",
    "v": "version",
}

#: Standard notices, by SPDX id where there is one.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");'],
    "MPL-2.0": ["License, v. 2.0. If a copy of the MPL was not distributed with this"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

#: A line that declares licences by their SPDX ids.
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+-]*\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*\w[\w.+-]*\)*)*)"

#: Headings that may stand above a licence's text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
}

#: Where the terms of a long licence end; what follows tells how to apply them and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Full texts of short licences, without their copyright lines. Longer ones are files in licence_texts, named by SPDX id.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_THIRD + _BSD_END,
}


#: Notices that belong to a licence's own text. They go wherever they stand, as line breaks may fall anywhere.
OWN_NOTICE = r"copyright\s+(?:\(c\)|©)\s+[0-9\s,-]*(?:free\s+software\s+foundation,?\s+inc\b|the\s+regents\s+of\s+the\s+university\s+of\s+california\b)"

#: How a line begins that says who holds the copyright: the word with a mark or a year. A blank form such as
#: "Copyright (C) <year>" is part of some licences' terms and stays.
NOTICE_START = r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright\s*(?:(?:\(c\)|©)(?!\s*(?:[<\[_]|19yy|19xx|year\b))|[0-9]{4})|(?:\(c\)|©)\s*(?:copyright\b|[0-9]{4}))"


def canonical(text: Column, paragraphs: bool = False) -> Column:
    """Lower-case words separated by single blanks, without copyright notices and with one spelling for equivalent ones.

    A notice ends with its line, or with ``paragraphs`` at the next empty line, as a long one may be wrapped.
    """
    end = r".*+(?:\r?\n[^\S\n]*+\S.*+)*+" if paragraphs else ".*$"
    lower = F.regexp_replace(F.regexp_replace(F.lower(text), OWN_NOTICE, " "), NOTICE_START + end, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), EQUIVALENT.items(), words))


def full_texts() -> list[tuple[str, str]]:
    """(text, licence) of every known full text, in the forms it is usually given in."""
    out = []
    for name, text in TEXTS.items():
        for title in ["", *TITLES.get(name, [])]:
            out += [(f"{title}\n{text}", name), (f"{title}\nAll rights reserved.\n{text}", name)]
    for file in files("shoptally.llm").joinpath("licence_texts").iterdir():
        text, name = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        terms, end, _ = text.partition(END_OF_TERMS)
        out += [(text, name), (terms + end, name), (terms, name)]
    return out


def known_digests(spark: SparkSession, extra: dict[str, list[str]] | None = None) -> DataFrame:
    """(digest, licence) of the built-in notices and texts, and of ``extra`` texts by licence.

    Of licences with the same wording, the first by name is given.
    """
    rows = [(text, name) for name, texts in NOTICES.items() for text in texts]
    rows += full_texts()
    rows += [(text, name) for name, texts in (extra or {}).items() for text in texts]
    known = spark.createDataFrame(rows, "text string, licence string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def scan(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose whole ``text`` is a known one, with licence added.

    Texts that are null, empty or hold only punctuation match nothing. Repeated rows match each. All
    other columns are kept, but for an old licence.
    """
    own = "digest"
    while own in texts.columns:
        own += "_"
    digest = F.sha2(canonical(F.col("text")), 256)
    return texts.drop("licence").withColumn(own, digest).join(known.withColumnRenamed("digest", own), own).drop(own)


def scan_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, text_licence and notices.

    ``docs`` has doc_id and text. ``text_licence`` is the licence that the whole text is, or null. ``notices`` are the licences
    that a line of it is a notice of or declares by SPDX id, sorted. Repeated rows give one row; rows without a
    doc_id are left out.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    lines = rows.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    # A text with a notice may also match once the notice's whole paragraph is left out.
    noted = rows.where(F.lower("text").rlike(NOTICE_START)).select("doc_id", canonical(F.col("text"), paragraphs=True).alias("text"))
    whole = scan(rows, known).unionByName(scan(noted, known)).groupBy("doc_id").agg(F.min("licence").alias("text_licence"))
    declared = rows.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1))).alias("ids")
    )
    ids = F.split(F.regexp_replace("ids", r"\s+WITH\s+[\w.+-]+|[()]", ""), r"\s+(?:OR|AND)\s+")
    noticed = scan(lines, known).select("doc_id", "licence").unionByName(declared.select("doc_id", F.explode(ids).alias("licence")))
    found = noticed.groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    return (
        rows.select("doc_id")
        .distinct()
        .join(whole, "doc_id", "left")
        .join(found, "doc_id", "left")
        .select("doc_id", "text_licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
