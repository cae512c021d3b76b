"""Licence notices in text, by the Dice coefficient of word bigrams with known notices.

A text is cut into lines and blank-line separated paragraphs. A line that matches
no notice is compared again by its sentences, and these from the words that grant
a licence on, so a notice is found inside a longer line too. A passage and a
template are both normalised (lower case, words of letters, digits and dots)
and compared as sets of word bigrams; the Dice coefficient is twice the shared
bigrams over the sum of both sizes. With a threshold t only templates whose
size is between t / (2 - t) and (2 - t) / t times the passage's can reach it,
so all others are skipped before any bigram is compared. Such a passage also
shares at least t / (2 - t) of the template's bigrams, so it holds one of the few
words that occur in more than the rest of them. Texts and passages with none of
these anchor words are passed over after a plain substring search.

The whole scan is one projection of built-in expressions: no shuffle and no
Python. The templates travel inside the plan, so their total length is checked.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.llm.textops import documents

_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
              " the following conditions are met:")
_BSD_SOURCE = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
               " following disclaimer.")
_BSD_BINARY = ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
               " following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
              " products derived from this software without specific prior written permission.")

#: Notices by which works declare their licence, titles and paragraphs of licence texts, by SPDX expression.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO"
        " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
        " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF"
        " CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS"
        " IN THE SOFTWARE.",
    ),
    "BSD-2-Clause": (" ".join([_BSD_GRANT, _BSD_SOURCE, _BSD_BINARY]),),
    "BSD-2-Clause OR BSD-3-Clause": (
        _BSD_GRANT, _BSD_SOURCE, _BSD_BINARY,
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
        " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
        " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
        " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
        " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
        " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE"
        " USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        " ".join([_BSD_GRANT, _BSD_SOURCE, _BSD_BINARY, _BSD_NAMES]),
        _BSD_NAMES,
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": ("Licensed under CC0 1.0 Universal.",),
    "proprietary": ("All rights reserved.",),
}

#: Where a line is cut into sentences, and a sentence before the words that grant a licence.
_SENTENCE = r"(?<=[.!?])\s+(?!\d)"
_GRANT = r"(?i)\s+(?=(?:re)?licen[sc]ed under\b|released under\b)"
_TEMPLATE = "array<struct<license:string,size:int,bigrams:array<string>>>"
#: Characters of all templates together that may travel in a plan.
MAX_TEMPLATE_CHARS = 4_000_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def word_bigrams(text: Column) -> Column:
    """Distinct word bigrams of the normalised text; a single word stands for itself."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+", " "), " "), lambda w: w != "")
    trimmed = F.transform(words, lambda w: F.rtrim(w, F.lit(".")))
    return _let(F.filter(trimmed, lambda w: w != ""), lambda ws: F.when(F.size(ws) < 2, ws).otherwise(
        F.array_distinct(F.zip_with(F.slice(ws, 1, F.size(ws) - 1), F.slice(ws, 2, F.size(ws)),
                                    lambda a, b: F.concat_ws(" ", a, b)))))


def _template_rows(spark: SparkSession, notices: Mapping[str, tuple[str, ...]]) -> list[dict]:
    rows = [(k, t) for k, texts in notices.items() for t in texts]
    if sum(len(t) for _, t in rows) > MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too long to travel in a plan")
    if not rows:
        return []
    listed = F.from_json(F.lit(json.dumps([{"license": k, "text": t} for k, t in rows])),
                         "array<struct<license:string,text:string>>")
    made = spark.range(1).select(F.explode(listed).alias("t")).select("t.license", word_bigrams(F.col("t.text")).alias("b"))
    return [{"license": r.license, "size": len(r.b), "bigrams": r.b} for r in made.collect() if r.b]


def anchor_words(templates: list[dict], threshold: float) -> list[str]:
    """Words of which every passage similar enough to a template holds one, as part of a word at least."""
    uses = Counter(w for t in templates for w in {w for b in t["bigrams"] for w in b.split(" ")})
    anchors: list[str] = []
    for t in templates:
        may_lack = (1 - threshold / (2 - threshold)) * t["size"]
        words = sorted({w for b in t["bigrams"] for w in b.split(" ")}, key=lambda w: (len(w) < 6, -uses[w], -len(w), w))
        for word in words:
            if sum(any(a in w for a in anchors for w in b.split(" ")) for b in t["bigrams"]) > may_lack + 1e-9:
                break
            anchors.append(word)
    return sorted(set(anchors))


def scan_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``licenses``, an array of (license, dice, passage).

    Each passage is reported once, with its most similar template; ties go to
    the first identifier in alphabetical order. Null and empty texts, and texts
    without a notice, give an empty array. Repeated rows and null ids stay;
    other columns are not carried. No rows give no rows.
    """
    templates = _template_rows(docs.sparkSession, notices)
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    table = F.from_json(F.lit(json.dumps(templates)), _TEMPLATE)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Splitting on line ends gives lines; paragraphs of one line are the same passage.
    lines = F.split(text, r"\r?\n")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(F.trim(p, F.lit("\r\n \t")), F.lit("\n")))
    anchors = F.lit(anchor_words(templates, threshold)).cast("array<string>")

    def worth(part: Column) -> Column:
        return _let(F.lower(part), lambda low: F.exists(anchors, lambda a: F.contains(low, a)))

    def best(passage: Column) -> Column:
        def compare(b: Column) -> Column:
            fitting = F.filter(table, lambda t: (t["size"] >= F.size(b) * low) & (t["size"] <= F.size(b) * high))
            scored = F.transform(fitting, lambda t: F.struct(
                (-2.0 * F.size(F.array_intersect(b, t["bigrams"])) / (F.size(b) + t["size"])).alias("d"),
                t["license"].alias("license")))
            return F.array_min(scored)

        return _let(word_bigrams(passage), compare)

    def compared(passages: Column) -> Column:
        return F.transform(F.filter(passages, worth), lambda p: F.struct(best(p).alias("best"), p.alias("passage")))

    def matches(f: Column) -> Column:
        return F.coalesce(f["best"]["d"] <= -threshold, F.lit(False))

    def with_parts(found: Column, cuts: tuple[str, ...]) -> Column:
        """The matches, and those among the parts of single lines that do not match whole."""
        if not cuts:
            return F.filter(found, matches)
        rest = F.filter(found, lambda f: ~matches(f) & ~F.contains(f["passage"], F.lit("\n")))
        parts = F.array_distinct(F.flatten(F.transform(rest, lambda f: F.split(f["passage"], cuts[0]))))
        return F.concat(F.filter(found, matches), _let(compared(parts), lambda p: with_parts(p, cuts[1:])))

    passages = F.when(worth(text), F.array_union(lines, paragraphs)).otherwise(F.array().cast("array<string>"))
    kept = F.array_distinct(_let(compared(passages), lambda found: with_parts(found, (_SENTENCE, _GRANT))))
    return docs.select(id_col, F.transform(kept, lambda f: F.struct(
        f["best"]["license"].alias("license"), (-f["best"]["d"]).alias("dice"), f["passage"].alias("passage"),
    )).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document, with their Dice coefficients."""
    return scan_licenses(documents(spark, data_dir))
