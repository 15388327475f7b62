"""Known licence texts in documents, found by the digest of their canonical form.

Canonical form ignores what carries no legal meaning: case, punctuation, spacing, copyright
lines and equivalent spellings. Two texts with the same digest are the same licence text. The
whole document and each of its lines are looked up, so a notice at the end of a page counts as
much as a file that holds nothing but a licence. Only built-in functions run on the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pairs of equivalent spellings, in canonical form: the first becomes the second.
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("non commercial", "noncommercial"), ("per cent", "percent"), ("favour", "favor"),
    ("creative commons", "cc"), ("attribution", "by"), ("version ", ""), ("https", "http"),
)

MIT_TEXT = """MIT License

Copyright (c) <year> <owner>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Licences by SPDX identifier, with how a notice names them.
LICENCE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "MIT License", "MIT"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD-3-Clause"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "BSD-2-Clause"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPLv3", "GPL-3.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPLv2", "GPL-2.0"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC0-1.0": ("CC0 1.0",),
}
NOTICES = ("{}", "Licensed under {}", "Released under {}", "This work is licensed under {}",
           "This software is released under {}", "SPDX-License-Identifier: {}")
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0",
              "CC-BY-SA-4.0", "CC0-1.0")
"""Licences whose full text is a file in ``licence_texts``, with the title as its first paragraph."""

#: What follows "copyright" or "(c)" at the start of a line that is licence text, not an owner's line.
NO_OWNER = (r"[,;.)\-\"]|(ed|able)\b|\s*(notices?|licen[cs]es?|holders?|owners?|ownership|laws?|disclaimer|interest|statements?|treaty|"
            r"line|doctrines|also|and|are|if|including|resulting|or|on|in|the|to|permission|you\s+must|under\s+patent)\b")


def full_text_forms(text: str) -> set[str]:
    """A full text as files hold it: with and without its title, and what follows its terms.

    Short texts that name an owner also come with "All rights reserved." and without clause numbers.
    """
    forms = {text}
    if "<owner>" in text:
        forms |= {form.replace("<owner>", "<owner>\nAll rights reserved.") for form in forms}
        forms |= {re.sub(r"(?m)^\d\. ", "", form) for form in forms}
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms |= {terms, terms + end}
    return forms | {form.split(title_end, 1)[1] for form in forms for title_end in ("\n", "\n\n")}


def known_texts() -> list[tuple[str, str]]:
    """Licence identifiers with their known texts."""
    folder = files(__package__) / "licence_texts"
    full = [("MIT", MIT_TEXT), *((name, (folder / f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS)]
    notices = [(licence, notice.format(name)) for licence, names in LICENCE_NAMES.items()
               for name in names for notice in NOTICES]
    forms = [(licence, form) for licence, text in full for form in sorted(full_text_forms(text.strip()))]
    return [*notices, *forms, ("all-rights-reserved", "All rights reserved.")]


def canonical(text: Column) -> Column:
    """``text`` in lower case as words with single blanks, without copyright lines."""
    no_owner = F.regexp_replace(text, rf"(?im)^[^\p{{L}}\n]*(copyright|\(c\)|©)(?!{NO_OWNER})[^\n]*$", "")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(no_owner), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for old, new in SPELLINGS:
        words = F.replace(words, F.lit(f" {old}" if old.endswith(" ") else f" {old} "),
                          F.lit(f" {new}" if old.endswith(" ") else f" {new} "))
    return F.trim(words)


def licence_digests(spark: SparkSession, texts: Iterable[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``licence`` of licence texts, one row for each canonical form."""
    rows = [F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in texts]
    known = spark.range(1).select(F.inline(F.array(*rows)))
    return known.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Every place where the whole text or one line of a document is a known licence text.

    Returns ``doc_id``, ``line`` (from 1; 0 for the whole text) and ``licence``. A text of one
    line counts once, as the whole text. Null and empty texts have none. The planner broadcasts
    ``digests`` (digest, licence) where it is small; no document is shuffled then.
    """
    lines = F.split("text", "\n")
    units = docs.select("doc_id", F.posexplode(F.when(F.size(lines) > 1, F.concat(F.array("text"), lines))
                                               .otherwise(F.array("text"))).alias("line", "_unit"))
    digested = units.select("doc_id", F.col("line").cast("int").alias("line"),
                            F.sha2(canonical(F.col("_unit")), 256).alias("digest"))
    return digested.join(digests, "digest").select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence texts in every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return find_licences(docs, licence_digests(spark, known_texts()))
