"""Licence texts and notices in documents, found by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public licence texts and the notices that stand for them, by SPDX identifier.
PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
ISC_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO "
    "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT "
    "SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
    "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
    "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS "
    "FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
    "USE OR OTHER DEALINGS IN THE SOFTWARE."
)
NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
]
NOTICES = [
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This file is licensed under {}",
    "This software is released under {}",
]
TEXTS = [
    ("MIT", MIT),
    ("MIT", f"MIT License {MIT}"),
    ("MIT", f"The MIT License {MIT}"),
    ("0BSD", f"{PERMISSION}. {ISC_DISCLAIMER}"),
    (
        "ISC",
        f"{PERMISSION}, provided that the above copyright notice and this permission notice "
        f"appear in all copies. {ISC_DISCLAIMER}",
    ),
    *((spdx, notice.format(name)) for spdx, name in NAMES for notice in NOTICES),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx, _ in NAMES),
]

END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # advice on how to apply the licence may follow

# Equivalent spellings, applied in turn to lower-cased text: copyright lines,
# item numbers and articles go, names of holders and spelling variants become
# one, punctuation becomes a space.  Line breaks matter only to the patterns
# before white space is joined.  A holder's name may hold anything but
# semicolons and double quotes, which end the search for its end.
EQUIVALENTS = [
    (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\n]*\b\d{4}\b[^\n]*$", " "),
    (r"(?m)^[^\p{L}\p{N}\n]*all rights reserved\W*$", " "),
    (r"(?m)(?:^|(?<=[.;:]\s))[ \t]*\(?\d{1,2}[.)]\s+", " "),
    (r"\s+", " "),
    (r"\bneither the names? [^;\"]*? nor the names of ", "neither holder nor names of "),
    (r"\bsoftware is provided by [^;\"]*? and contributors ", "software is provided by holders and contributors "),
    (r"\bin no event shall [^;\"]*? or contributors ", "in no event shall holder or contributors "),
    (r"\blicence", "license"),
    (r"\bsub-license", "sublicense"),
    (r"\bnon-infringement", "noninfringement"),
    (r"\band/or\b", "or"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(?:version|v\.?) ?(?=\d)", " "),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\b(?:the|gnu) ", ""),
]

# Each known text has one of these words in every spelling with its canonical
# form, so texts without them need not be brought into that form.
TELLING = r"(?i)licen[sc]e|permission|permitted|(?<![\p{L}\p{N}])cc|creative\s+commons"


def canonical(text: Column) -> Column:
    """The text as its licence digest sees it."""
    out = F.lower(text)
    for pattern, instead in EQUIVALENTS:
        out = F.regexp_replace(out, pattern, instead)
    return F.trim(out)


def full_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the stored licences, also without what follows their terms."""
    found = []
    for file in files("trendlens.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            text, spdx = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
            terms, end, _ = text.partition(END_OF_TERMS)
            found += [(spdx, text), (spdx, terms), (spdx, terms + end)]
    return found


def find_licenses(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """(doc_id, scope, part, license): known licences that a text, block or line consists of.

    ``scope`` is ``text`` for a whole text, ``block`` for a paragraph between
    blank lines and ``line`` for one line; ``part`` numbers blocks and lines
    from 0.  Blocks are listed where a text has several, and so are lines; a
    line that is a block of its own is found in both scopes.  Null and empty texts have no licence.
    ``texts`` (license, text) adds further licence texts to the known ones.
    These are a small table, so the hash join shuffles no document.
    """
    parts = F.expr(
        r"""transform(array(split(text, '\n[ \t\r]*\n')), blocks -> transform(
              array(split(text, '\n')), lines -> concat(
              array(struct('text' as scope, 0 as part, text as words)),
              if(size(blocks) > 1, transform(blocks, (b, i) ->
                 struct('block' as scope, i as part, b as words)), array()),
              if(size(lines) > 1, transform(lines, (b, i) ->
                 struct('line' as scope, i as part, b as words)), array())))[0])[0]"""
    )
    known = docs.sparkSession.createDataFrame(
        [*TEXTS, *full_texts()], "license string, words string"
    )
    if texts is not None:
        known = known.union(texts.where("text is not null").select("license", "text"))
    known = (
        known.where(canonical(F.col("words")) != "")
        .select("license", F.sha2(canonical(F.col("words")), 256).alias("digest"))
        .distinct()
    )
    possible = F.col("words").rlike(TELLING) if texts is None else F.lit(True)
    return (
        docs.where("text is not null")
        .select("doc_id", F.explode(parts).alias("p"))
        .select("doc_id", "p.scope", "p.part", "p.words")
        .where(possible)
        .select("doc_id", "scope", "part", F.sha2(canonical(F.col("words")), 256).alias("digest"))
        .join(F.broadcast(known), "digest")
        .select("doc_id", "scope", "part", "license")
    )
