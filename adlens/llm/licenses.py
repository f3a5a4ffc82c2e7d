"""Licence texts found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright
line and a few spellings. A canonical form without those differences is hashed,
and the hash is looked up among the digests of known texts. That is one join
with a short list, however large the corpus and the texts are.

Two kinds of text are looked up: whole documents, and single lines, since
notices of one sentence stand inside other texts.

The full texts are the files of ``license_texts``, named by SPDX identifier: a
title, an empty line, and the text. A licence is found with or without its title.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import id_and_text

#: Spellings that count as one, each with the one that stands for it; parts of longer words count too.
SAME_SPELLINGS = {
    "licence": "license", "organisation": "organization", "merchantibility": "merchantability",
    "noninfringement": "non infringement", "acknowledgement": "acknowledgment", "favour": "favor", "https": "http",
}

#: Parts of canonical texts that differ between copies of one licence, each with what stands for it: names
#: of holders, addresses of the Free Software Foundation, and names that later printings changed.
VARIABLE_PARTS = {
    r"neither the names? of .{1,200}? nor the names of (?:its|their|any|the) contributors": "neither the name of the holder nor the names of its contributors",
    r"provided by .{1,200}? as is and any express": "provided by the holder as is and any express",
    r"in no event shall .{1,200}? be liable": "in no event shall the holder be liable",
    r"as is and .{1,100}? disclaims? all warranties": "as is and the author disclaims all warranties",
    r"\b(?:51 franklin st|59 temple place|675 mass ave).{1,60}? usa\b ?|\bhttp fsf org ": "",
    r"\bgnu library general\b": "gnu lesser general",
    r"\bphilosophy why not lgpl\b": "licenses why not lgpl",
    r"\bmoe ghoul\b": "ty coon",
}

#: Titles that copies of short licences bear besides the one in their file.
OTHER_TITLES = {
    "MIT": ["MIT", "Expat License"],
    "ISC": ["ISC"],
    "0BSD": ["BSD Zero Clause License", "0BSD"],
    "BSD-2-Clause": ["BSD License", "Simplified BSD License", "2-Clause BSD License", "BSD-2-Clause", "BSD 2-Clause"],
    "BSD-3-Clause": ["BSD License", "New BSD License", "Modified BSD License", "3-Clause BSD License", "BSD-3-Clause", "BSD 3-Clause"],
}

#: One-sentence notices, by SPDX identifier where there is one.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]


def license_variants(name: str, content: str) -> Iterator[str]:
    """The forms in which a licence is handed on, the bare text first; ``content`` is that of its file.

    Long licences come with or without their title and the advice after their
    terms. Short ones come under several titles, with "All rights reserved"
    before them, and with or without numbers before their conditions.
    """
    title, _, body = content.partition("\n\n")
    if len(body) > 3000:
        terms, end, _ = body.partition("END OF TERMS AND CONDITIONS")
        for text in dict.fromkeys((body, terms + end, terms)):
            yield from (text, f"{title}\n{text}")
        return
    titles = [title, *OTHER_TITLES.get(name, [])]
    titles = ["", "License", *titles, *(f"The {t}" for t in titles), f"{title} ({name})", f"The {title} ({name})"]
    for text in dict.fromkeys((body, re.sub(r"(?m)^\s*\d\. ", "", body))):
        for reserved in ("", "All rights reserved.\n"):
            yield from (f"{t}\n{reserved}{text}".lstrip("\n") for t in titles)


def full_texts() -> list[tuple[str, str]]:
    """All variants of the licences in ``license_texts``, by SPDX identifier, that of MIT first."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("adlens.llm").joinpath("license_texts").iterdir()}
    return [(name, text) for name in sorted(found, key=lambda n: (n != "MIT", n)) for text in license_variants(name, found[name])]


#: Well-known licence texts and notices.
KNOWN_TEXTS: list[tuple[str, str]] = full_texts() + NOTICES

# Lines of licence texts may begin with "copyright" too. These words follow it there, but name no holder.
_NO_HOLDER = (
    r"(?:and|or|on|in|of|to|for|if|is|are|as|holders?|owners?|ownership|notices?|disclaimers?|interests?|laws?|licenses?|licences?"
    r"|resulting|treaty|permissions?|statements?|rights?|doctrines|including|protection|the(?: software| library| program|\s*$))(?![\p{L}\p{N}])"
)
_COPYRIGHT = (
    r"^[^\p{L}\p{N}]*(?:(?:copyright|\(c\))\s*(?:\(c\)|©|\d|by\b)|©|\(c\)\s.*\b(?:19|20)\d\d\W*$"
    rf"|copyright[\s:]++(?!{_NO_HOLDER})[\p{{L}}<\[{{]).*$"
)


def canonical_line(line: Column) -> Column:
    """A line's words, single spaced, in standing spellings; empty for a copyright line."""
    low = F.regexp_replace(F.lower(line), _COPYRIGHT, "")
    words = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))
    for spelling, standing in SAME_SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(standing))
    return words


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text that aren't empty."""
    return F.filter(F.transform(F.split(text, r"\r\n|\r|\n"), canonical_line), lambda x: x != "")


def standing_parts(text: Column) -> Column:
    """A canonical text with standing words for the parts that vary between copies of a licence."""
    fixed = text
    for part, name in VARIABLE_PARTS.items():
        fixed = F.regexp_replace(fixed, part, name)
    # Only texts that disclaim warranties or name the foundation have such parts.
    return F.when(text.contains("as is") | text.contains("free software foundation"), fixed).otherwise(text)


def license_matches(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``(doc_id, document_license, line_licenses, n_license_lines)`` for every row of ``docs(doc_id, text)``.

    ``document_license`` names the known text that the whole document is, null
    if it is none. ``line_licenses`` lists, sorted, the known texts that single
    lines are, and ``n_license_lines`` counts those lines. Null and empty texts
    match nothing; a copyright line adds nothing to a text.
    """
    def digests_of(texts: Column) -> Column:
        return F.transform(texts, lambda x: F.sha2(standing_parts(x), 256))

    def whole_text(lines: Column) -> Column:
        return F.array(F.array_join(lines, " "))

    texts = docs.sparkSession.createDataFrame(known, "license string, text string")
    digests = texts.groupBy(digests_of(whole_text(canonical_lines(F.col("text"))))[0].alias("digest")).agg(F.min("license").alias("license"))
    rows = id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", canonical_lines(F.col("text")).alias("lines"))
    # First the whole document, then its lines.
    parts = rows.select(
        "row", "doc_id",
        F.posexplode(digests_of(F.concat(whole_text(F.col("lines")), F.col("lines")))).alias("place", "digest"),
    )
    # The known texts are the argument's, a short list by design. A document's parts are summed up before they move.
    found = parts.join(F.broadcast(digests), "digest", "left")
    whole, line = F.when(F.col("place") == 0, F.col("license")), F.when(F.col("place") > 0, F.col("license"))
    return found.groupBy("row", "doc_id").agg(
        F.max(whole).alias("document_license"), F.array_sort(F.collect_set(line)).alias("line_licenses"),
        F.count(line).alias("n_license_lines"),
    ).drop("row")
