"""Licence lookup: variants of known texts match, others don't."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import functions as F

from adlens.llm.licenses import KNOWN_TEXTS, canonical_line, license_matches

FILES = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("adlens.llm").joinpath("license_texts").iterdir()}


def test_variants_match(spark, documents):
    mit = KNOWN_TEXTS[0][1]
    varied = "The MIT text follows.\n".replace("The MIT text follows.\n", "Copyright (c) 2020 A. Nobody\n\n") + mit.upper().replace(",", " ,").replace("\n", " ")
    rows = [
        (1, mit), (2, varied), (3, mit + " And more."), (4, None), (5, ""), (6, "Copyright 2021 Someone"),
        (7, "Some prose.\nReleased under the MIT Licence\nmore\nALL RIGHTS RESERVED\nall rights reserved.\n"),
        (8, "All rights reserved."), (8, "All rights reserved."), (None, "prose " * 100_000),
    ]
    got = sorted((tuple(r) for r in license_matches(documents(rows, extra=True)).collect()), key=str)
    none = (None, [], 0)
    want = [
        (1, "MIT", [], 0), (2, "MIT", ["MIT"], 1), (3, *none), (4, *none), (5, *none), (6, *none),
        (7, None, ["MIT", "all-rights-reserved"], 3), (8, "all-rights-reserved", ["all-rights-reserved"], 1),
        (8, "all-rights-reserved", ["all-rights-reserved"], 1), (None, *none),
    ]
    assert got == sorted(want, key=str)
    assert license_matches(documents([])).collect() == []


def test_full_texts_match(spark, documents):
    def body(name):
        return FILES[name].partition("\n\n")[2]

    bsd = body("BSD-3-Clause")
    own = bsd.replace("the copyright holder nor", "Nobody Inc. nor").replace("COPYRIGHT\nHOLDER OR", "COPYRIGHT\nOWNER OR")
    assert own.count("Nobody") == 1 and "OWNER OR" in own
    texts = [(name, text) for name, text in FILES.items()] + [
        ("MIT", "MIT License\n\nCopyright Jane Doe 2020\n\n" + body("MIT")),
        ("MIT", "# The MIT License (MIT)\n\nCopyright Jane Doe\nCopyright (c) 2021 John Doe\n" + body("MIT")),
        ("BSD-3-Clause", "Copyright 2020 Nobody Inc.\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\.", " *", own)),
        ("Apache-2.0", FILES["Apache-2.0"].partition("   END OF TERMS")[0]),
        ("GPL-2.0-only", FILES["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        (None, FILES["Apache-2.0"] + "\nOne more condition."), (None, FILES["MIT"].replace("free of charge", "for a fee")),
    ]
    got = {r.doc_id: r.document_license for r in license_matches(documents([(i, t) for i, (_, t) in enumerate(texts)])).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_wrapping_removes_no_line(spark):
    """However a licence is wrapped, a line of it that begins with "copyright" stays."""
    tails = []
    for text in FILES.values():
        body = " ".join(" ".join(x for x in text.splitlines() if not re.match(r"(?i)\W*copyright\s+(\(c\)|\[)", x)).split())
        # "Copyright (C) 19yy" within a line of the advice after the terms is a copyright line itself.
        starts = re.finditer(r"(?i)(?<!\w)(copyright(?! \(c\))|(?<!copyright )\(c\))", body)
        tails += [body[m.start():m.start() + n].rpartition(" ")[0] for m in starts for n in (25, 70)]
    rows = spark.createDataFrame([(t,) for t in tails], "line string")
    assert [r.line for r in rows.where(canonical_line(F.col("line")) == "").collect()] == []
