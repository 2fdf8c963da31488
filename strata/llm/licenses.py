"""License scan: min-hash bands over overlapping text windows retrieve notices, exact shingle containment confirms them.

Text and notices are cut into shingles of five words. A notice of WINDOW shingles or more is retrieved by windows of that
size: the notice's against every second, half-overlapping one of the document, and its last. Two windows with a share J
of common shingles meet in one of BANDS one-row bands with probability 1 - (1 - J) ** BANDS or more: 0.998 at J = 0.8, and
an unchanged notice always. Shorter notices are retrieved by windows of one shingle, for which all bands agree. Of a long
license text, RUNS stretches spread over it are looked up, of which one is enough.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.decontaminate import normal_words
from strata.llm.storage import saved
from strata.llm.words import whole_text

SHINGLE_WORDS = 5
WINDOW = 8
BANDS = 4
LEAST = 0.8
STEP = WINDOW // 2
RUNS = 32

#: Notices as they stand at the head or foot of texts, with SPDX identifiers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program "
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)


def _gnu(name: str, version: str) -> str:
    return _GNU.format(name=name, version=version)


#: Other usual wordings, and the headers that the licenses themselves recommend for source files.
HEADERS = [
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "Licensed under the terms of the MIT License"),
    ("GPL-2.0-or-later", _gnu("General Public License", "2")),
    ("GPL-3.0-or-later", _gnu("General Public License", "3")),
    ("LGPL-2.1-or-later", _gnu("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _gnu("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", _gnu("Affero General Public License", "3")),
]

#: Full license texts, in files named by SPDX identifier.
TEXTS = [(f.stem, f.read_text()) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]

TEMPLATES = [*NOTICES.items(), *HEADERS, *TEXTS]

#: The first two bits differ, so that each band prefers other shingles.
_SEEDS = (0x05A308D313198A2E, 0x4370734424385F31, -0x5BC0957A7774F72D, -0x2CECE675D1FC8F8C)[:BANDS]


def _shingles(words: str) -> Column:
    """Hashes of all runs of SHINGLE_WORDS words."""
    last = F.size(words) - SHINGLE_WORDS
    made = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(last >= 0, made).otherwise(F.array().cast("array<bigint>"))


def _single(shingles: str) -> Column:
    return F.transform(shingles, lambda h, i: F.struct(F.lit(-1).alias("band"), h.alias("least"), i.alias("at")))


def _banded(shingles: str, starts: Column) -> Column:
    """For the windows at ``starts``: the least hash under each band's seed. Fewer than WINDOW shingles are one window."""

    def least(i: Column) -> Column:
        near = F.slice(shingles, i + 1, WINDOW)
        return F.array(*[_band(near, i, band) for band in range(BANDS)])

    return F.when(F.size(shingles) > 0, F.flatten(F.transform(starts, least))).otherwise(F.slice(_single(shingles), 1, 0))


def _last(shingles: str) -> Column:
    return F.greatest(F.size(shingles) - WINDOW, F.lit(0))


def _text_starts(shingles: str) -> Column:
    """Every STEP shingles, and the last window."""
    return F.concat(F.sequence(F.lit(0), _last(shingles), F.lit(STEP)), F.array(_last(shingles)))


def _notice_starts(shingles: str) -> Column:
    """RUNS stretches of STEP neighbouring windows, one of which a text's windows meet; all windows of short notices."""
    apart = F.greatest(F.floor(_last(shingles) / RUNS).cast("int"), F.lit(STEP))
    return F.filter(F.sequence(F.lit(0), _last(shingles)), lambda i: F.pmod(i, apart) < STEP)


def _band(near: Column, i: Column, band: int) -> Column:
    mixed = F.transform(near, lambda h: h.bitwiseXOR(F.lit(_SEEDS[band])))
    return F.struct(F.lit(band).alias("band"), F.array_min(mixed).alias("least"), i.alias("at"))


def scan(
    docs: DataFrame, notices: list[tuple[str, str]] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document and license found: id, ``license``, ``places`` (sorted word offsets near which it stands) and
    ``containment``, the largest share of a notice's shingles found in one place, LEAST or more.

    Words are runs of letters and digits, and A-Z is lower-cased. Where notices of several licenses fit one place, the
    best fit counts. NULL, empty and short texts hold no notice. Rows that repeat give one row. Other columns are left
    out. ``notices``, pairs of license and wording, is a stated list, small enough to send to every task.
    """
    spark = docs.sparkSession
    wordings = spark.createDataFrame([(n, *pair) for n, pair in enumerate(notices)], "notice int, license string, wording string")
    cut = saved(wordings.select("notice", "license", normal_words(F.col("wording")).alias("words")))
    templates = saved(cut.select("notice", "license", _shingles("words").alias("run"))).where(F.size("run") > 0)
    keys = F.when(F.size("run") >= WINDOW, _banded("run", _notice_starts("run"))).otherwise(_single("run"))
    retrieving = templates.select("notice", F.inline(keys)).select("notice", "band", "least").distinct()
    wanted = templates.select("license", F.array_distinct("run").alias("wanted"), F.size("run").alias("length"))
    alike = F.size(F.array_intersect("run", "wanted")) >= F.size(F.array_distinct("run")) / 2
    rivals = saved(templates.drop("license").crossJoin(wanted).where(alike).select("notice", *wanted.columns))  # of each notice, and itself
    texts = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(whole_text(F.col(text_column))).alias("version"), normal_words(F.col(text_column)).alias("words")
    )
    hashed = texts.select("id", "version", _shingles("words").alias("shingles"))
    windows = hashed.select(
        "id", "version", "shingles", F.inline(F.concat(_single("shingles"), _banded("shingles", _text_starts("shingles"))))
    )
    first = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    around = F.slice("shingles", first + 1, 2 * F.col("length") + WINDOW)
    share = F.size(F.array_intersect("wanted", around)) / F.size("wanted")
    fits = F.collect_set(F.struct("containment", "license"))
    return (
        windows.join(F.broadcast(retrieving), ["band", "least"])
        .join(F.broadcast(rivals), "notice")
        .select("id", "version", "license", "at", share.alias("containment"))
        .where(F.col("containment") >= LEAST)
        .groupBy("id", "version", "at")
        .agg(fits.alias("fits"), F.max("containment").alias("best"))
        .select("id", "version", "at", F.inline(F.filter("fits", lambda f: f["containment"] == F.col("best"))))
        .groupBy("id", "version", "license")
        .agg(F.array_sort(F.collect_set("at")).alias("places"), F.max("containment").alias("containment"))
        .select(F.col("id").alias(id_column), "license", "places", "containment")
    )
