import numpy as np

from strata.llm import licenses
from tests.llm.texts import documents, odd_texts, prose


def plain(text, notice):
    """Largest share of the notice's shingles in any stretch of the text."""
    cut = lambda t: [tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)]
    wanted, found = set(cut(notice)), cut(text)
    near = [set(found[i : i + 2 * len(wanted)]) for i in range(len(found))]
    return max((len(wanted & n) / len(wanted) for n in near), default=0)


def test_notices_are_found_as_by_comparing_every_stretch(spark):
    texts = odd_texts()
    for i, notice in enumerate(licenses.NOTICES.values()):
        texts += [notice, prose(31 + i, i) + "\n" + notice.upper() + "\n" + prose(400 + i, 9), notice.replace("under", "below")]
    gpl = licenses.NOTICES["GPL-3.0-only"]
    texts += [prose(2000, 3) + " " + gpl + " " + licenses.NOTICES["MIT"], "Very " + gpl.replace("This work", "The text")]
    rows = licenses.scan(documents(spark, texts).withColumnRenamed("source", "license")).collect()
    want = {(i, k) for i, t in enumerate(texts) for k, notice in licenses.NOTICES.items() if plain(t, notice) >= 0.8}
    assert {(r.doc_id, r.license) for r in rows} == want
    assert len(rows) == len(want) > 15


def found(spark, texts):
    rows = licenses.scan(documents(spark, texts)).collect()
    return [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))]


def test_usual_headers_and_full_texts_are_found(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    short = [("Apache-2.0", apache), ("MIT", "Licensed under the MIT License."), ("MIT", "Released under the MIT license")]
    headers = [(k, "# " + "\n# ".join(t.split(". "))) for k, t in licenses.HEADERS]
    cases = [*short, *headers, *licenses.TEXTS]
    got = found(spark, [prose(50, 1) + "\n" + t + "\n" + prose(50, 2) for _, t in cases])
    assert all(k in g for (k, _), g in zip(cases, got, strict=True))
    assert [g for (k, _), g in zip(cases, got, strict=True) if k[:3] in ("MIT", "BSD")] == [{k} for k, _ in cases if k[:3] in ("MIT", "BSD")]
    assert got[len(short) : len(short) + len(headers)] == [{k} for k, _ in headers]


def test_notices_at_the_end_are_found_whatever_stands_before(spark):
    cases = [(k, prose(n, n) + " " + licenses.NOTICES[k]) for k in ("CC-BY-4.0", "GPL-3.0-only") for n in range(20, 28)]
    assert found(spark, [t for _, t in cases]) == [{k} for k, _ in cases]


def test_bands_choose_different_shingles():
    draw = np.random.default_rng(5).integers(-(1 << 63), (1 << 63) - 1, (2000, licenses.WINDOW))
    chosen = np.stack([(draw ^ seed).argmin(1) for seed in licenses._SEEDS], 1)
    assert np.mean([len(set(c)) for c in chosen]) > 3.3  # independent choices: 3.31


def test_no_documents(spark):
    assert licenses.scan(documents(spark, [])).count() == 0
