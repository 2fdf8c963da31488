"""The toxicity and quality models against plain loops over words, and on odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import quality_classifier, toxicity
from strata.llm.arrays import PIECE_BYTES, Hasher
from tests.llm.texts import documents, odd_texts, prose

BAD = "grub snarl vex".split()  # stand-ins for insults
GOOD = "river stone light quiet garden moon".split()


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def sample(spark):
    rows = [(f"{prose(20, i, GOOD)} {' '.join(BAD[: i % 4]) if toxic else ''}", int(toxic)) for i in range(240) for toxic in [i % 3 == 0 and i % 4 > 0]]
    return labelled(spark, [*rows, (None, 0), ("", 0)])


def code(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return int(Hasher(data).spans(np.array([0]), np.array([len(data)]))[0])


def test_severity_matches_a_plain_loop(spark):
    model = toxicity.train(sample(spark))
    weights = dict(zip(model.words.tolist(), model.weights.tolist(), strict=True))
    assert {code(w) for w in BAD} <= set(weights) and list(model.thresholds) == sorted(model.thresholds)
    long = prose(PIECE_BYTES // 4, 3, GOOD)
    texts = [*odd_texts(), "Grub river", "GRUB snarl-vex vex", f"vex {long} vex grub", f"{long} river", prose(9, 8, GOOD)]
    docs = documents(spark, texts).selectExpr("*", "1 AS grade")
    rows = toxicity.score(docs.union(docs.where("doc_id = 5")), model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        odds = sum(weights.get(code(w), 0) for w in set(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowered)))
        above = [1 / (1 + math.exp(t - odds)) for t in model.thresholds]
        chances = [a - b for a, b in zip([1, *above], [*above, 0], strict=True)]
        assert r.expected_severity == pytest.approx(sum(above)) and r.toxic_probability == pytest.approx(above[0])
        assert r.expected_severity == pytest.approx(sum(k * c for k, c in enumerate(chances)))
        assert r.grade == int(np.argmax(chances))
    severity = {r.doc_id: r.expected_severity for r in rows}
    n = len(odd_texts())
    assert severity[n + 4] < severity[n] < severity[n + 1] and severity[n + 3] < 0.5 < severity[n + 2]


def plain_features(text):
    """Hashed rows of a text's features, taken from a text that holds nothing else."""
    return Counter(row for piece in quality_classifier.pieces([text]) for rows, _ in quality_classifier.features(piece) for row in rows.tolist())


def test_quality_matches_a_plain_loop_and_learns(spark):
    rows = [(prose(30, i, GOOD if i % 2 else BAD + GOOD[:2]), i % 2) for i in range(200)]
    model = quality_classifier.train(labelled(spark, rows))
    weights, constant = model
    texts = [*odd_texts(), prose(30, 900, GOOD), prose(30, 901, BAD + GOOD[:2]), prose(PIECE_BYTES // 5, 4, GOOD) + " end"]
    docs = documents(spark, texts).selectExpr("*", "'x' AS score")
    got = quality_classifier.score(docs.union(docs.where("doc_id = 5")), model).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        held = plain_features(texts[r.doc_id])
        mean = sum(float(weights[row]) * n for row, n in held.items()) / max(1, held.total())
        assert r.score == pytest.approx(1 / (1 + math.exp(-mean - constant)), abs=1e-6)
    scores = {r.doc_id: r.score for r in got}
    assert scores[len(texts) - 3] > 0.7 > 0.3 > scores[len(texts) - 2]


def test_models_without_labels_and_without_documents(spark):
    empty = labelled(spark, [])
    for module in (toxicity, quality_classifier):
        model = module.train(empty)
        assert module.score(documents(spark, []), model).count() == 0
        assert module.score(documents(spark, ["a b", None]), model).count() == 2
