"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

P(grade <= k) = 1 / (1 + exp(w.x - t[k])): one weight vector shared by all ordered thresholds. Features are the words
that labelled toxic documents use significantly more or less often than others, each present or not.

Labels only say toxic or not. Grades are made of them: 0 for clean documents, else how many different words typical of
toxic documents the text holds, up to the highest grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType

from strata.llm.arrays import IS_PLAIN, Hasher, add_columns, pieces, word_spans

GRADES = 4
SAMPLE_ROWS = 20_000
MOST_FEATURES = 2048


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray


def _words(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of lower-cased words, and the text each is in."""
    for piece in pieces(texts, lower=True):
        starts, ends = word_spans(piece.data, IS_PLAIN)
        yield Hasher(piece.data).spans(starts, ends), piece.owners[np.searchsorted(piece.ends, starts, "right")]


def _distinct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            words = np.unique(np.concatenate([w for w, _ in _words([text])]))
            yield pd.DataFrame({"label": [label], "words": [words.view(np.int64)]})


def train(sample: DataFrame, steps: int = 400, rate: float = 0.5, least: float = 4.0) -> Model:
    """Fits the model on ``sample`` (text, label 0 or 1), a bounded number of rows.

    ``least`` is the surprise, in standard deviations, from which a word's share of toxic documents makes it a feature.
    """
    docs = sample.mapInPandas(_distinct, "label int, words array<bigint>").toArrow()
    toxic = docs["label"].to_numpy() == 1
    held = [x.values.to_numpy().view(np.uint64) for x in docs["words"]]
    lengths = [len(x) for x in held]
    doc = np.repeat(np.arange(len(held)), lengths)
    found, word = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_inverse=True)
    inside, holders = np.bincount(word, toxic[doc], len(found)), np.bincount(word, minlength=len(found))
    score = _surprise(inside, holders, toxic.sum() / max(1, len(toxic)))
    chosen = np.sort(np.argsort(-np.abs(score), kind="stable")[:MOST_FEATURES])
    chosen = chosen[np.abs(score[chosen]) >= least]
    typical = score >= least
    grade = np.where(toxic, np.clip(np.bincount(doc, typical[word], len(held)), 1, GRADES - 1), 0).astype(int)
    at = np.searchsorted(chosen, word)
    known = (at < len(chosen)) & (chosen[np.minimum(at, max(0, len(chosen) - 1))] == word) if len(chosen) else np.zeros(len(word), bool)
    weights, thresholds = _fit(doc[known], at[known], grade, len(chosen), steps, rate)
    return Model(found[chosen], weights, thresholds)


def _surprise(inside: np.ndarray, holders: np.ndarray, share: float) -> np.ndarray:
    """Signed root of the log likelihood ratio of a word being in ``inside`` toxic documents out of ``holders``."""
    found = inside / np.maximum(holders, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(found * np.log(found / share)) + np.nan_to_num((1 - found) * np.log((1 - found) / (1 - share)))
    return np.sign(found - share) * np.sqrt(2 * holders * np.maximum(np.nan_to_num(ratio), 0))


def _fit(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray, n: int, steps: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Adam on the mean negative log likelihood with a small ridge; thresholds stay ordered as sums of exponentials."""
    weights, first, gaps = np.zeros(n), np.ones(1) * 2.0, np.zeros(GRADES - 2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, first, gaps)]
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        odds = np.bincount(doc, weights[feature], len(grade))
        below = 1 / (1 + np.exp(np.clip(odds[:, None] - thresholds, -30, 30)))
        bounds = np.hstack([np.zeros((len(grade), 1)), below, np.ones((len(grade), 1))])
        slopes = bounds * (1 - bounds)
        chance = np.maximum(bounds[rows, grade + 1] - bounds[rows, grade], 1e-12)
        up, down = slopes[rows, grade + 1] / chance, slopes[rows, grade] / chance
        by_threshold = np.bincount(grade, down, GRADES)[1:] - np.bincount(grade, up, GRADES)[:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = [np.bincount(feature, (up - down)[doc], n), later[:1], later[1:] * np.exp(gaps)]
        for p, g, (m, v) in zip((weights, first, gaps), slope, moments, strict=True):
            g = g / max(1, len(grade)) + 1e-5 * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``expected_severity`` (0 to GRADES - 1), ``toxic_probability`` (of any grade above 0) and ``grade``,
    the likeliest. A NULL or empty text has no features. Columns that have these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> list[np.ndarray]:
        words, weights, thresholds = shared.value
        odds = np.zeros(len(texts))
        if len(words):
            pairs = [np.zeros(0, np.int64)]
            for hashes, owners in _words(texts):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[at] == hashes
                pairs.append(np.unique(owners[known] * len(words) + at[known]))
            held = np.unique(np.concatenate(pairs))  # a word counts once, also in a text of several pieces
            np.add.at(odds, held // len(words), weights[held % len(words)])
        above = 1 / (1 + np.exp(np.clip(thresholds - odds[:, None], -30, 30)))
        chances = -np.diff(np.hstack([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))]))
        return [above.sum(1), above[:, 0], chances.argmax(1)]

    double = (DoubleType(), pa.float64())
    new = {"expected_severity": double, "toxic_probability": double, "grade": (LongType(), pa.int64())}
    return add_columns(docs, compute, new)
