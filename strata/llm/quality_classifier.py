"""Supervised subword embeddings for document quality, trained by stochastic gradient descent in numpy.

A document is the mean of learned vectors of its words and its character n-grams, hashed into a fixed number of rows; a
softmax layer turns the mean into the probability that the document is good. The model is linear in the mean, so for
scoring each hashed row shrinks to one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from strata.llm.arrays import IS_SPACE, Hasher, Piece, add_columns, pieces, sums_by_text, word_spans

BUCKETS = 1 << 18
SIZES = (3, 5)
REPEATED = 0
SAMPLE_ROWS = 4000
GOOD_FROM = 0.7


def features(piece: Piece) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed rows and positions: words, words that repeat the one before (one row for all), and n-grams within a word
    and the white space beside it. None reaches from one text into the next."""
    hashed = Hasher(piece.data)
    starts, ends = word_spans(piece.data)
    words = hashed.spans(starts, ends)
    yield _row(words), starts
    text = np.searchsorted(piece.ends, starts, "right")
    again = starts[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])]
    yield np.full(len(again), REPEATED), again
    spaces = np.concatenate([[0], np.cumsum(IS_SPACE[piece.data])])
    ending = np.zeros(len(piece.data), bool)
    ending[piece.ends - 1] = True
    for n in SIZES:
        first = np.arange(max(0, len(piece.data) - n + 1))
        whole = first[(spaces[first + n - 1] == spaces[first + 1]) & ~ending[first]]
        yield _row(hashed.windows(n)[whole] + np.uint64(n)), whole


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            rows = np.concatenate([f for piece in pieces([text]) for f, _ in features(piece)])
            rows, counts = np.unique(rows, return_counts=True)
            yield pd.DataFrame({"label": [label], "features": [rows.astype(np.int32)], "counts": [counts.astype(np.float32)]})


def train(sample: DataFrame, dimensions: int = 8, epochs: int = 5, rate: float = 1.0, seed: int = 3) -> tuple[np.ndarray, float]:
    """Fits the model on ``sample`` (text, label 0 or 1), a bounded number of rows. Returns a number for each hashed row
    and a constant: their mean over a document's features plus the constant is its log odds of being good."""
    docs = sample.mapInPandas(_counted, "label int, features array<int>, counts array<float>").toArrow()
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions))
    output, constant = np.zeros((2, dimensions)), np.zeros(2)
    columns = docs["label"].to_pylist(), *([x.values.to_numpy() for x in docs[c]] for c in ("features", "counts"))
    rows = sorted(zip(*columns, strict=True), key=lambda r: (r[0], len(r[1]), r[1].tobytes()))
    steps = epochs * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = draw.permutation(len(rows))
        label, ids, counts = rows[order[step % len(rows)]]
        share = counts / max(1.0, counts.sum())
        mean = share @ vectors[ids]
        odds = output @ mean + constant
        slope = np.exp(odds - odds.max())
        slope /= slope.sum()
        slope[int(label)] -= 1
        slope *= rate * (1 - step / steps)
        back = slope @ output
        output -= np.outer(slope, mean)
        constant -= 0.1 * slope
        vectors[ids] -= np.outer(share, back)
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(constant[1] - constant[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole ``text`` is good. A NULL or empty text gets the model's constant.

    A column that already has the name ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> list[np.ndarray]:
        weights, constant = shared.value
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for piece in pieces(texts):
            for rows, positions in features(piece):
                np.add.at(total, piece.owners, sums_by_text(weights[rows], positions, piece))
                np.add.at(count, piece.owners, sums_by_text(np.ones(len(rows)), positions, piece))
        return [1 / (1 + np.exp(-(total / np.maximum(count, 1) + constant)))]

    return add_columns(docs, compute, {score_column: (DoubleType(), pa.float64())})
