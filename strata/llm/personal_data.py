"""Personal data in text: exact patterns, and a semi-Markov conditional random field that adds what they miss.

The field scores whole candidate spans (their length, digits, shape and the words before them), and dynamic programming
over spans of bounded length chooses boundaries and types together. It runs only on stretches that hold a digit or an @
sign, or what follows a name such as "password". It is trained by gradient ascent on its likelihood, on a bounded sample
whose spans the exact patterns label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.arrays import add_columns, free_name

KINDS = ("email", "ip", "card", "phone", "secret")
MOST_TOKENS = 12
SAMPLE_ROWS = 600
PASSAGE = 2000

Span = tuple[str, int, int]

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the first one would have begun the match itself, so the look-behind changes nothing but the time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?i:token|password|passwd|secret|api_?key)\s?[=:]\s?["']?([A-Za-z0-9_/+-]{12,})""")
_HARD = re.compile(r"[0-9@](?:[^0-9@]{0,12}[0-9@])*+")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    """Leading zeros can be any number; Python converts only so many."""
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, looked for only in the runs of address characters around @ signs."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _ADDRESS:
            start -= 1
        end = at + 1
        while end < len(text) and (text[end] in _ADDRESS or text[end] == "@"):
            end += 1
        yield from (m.span() for m in _EMAIL.finditer(text, start, end))
        done, at = end, text.find("@", end)


_ADDRESS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns by kind, then start: leftmost matches, of which those that fail their check go."""
    found: list[Span] = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


class Stretch(NamedTuple):
    """Tokens of a stretch of text, and every candidate span: its first token, the one after its last, its features."""

    tokens: list[tuple[int, int]]
    firsts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def _features(span: str, before: str, left: str, right: str, tokens: int) -> list[float]:
    digits = [c for c in span if "0" <= c <= "9"]
    letters = sum(c.isalpha() for c in span)
    n, parts = len(digits), span.split(".")
    return [
        1.0,
        tokens / MOST_TOKENS,
        span.count("@") == 1,
        span.count("@") == 1 and "." in span[span.find("@") :],
        0 < n < 8,
        8 <= n <= 15,
        16 <= n <= 19,
        n > 19,
        16 <= n <= 19 and passes_luhn("".join(digits)),
        span[0] == "+",
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 for p in parts),
        letters == 0,
        letters > 0 and n > 0 and tokens == 1 and len(span) >= 12,
        bool(re.search(r"(?i)(token|password|passwd|secret|key)\W*$", before)),
        bool(re.search(r"(?i)(phone|tel|call|fax)\W*$", before)),
        span.count("(") != span.count(")"),
        not (span[0].isalnum() or span[0] in "+("),
        not span[-1].isalnum(),
        left.isalnum() or left in "+.@-_%",
        right.isalnum() or right in "@-_",
        " " in span and letters > 0,
        "\n" in span,
    ]


def _joined(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts that the spans cover, in order."""
    start = end = 0
    for a, b in sorted(spans):
        if a > end:
            if end:
                yield start, end
            start = a
        end = max(end, b)
    if end:
        yield start, end


N_FEATURES = len(_features("1", "", " ", " ", 1))


def stretches(text: str) -> Iterator[Stretch]:
    """The parts of ``text`` near digits, @ signs and named secrets, with up to 64 characters before them. Every candidate
    span holds some of these."""
    secrets = [m.span(1) for m in _SECRET.finditer(text)]
    starts = np.array([a for a, _ in secrets] + [len(text) + 1])
    for first, last in _joined([m.span() for m in _HARD.finditer(text)] + secrets):
        start, end = first, last
        start = max(text.rfind(" ", 0, start) if start - text.rfind(" ", 0, start) < 64 else start, start - 64, 0)
        start = max(0, start - 4)
        while end < len(text) and end - last < 64 and not text[end].isspace():
            end += 1
        tokens = [t.span() for t in _TOKEN.finditer(text, start, end)]
        named = secrets[np.searchsorted(starts, start) : np.searchsorted(starts, end)]
        hard = [any("0" <= c <= "9" or c == "@" for c in text[a:b]) or any(a < y and x < b for x, y in named) for a, b in tokens]
        hard = np.cumsum([0, *hard])
        firsts, ends, features = [], [], []
        for i, (a, _) in enumerate(tokens):
            for j in range(i + 1, min(len(tokens), i + MOST_TOKENS) + 1):
                b = tokens[j - 1][1]
                if hard[j] > hard[i]:
                    firsts.append(i)
                    ends.append(j)
                    features.append(_features(text[a:b], text[max(0, a - 24) : a], text[a - 1 : a] or " ", text[b : b + 1] or " ", j - i))
        if firsts:
            yield Stretch(tokens, np.array(firsts), np.array(ends), np.array(features, float))


def _forward(part: Stretch, scores: np.ndarray) -> np.ndarray:
    """Log sum over all ways to cut the first tokens into spans and single tokens of no kind, which score 0."""
    total, by_end = np.zeros(len(part.tokens) + 1), np.searchsorted(part.ends, np.arange(len(part.tokens) + 2))
    for j in range(1, len(total)):
        own = slice(by_end[j], by_end[j + 1])
        ways = np.append((total[part.firsts[own], None] + scores[own]).ravel(), total[j - 1])
        total[j] = ways.max() + np.log(np.exp(ways - ways.max()).sum())
    return total


def _by_end(part: Stretch) -> Stretch:
    order = np.argsort(part.ends, kind="stable")
    return Stretch(part.tokens, part.firsts[order], part.ends[order], part.features[order])


def _backward(part: Stretch, scores: np.ndarray) -> np.ndarray:
    n = len(part.tokens)
    turned = Stretch(part.tokens, n - part.ends, n - part.firsts, part.features)
    order = np.argsort(turned.ends, kind="stable")
    return _forward(Stretch(part.tokens, turned.firsts[order], turned.ends[order], part.features), scores[order])[::-1]


def decode(part: Stretch, weights: np.ndarray) -> list[Span]:
    """The best cut of the stretch: its spans with their kinds."""
    part = _by_end(part)
    scores = part.features @ weights
    kinds, scores = scores.argmax(1), scores.max(1)
    best, came = np.zeros(len(part.tokens) + 1), np.full(len(part.tokens) + 1, -1)
    by_end = np.searchsorted(part.ends, np.arange(len(part.tokens) + 2))
    for j in range(1, len(best)):
        best[j] = best[j - 1]
        if by_end[j] < by_end[j + 1]:
            ways = best[part.firsts[by_end[j] : by_end[j + 1]]] + scores[by_end[j] : by_end[j + 1]]
            if ways.max() > best[j]:
                best[j], came[j] = ways.max(), by_end[j] + ways.argmax()
    found, j = [], len(best) - 1
    while j > 0:
        k = came[j]
        if k >= 0:
            found.append((KINDS[kinds[k]], part.tokens[part.firsts[k]][0], part.tokens[j - 1][1]))
        j = j - 1 if k < 0 else part.firsts[k]
    return found[::-1]


def train(texts: list[str], steps: int = 60, rate: float = 0.3, ridge: float = 1e-3) -> np.ndarray:
    """Weights by feature and kind, from texts labelled by the exact patterns and by secrets after their names."""
    parts, gold = [], []
    for text in texts:
        labels = {(a, b): kind for kind, a, b in exact_spans(text)} | {m.span(1): "secret" for m in _SECRET.finditer(text)}
        for part in map(_by_end, stretches(text)):
            ends = zip(part.firsts, part.ends, strict=True)
            kinds = [labels.get((part.tokens[i][0], part.tokens[j - 1][1])) for i, j in ends]
            inside = [s for s in labels if part.tokens[0][0] < s[1] and s[0] < part.tokens[-1][1]]
            if len(inside) == sum(k is not None for k in kinds):  # else a label doesn't fit the tokens
                parts.append(part)
                gold.append(np.array([[k == name for name in KINDS] for k in kinds], float))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -1
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = -ridge * weights * max(1, len(parts))
        for part, labels in zip(parts, gold, strict=True):
            scores = part.features @ weights
            before, after = _forward(part, scores), _backward(part, scores)
            chance = np.exp(before[part.firsts, None] + scores + after[part.ends, None] - before[-1])
            slope += part.features.T @ (labels - chance)
        slope /= max(1, len(parts))
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def training_texts(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[str]:
    """At most ``rows`` different passages that hold a digit, an @ sign or a named secret, drawn by a hash of their words.

    All texts are cut into passages of PASSAGE characters, so long ones are drawn from as much as others.
    """
    passages = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("text"))
    some = passages.where(F.col("text").rlike("[0-9@]|(?i:token|password|passwd|secret|api_?key) ?[=:]")).distinct()
    return [r.text for r in some.orderBy(F.xxhash64("text"), "text").limit(rows).collect()]


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Exact spans, and those with the field's own added where they overlap none; both by kind, then start."""
    exact = exact_spans(text)
    taken = sorted((a, b) for _, a, b in exact)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    added = []
    for part in stretches(text):
        for kind, a, b in decode(part, weights):
            before = np.searchsorted(starts, b)
            if (not before or reach[before - 1] <= a) and (not added or added[-1][2] <= a):
                added.append((kind, a, b))
    return exact, sorted(exact + added, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``exact`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive, of each whole
    ``text``. NULL and empty texts have none. Columns that have these names are replaced."""

    def compute(texts: list[str | None]) -> list[list]:
        found = [all_spans(t or "", weights) for t in texts]
        return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found] for k in (0, 1)]

    return add_columns(docs, compute, {"exact": (_SPANS, _ARROW_SPANS), "spans": (_SPANS, _ARROW_SPANS)})


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<EMAIL>``. NULL texts stay NULL."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, end = [], 0
        for kind, a, b in sorted(all_spans(text, weights)[1], key=lambda s: s[1:]):
            if b > end:
                parts += [text[end:a], f"<{kind.upper()}>"]
                end = b
        return "".join(parts) + text[end:]

    order = docs.columns
    original = free_name(docs, "original")
    cleaned = add_columns(docs.withColumn(original, F.col("text")), lambda t: [[clean(x) for x in t]], {"text": (StringType(), pa.string())}, original)
    return cleaned.select(order)
