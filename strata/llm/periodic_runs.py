"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as a phrase said over and over.

Every run is periodic with a Lyndon word, the smallest of its rotations, in one of two orders of the words. So the longest
Lyndon words at all places are the candidates, and each is extended to both sides as far as the text agrees with itself
one period away. Suffix trees of the text and of its reversal tell that in constant time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.arrays import add_columns
from strata.llm.suffix_tree import CommonPrefixes, SuffixTree

#: Shorter runs are ordinary speech.
SHORTEST = 12

_FIELDS = ("start", "length", "period")
_RUNS = ArrayType(StructType([StructField(name, LongType()) for name in _FIELDS]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS]))
_FACTOR = 0x9E3779B97F4A7C15


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank: there its longest Lyndon word ends. The last place is the end."""
    found, stack = np.empty(len(ranks) - 1, np.int64), []
    for at, rank in enumerate(ranks.tolist()):
        while stack and stack[-1][1] > rank:
            found[stack.pop()[0]] = at
        stack.append((at, rank))
    return found


def all_runs(symbols: list[int]) -> np.ndarray:
    """(start, length, period) of every maximal run of two periods or more, in order; symbols are numbers from 1 up."""
    n, tree = len(symbols), SuffixTree(symbols)
    ranks, lows = tree.tour()
    after, before = CommonPrefixes(ranks, lows), CommonPrefixes(*SuffixTree(symbols[::-1]).tour())
    first = np.tile(np.arange(n), 2)
    second = np.concatenate([_next_smaller(ranks), _next_smaller(tree.tour(reverse=True)[0])])
    ends, starts = second + after.lengths(first, second), first - before.lengths(n - first, n - second)
    runs = np.stack([starts, ends - starts, second - first], axis=1)
    return np.unique(runs[runs[:, 1] >= 2 * runs[:, 2]], axis=0)


def _repeated(words: list[bytes], shortest: int) -> np.ndarray:
    """Marks the words that can be in a run: all words of a run lie in groups of half its least length that occur twice."""
    group = -(-shortest // 2)
    marks = np.zeros(len(words), bool)
    if len(words) < shortest:
        return marks
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys, places = np.zeros(len(words) - group + 1, np.uint64), len(words) - group + 1
    for k in range(group):
        keys = keys * np.uint64(_FACTOR) + (codes[k : k + places] ^ (codes[k : k + places] >> np.uint64(29)))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        at = np.flatnonzero(np.isin(keys, twice))
        for k in range(group):
            marks[at + k] = True
    return marks


def find_runs(words: list[bytes], shortest: int = SHORTEST) -> list[Run]:
    """Runs of at least ``shortest`` words and two periods, by start, then period."""
    places = np.flatnonzero(_repeated(words, shortest))
    if not len(places):
        return []
    numbers: dict[bytes, int] = {}
    symbols, origin = [], []
    separator = len(places) + 1  # stands between stretches and occurs once each
    for at, place in enumerate(places.tolist()):
        if at and place != origin[-1] + 1:
            symbols.append(separator)
            origin.append(-1)
            separator += 1
        symbols.append(numbers.setdefault(words[place], len(numbers) + 1))
        origin.append(place)
    runs = all_runs(symbols)
    return sorted(Run(origin[start], length, period) for start, length, period in runs[runs[:, 1] >= shortest].tolist())


def _collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [word for word, keep in zip(words, kept.tolist(), strict=True) if keep] if runs else words


def mark_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each whole ``text`` by start, then period, and ``collapsed``, its words
    joined by one space without those that a run repeats after its first period.

    Words are split at ASCII white space, compared exactly and numbered from 0. A NULL text has no words. Rows stay as they
    are, repeats included; columns that have the name of a new one are replaced. A text's repetitive part is held in memory,
    with about 1 kB for each of its words.
    """

    def compute(texts: list[str | None]) -> list[list]:
        found, left = [], []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words, shortest)
            found.append([run._asdict() for run in runs])
            left.append(b" ".join(_collapsed(words, runs)).decode())
        return [found, left]

    return add_columns(docs, compute, {"runs": (_RUNS, _ARROW_RUNS), "collapsed": (StringType(), pa.string())})


def _listed(run: Column) -> Column:
    return F.concat(F.concat_ws(",", *(run[name] for name in _FIELDS)), F.lit("\n"))


def report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equals the first, then the one with the smaller period; NULL if
    there is none), and digests of all runs and of the collapsed text."""
    found = mark_runs(docs.select("doc_id", "text"))
    places = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    found = found.withColumn("longest", F.array_max(places))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("longest.length * 1000 div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", _listed), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
