"""SimHash near-duplicates, found with a hierarchical index of fingerprints in Gray order.

Distinct fingerprints are dealt out by shared masked bit patterns: two that differ in at most ``most`` bits agree on
some two of ``most + 2`` blocks of bits. Within a pattern they are sorted by Gray rank, so that neighbours share bits,
and packed into a tree whose nodes keep the bits that all fingerprints below have in common. Two subtrees are compared
only while those common bits differ in no more than ``most`` places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.arrays import add_columns, free_name
from strata.llm.components import connected_components
from strata.llm.storage import saved

SHINGLE_WORDS = 4
MOST_BITS = 4
FAN = 16
GROUP = 4096
PAIRS_AT_ONCE = 1 << 18
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half of the hashes of the text's word shingles. No words give 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n, ones = max(1, len(found) - words + 1), np.zeros(64, np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        last = min(n, first + SHINGLES_AT_ONCE)
        shingles = [b" ".join(found[i : i + words]) for i in range(first, last)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (a long that holds the 64 bits) of each whole ``text``."""
    return add_columns(docs, lambda texts: [[fingerprint(t, words) for t in texts]], {"fingerprint": (LongType(), pa.int64())})


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class _Tree:
    """Levels from the fingerprints up to one root: for each node the bits all below share, and which bits those are."""

    def __init__(self, codes: np.ndarray):
        self.levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
        while len(self.levels[-1][0]) > 1:
            bits, shared = self.levels[-1]
            starts = np.arange(0, len(bits), FAN)
            all_set = np.bitwise_and.reduceat(bits & shared, starts)
            all_clear = np.bitwise_and.reduceat(~bits & shared, starts)
            self.levels.append((all_set, all_set | all_clear))

    def close(self, most: int, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints that differ in at most ``most`` bits, but for pairs inside a subtree or between
        subtrees that ``labels``, which the caller keeps joining, already show as one component."""
        work = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while work:
            level, a, b = work.pop()
            bits, shared = self.levels[level]
            near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= most
            starts = np.arange(0, len(labels), FAN**level)
            low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            near &= (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) | (level == 0) & (labels[a] != labels[b])
            a, b = a[near], b[near]
            if level == 0:
                yield a, b
                continue
            step, below = np.arange(FAN), len(self.levels[level - 1][0])
            for first in range(0, len(a), PAIRS_AT_ONCE // FAN**2):
                part = slice(first, first + PAIRS_AT_ONCE // FAN**2)
                x = np.repeat(a[part, None] * FAN + step, FAN, 1).ravel()
                y = np.tile(b[part, None] * FAN + step, (1, FAN)).ravel()
                fit = (x <= y) & (y < below)
                work.append((level - 1, x[fit], y[fit]))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all members of the components that the pairs link the smallest label among them."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def link(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``codes`` with the one that stands for their component, where links of at most ``most`` bits
    within ``codes`` make components; those that stand for themselves are left out."""
    codes = codes[np.argsort(gray_rank(codes))]
    labels = np.arange(len(codes))
    beside = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= most)
    _join(labels, beside, beside + 1)
    for a, b in _Tree(codes).close(most, labels):
        _join(labels, a, b)
    moved = labels != np.arange(len(codes))
    return codes[moved], codes[labels[moved]]


def _links(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [link(np.asarray(codes, np.int64).view(np.uint64), most) for codes in frame["codes"]]
        a, b = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in zip(*found, strict=True))
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _masks(most: int) -> list[int]:
    edges = np.linspace(0, 64, most + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def similar_fingerprints(codes: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) that link all of the distinct longs in ``fingerprint`` that chains of near ones connect.

    A pattern shared by many fingerprints is split into groups of about GROUP, and every two of them are compared in a
    task of their own, so no pattern lands in one task and none is cut short.
    """
    patterns = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits")) for i, m in enumerate(_masks(most))])
    dealt = codes.select("fingerprint", F.inline(patterns))
    groups = dealt.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    sets = (
        dealt.join(groups, ["mask", "bits"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("mask", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("codes"))
        .where(F.size("codes") > 1)
    )
    return sets.select("codes").mapInPandas(lambda frames: _links(frames, most), "a long, b long").distinct()


def _rooted(codes: DataFrame, most: int) -> DataFrame:
    """``codes``, one row per fingerprint, with ``root``: the fingerprint that stands for its component."""
    roots = connected_components(similar_fingerprints(codes.select("fingerprint"), most))
    return codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``, the smallest id among the documents it reaches by
    links of at most ``most`` differing bits. NULL, empty and blank texts have fingerprint 0 and are linked like others.
    A NULL id is never the smallest unless all are NULL. Other columns are left out."""
    coded = saved(with_fingerprints(docs.select(F.col(id_column).alias("id"), "text"), words).drop("text"))
    rooted = _rooted(saved(coded.groupBy("fingerprint").agg(F.min("id").alias("first"))), most)
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return coded.join(members, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS, id_column: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id, NULL last.

    Rows are told apart by id and text, so ids that are NULL or stand for several texts lose no group.
    """
    unknown = F.col(id_column).isNull().alias("unknown")
    row = F.struct(unknown, F.col(id_column).alias("id"), F.xxhash64("text").alias("version"))
    coded = with_fingerprints(docs.select(row.alias("row"), "text"), words)
    rooted = _rooted(saved(coded.groupBy("fingerprint").agg(F.min("row").alias("first"))), most)
    name = free_name(docs, "row")
    first = rooted.groupBy("root").agg(F.min("first").alias(name)).select(name)
    return docs.withColumn(name, row).join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)
