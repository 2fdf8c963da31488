"""Language-model scores by context-tree weighting over bytes, beside an add-one word model.

Each byte is coded as eight binary choices. A choice has one Krichevsky-Trofimov estimator for every context depth from
0 to DEPTH bytes, and the tree mixes them: each node weighs its own estimate against that of its children by how well
either codes the whole training text. All contexts of the corpus are kept, so the tree grows with it. Sorted by their
nearest bytes, the contexts below any node stand together; tasks make whole subtrees of them, and the few nodes above those
are made from their sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import IS_SPACE, PIECE_BYTES, Hasher, pieces, sums_by_text, word_spans
from strata.llm.storage import saved

DEPTH = 5
#: Subtrees below contexts of so many bytes are made by one task each.
ROOT = 3
#: Cells that a task works on at once, if no single subtree has more.
CELLS = 1 << 19
#: Words (and cells) are sent to all tasks if they make up at least this share of all training words (or bytes), so that
#: at most so many of either exist.
SENT = 1 << 23

_BELOW_ROOT = 8 * (DEPTH - ROOT + 1)
_AS_CONTEXT = np.arange(256)
_AS_CONTEXT[IS_SPACE] = 32


def cells(text: str | None) -> Iterator[np.ndarray]:
    """For every byte of the lower-cased text and its end (a zero byte), one number: the DEPTH bytes before it, the nearest
    one highest, and the byte itself lowest. Before the text stand spaces, and any white space counts as one."""
    data = b" " * DEPTH + (text or "").encode().lower() + b"\0"
    for first in range(DEPTH, len(data), PIECE_BYTES):
        part = np.frombuffer(data[first - DEPTH : first + PIECE_BYTES], np.uint8)
        before, cell = _AS_CONTEXT[part], part[DEPTH:].astype(np.int64)
        for back in range(1, DEPTH + 1):
            cell |= before[DEPTH - back : len(part) - back] << 8 * (DEPTH + 1 - back)
        yield cell


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words, from 0 up. The keys of cells are below 0."""
    return (Hasher(data).spans(starts, ends) >> np.uint64(1)).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each once, with the sums of their counts. Fast for keys that are sorted already."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class _Tally:
    """Counts of numbers, merged from time to time so that they take little room."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), {True: [], False: []}, 0

    def add(self, keys: np.ndarray, learnt: bool) -> None:
        """Those that are not ``learnt`` count as 0."""
        self.waiting[learnt].append(keys)
        self.size += len(keys)

    def merge(self) -> None:
        found = [(k, n * learnt) for learnt, parts in self.waiting.items() if parts for k, n in [np.unique(np.concatenate(parts), return_counts=True)]]
        self.keys, self.counts = _merged([self.keys, *(k for k, _ in found)], [self.counts, *(n for _, n in found)])
        self.waiting, self.size = {True: [], False: []}, 0


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words and cells in the texts to learn from; cells of the other texts come with a count of 0."""
    tally = _Tally()
    for frame in frames:
        for piece in pieces(frame["text"][frame["learnt"]], lower=True):
            tally.add(_word_keys(piece.data, *word_spans(piece.data)), True)
        for text, learnt in zip(frame["text"], frame["learnt"], strict=True):
            for part in cells(text):
                tally.add(-1 - part, bool(learnt))
                if tally.size > 4 * PIECE_BYTES:
                    tally.merge()
                if len(tally.keys) > 4 * PIECE_BYTES:
                    yield pd.DataFrame({"key": tally.keys, "n": tally.counts})
                    tally = _Tally()
    tally.merge()
    yield pd.DataFrame({"key": tally.keys, "n": tally.counts})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven places further up."""
    z, product = x + 7, np.prod([x + k for k in range(7)], axis=0)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(product)


class Level:
    """All nodes of one context depth, each for one binary choice: the context and, as lowest byte, the choices made before.

    ``children`` are the nodes one byte deeper, in any order and with repeats; the deepest nodes have none.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.nodes, self.own_index = np.unique(nodes, return_inverse=True)
        self.zeros, self.ones = self._sums(zeros), self._sums(ones)
        seen = self.zeros + self.ones
        #: Krichevsky-Trofimov estimate of all choices seen, as a log probability, and the chance that the next one is a one.
        own = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5) - np.log(np.pi) - _log_gamma(seen + 1)
        own[seen == 0] = 0
        self.chance = np.where(seen > 0, (self.ones + 0.5) / (seen + 1), np.nan)
        if below is None:
            self.mixed, self.share = own, np.ones(len(own))
        else:
            below = self._sums(below)
            self.mixed, self.share = np.logaddexp(own, below) - np.log(2), 1 / (1 + np.exp(np.minimum(below - own, 700)))

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.own_index, values, len(self.nodes))

    def above(self) -> Level:
        """The contexts that are one byte shorter."""
        return Level(_shorter(self.nodes), self.zeros, self.ones, self.mixed)


def _shorter(nodes: np.ndarray) -> np.ndarray:
    return (nodes >> 16) << 8 | nodes & 255


class Path(NamedTuple):
    """What the depths down to some level say of the next choice: the mix so far, the weight left for deeper ones, and the
    estimate of the deepest context that was seen."""

    mix: np.ndarray
    rest: np.ndarray
    known: np.ndarray

    def down(self, level: Level, parents: np.ndarray) -> Path:
        mix, rest, known = (x[parents] for x in self)
        chance = np.where(np.isnan(level.chance), known, level.chance)
        return Path(mix + rest * level.share * chance, rest * (1 - level.share), chance)


_START = Path(np.zeros(1), np.ones(1), np.full(1, 0.5))


def _subtree(cells: np.ndarray, n: np.ndarray) -> list[Level]:
    """Levels from ROOT bytes down to DEPTH for sorted cells that hold whole contexts of ROOT bytes. The last level's
    ``own_index`` has the eight choices of every cell, one after the other."""
    symbols = cells & 255
    nodes = np.concatenate([cells - symbols + (symbols + 256 >> 8 - k) for k in range(8)])
    ones = np.concatenate([n * (symbols >> 7 - k & 1) for k in range(8)])
    levels = [Level(nodes, np.tile(n, 8) - ones, ones, None)]
    for _ in range(DEPTH - ROOT):
        levels.insert(0, levels[0].above())
    return levels


def _whole_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted cells and their counts in portions that end where a context of ROOT bytes does."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for frame in frames:
        keys, counts = np.concatenate([keys, frame["key"]]), np.concatenate([counts, frame["n"]])
        if len(keys) >= CELLS:
            at = np.searchsorted(keys, keys[-1] >> _BELOW_ROOT << _BELOW_ROOT)
            if at:
                yield keys[:at], counts[:at]
                keys, counts = keys[at:], counts[at:]
    if len(keys):
        yield keys, counts


def _roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the subtrees add to the nodes above them."""
    for cells, n in _whole_contexts(frames):
        root = _subtree(cells, n)[0]
        upper = pd.DataFrame({"node": _shorter(root.nodes), "zeros": root.zeros, "ones": root.ones, "below": root.mixed})
        yield upper.groupby("node", as_index=False).sum()


def _top(found: pd.DataFrame) -> tuple[np.ndarray, Path]:
    """Nodes of ROOT - 1 bytes in order, and the paths that lead to them."""
    levels = [Level(*(found[name].to_numpy() for name in ("node", "zeros", "ones", "below")))]
    for _ in range(ROOT - 1):
        levels.insert(0, levels[0].above())
    path = _START.down(levels[0], np.zeros(len(levels[0].nodes), np.int64))
    for upper, level in zip(levels, levels[1:], strict=False):
        path = path.down(level, upper.own_index)
    return levels[-1].nodes, path


def cell_scores(counts: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``score``, the log10 probability of the cell's byte in its context, for every row of ``counts``.

    Cells that were not seen in training have ``n`` 0. Where a context is new, the longest known one decides. Cells that
    have their nearest ROOT bytes in common must be in one partition.
    """
    cells = counts.select("key", "n").sortWithinPartitions("key")
    upper = cells.mapInPandas(_roots, "node long, zeros double, ones double, below double").groupBy("node")
    upper = upper.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "below")))  # at most 256 ** ROOT rows
    top = counts.sparkSession.sparkContext.broadcast(_top(upper.toPandas()))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, path_above = top.value
        for keys, n in _whole_contexts(frames):
            levels = _subtree(keys, n)
            path = path_above.down(levels[0], np.searchsorted(nodes, _shorter(levels[0].nodes)))
            for upper, level in zip(levels, levels[1:], strict=False):
                path = path.down(level, upper.own_index)
            chances = path.mix[levels[-1].own_index].reshape(8, -1)
            one = np.stack([keys >> 7 - k & 1 for k in range(8)]) == 1
            yield pd.DataFrame({"key": keys, "n": n, "score": np.log10(np.where(one, chances, 1 - chances)).sum(axis=0)})

    return cells.mapInPandas(scored, "key long, n long, score double")


def _sent(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, and their values."""
    found = rows.toArrow().sort_by("key")
    return found["key"].to_numpy(), found["value"].to_numpy()


class _Known:
    """Values by key. Most keys are found in their own slot of a table, the others by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.shift = np.uint64(62 - max(1, len(keys)).bit_length())
        self.slots = np.zeros(1 << int(np.uint64(64) - self.shift), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``keys`` are known, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(0)
        at = self.slots[self._slot(keys)]
        others = np.flatnonzero(self.keys[at] != keys)
        at[others] = np.minimum(np.searchsorted(self.keys, keys[others]), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return hit, self.values[at[hit]]


def score(docs: DataFrame, learnt: Column, id_column: str = "doc_id") -> DataFrame:
    """One row per document of ``docs``: its id and these columns, learnt from the whole texts of those that are ``learnt``.

    ``score``: log10 probability of the text and its end by the context tree; ``bits_per_byte``: its code length;
    ``n_tokens``: lower-cased words, and one end; ``n_known``: tokens seen in training; ``train_tokens``: their number
    there; ``base_score``: log10 probability by add-one word counts. NULL texts count as empty. Rows of equal id and text
    are each returned. Other columns are left out.

    Frequent words and cells, a bounded number, are sent to all tasks; the others are looked up by a join on their key,
    where by their rarity none is a hot key.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    subtree = F.when(F.col("key") < 0, F.shiftright("key", _BELOW_ROOT)).otherwise(F.col("key"))
    found = texts.mapInPandas(_count, "key long, n long").repartition(subtree)
    counts = saved(found.groupBy(subtree, "key").agg(F.sum("n").alias("n")).select("key", "n"))  # keeps these partitions
    words, grams = counts.where("key >= 0"), counts.where("key < 0").select((-1 - F.col("key")).alias("key"), "n")
    ends = docs.where(learnt).count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = total + ends, distinct + (ends > 0)
    end_score = float(np.log10(ends + 1))
    bytes_learnt = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tree = saved(cell_scores(grams))

    points = words.select("key", F.log10(F.col("n") + 1).alias("value"), (F.col("n") * SENT >= total).alias("sent")).union(
        tree.select(-1 - F.col("key"), "score", (F.col("n") * SENT >= max(1, bytes_learnt)))
    )
    frequent = points.where("sent").select("key", "value")
    model = context.broadcast((_sent(frequent.where("key >= 0")), _sent(frequent.where("key < 0"))))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_words, known_cells = (_Known(*sent) for sent in model.value)
        for frame in frames:
            size = len(frame)
            tokens, found, base = np.ones(size, np.int64), np.full(size, int(ends > 0)), np.full(size, end_score)
            rare = [[] for _ in range(size)]
            for piece in pieces(frame["text"], lower=True):
                starts, stops = word_spans(piece.data)
                keys = _word_keys(piece.data, starts, stops)
                hit, values = known_words.look_up(keys)
                np.add.at(tokens, piece.owners, sums_by_text(np.ones(len(keys)), starts, piece).astype(np.int64))
                np.add.at(found, piece.owners, sums_by_text(hit, starts, piece).astype(np.int64))
                np.add.at(base, piece.owners, sums_by_text(values, starts[hit], piece))
                cuts = np.searchsorted(starts[~hit], piece.ends)
                for owner, part in zip(piece.owners, np.split(keys[~hit], cuts[:-1]), strict=True):
                    rare[owner].append(part)
            chance, n_bytes = np.zeros(size), np.zeros(size, np.int64)
            for owner, text in enumerate(frame["text"]):
                for part in cells(text):
                    part = -1 - part
                    hit, values = known_cells.look_up(part)
                    chance[owner] += values.sum()
                    n_bytes[owner] += len(part)
                    rare[owner].append(part[~hit])
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "version": frame["version"],
                    "n_bytes": n_bytes,
                    "score": chance,
                    "n_tokens": tokens,
                    "n_known": found,
                    "base": base,
                    "rare": [np.concatenate(r) for r in rare],
                }
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.xxhash64(id_column, "text").alias("version"), F.col("text").cast("string").alias("text"))
    rows = saved(
        texts.mapInPandas(
            scored, "id string, version long, n_bytes long, score double, n_tokens long, n_known long, base double, rare array<long>"
        )
    )
    is_word = F.col("key") >= 0
    looked_up = (
        rows.dropDuplicates(["version"])
        .select("version", F.explode("rare").alias("key"))
        .join(points.where("not sent").select("key", "value"), "key")
        .groupBy("version")
        .agg(
            F.count_if(is_word).alias("more_known"),
            F.sum(F.when(is_word, F.col("value")).otherwise(0.0)).alias("more_base"),
            F.sum(F.when(is_word, 0.0).otherwise(F.col("value"))).alias("more_score"),
        )
    )
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))
    chance = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return rows.join(looked_up, "version", "left").select(
        F.col("id").cast(id_type).alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        chance.alias("score"),
        (-chance * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
