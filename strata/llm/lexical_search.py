"""Ranked search for words: compressed lists of documents per term, read with the Block-Max MaxScore method.

The index is a table that grows with the documents. It consists of shards, each a bounded amount of text, and has one row
for each shard and term: blocks of BLOCK documents, compressed, and for each block what bounds its scores. A search visits
the shards one after another and keeps the best documents so far. Lists whose bounds together cannot reach the worst of
those are not searched for new documents; they only add to documents that the other lists found, and their blocks are
unpacked only where the block's own bound lets a document still get in.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import IS_PLAIN, Hasher, pieces, word_spans
from strata.llm.storage import saved

BLOCK = 128
SHARD_CHARS = 12_000_000
#: Queries are sent to all tasks in portions of about this many bytes of text.
QUERY_BYTES = 1 << 24

_HEAD = np.dtype(
    [("first", "<i4"), ("n", "<i4"), ("most", "<i4"), ("shortest", "<i4"), ("at", "<i4"), ("gap_width", "u1"), ("count_width", "u1")]
)


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all terms in the texts, and the number of the text that each is in. Terms are letters, digits and anything
    beyond ASCII; A-Z are lower-cased."""
    keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for piece in pieces(texts, lower=True):
        starts, ends = word_spans(piece.data, IS_PLAIN)
        keys.append(Hasher(piece.data).spans(starts, ends).view(np.int64))
        owners.append(piece.owners[np.searchsorted(piece.ends, starts, side="right")])
    return np.concatenate(keys), np.concatenate(owners)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bytes for each number: none for 0."""
    return np.select([values == 0, values < 1 << 8, values < 1 << 16], [0, 1, 2], 4)


def _put(data: np.ndarray, places: np.ndarray, values: np.ndarray, widths: np.ndarray) -> None:
    for k in range(4):
        wide = widths > k
        data[places[wide] + k] = values[wide] >> 8 * k & 255


def _slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that follow one another in memory."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _lists(keys: np.ndarray, documents: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Compressed lists of the terms in a shard."""
    terms, numbers = np.unique(keys, return_inverse=True)
    pairs, counts = np.unique(numbers * len(lengths) + documents, return_counts=True)
    numbers, documents = np.divmod(pairs, len(lengths))
    firsts = np.searchsorted(numbers, np.arange(len(terms) + 1))
    within = np.arange(len(pairs)) - firsts[numbers]
    starts = np.flatnonzero(within % BLOCK == 0)
    sizes = np.diff(starts, append=len(pairs))
    block = np.repeat(np.arange(len(starts)), sizes)
    gaps = np.diff(documents, prepend=0)
    gaps[starts] = 0
    head = np.zeros(len(starts), _HEAD)
    head["first"], head["n"] = documents[starts], sizes
    head["most"], head["shortest"] = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[documents], starts)
    head["gap_width"] = _widths(np.maximum.reduceat(gaps, starts))
    head["count_width"] = _widths(head["most"] - 1)
    ends = np.cumsum(sizes * (head["gap_width"] + head["count_width"]))
    at = np.concatenate([[0], ends])
    data, inside = np.zeros(at[-1], np.uint8), np.arange(len(pairs)) - starts[block]
    gap_width, count_width = head["gap_width"][block].astype(np.int64), head["count_width"][block].astype(np.int64)
    _put(data, at[block] + inside * gap_width, gaps, gap_width)
    _put(data, at[block] + sizes[block] * gap_width + inside * count_width, counts - 1, count_width)
    blocks = np.searchsorted(starts, firsts)
    head["at"] = at[:-1] - np.repeat(at[blocks[:-1]], np.diff(blocks))
    return {
        "term": pa.array(terms),
        "n": pa.array(np.diff(firsts)),
        "heads": _slices(head, blocks * _HEAD.itemsize),
        "data": _slices(data, at[blocks]),
    }


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts in portions of about SHARD_CHARS."""
    ids, texts, size = [], [], 0
    for batch in batches:
        start = 0
        found = batch.column("text").to_pylist()
        for at, text in enumerate(found):
            texts.append(text)
            size += len(text or "") + 1
            if size >= SHARD_CHARS:
                yield pa.concat_arrays([*ids, batch.column("id")[start : at + 1]]), texts
                ids, texts, size, start = [], [], 0, at + 1
        ids.append(batch.column("id")[start:])
    if texts:
        yield pa.concat_arrays(ids), texts


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Writes an index of all whole texts into ``folder`` and returns it.

    A shard's row without a ``term`` lists its documents by id (NULL last) with their numbers of terms. A NULL text has no
    terms. Rows of equal id are documents of their own.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    schema = f"shard long, term long, n long, heads binary, data binary, ids array<{ids}>, lengths array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _shards(batches):
            order = pc.sort_indices(ids)
            keys, owners = _terms([texts[i] for i in order.to_pylist()])
            lengths = np.bincount(owners, minlength=len(texts)).astype(np.int32)
            ids = ids.take(order)
            shard = uuid.uuid4().int >> 65
            whole = pa.array([0, len(ids)], pa.int32())
            directory = {
                "n": pa.array([len(ids)]),
                "ids": pa.ListArray.from_arrays(whole, ids),
                "lengths": pa.ListArray.from_arrays(whole, pa.array(lengths)),
            }
            lists = [_lists(keys, owners, lengths)] if len(keys) else []
            for rows in [directory, *lists]:
                size = len(rows["n"])
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(ids.type), pa.list_(pa.int32())]
                names = ["shard", "term", "n", "heads", "data", "ids", "lengths"]
                rows["shard"] = pa.array(np.full(size, shard))
                columns = [rows[name] if name in rows else pa.nulls(size, t) for name, t in zip(names, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


class _Statistics:
    """Sizes of the whole index and weights of the terms sought."""

    def __init__(self, documents: int, length: int, found: dict[int, int]):
        self.documents, self.length = documents, length
        self.weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in found.items()}

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths.astype(np.int64) * self.documents // max(1, self.length)


def _part(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term that occurs ``counts`` times adds to a document's score, before its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * norms)


class _List:
    """One term's documents in a shard. Blocks are unpacked when they are needed, and then kept."""

    def __init__(self, row: dict, weight: int, norms: np.ndarray, statistics: _Statistics):
        self.heads, self.data = np.frombuffer(row["heads"], _HEAD), row["data"]
        self.weight, self.norms = weight, norms
        self.bounds = weight * _part(self.heads["most"].astype(np.int64), statistics.norms(self.heads["shortest"]))
        self.bound, self.blocks, self.all = int(self.bounds.max()), {}, None

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to each."""
        if number not in self.blocks:
            head = self.heads[number]
            n, at = int(head["n"]), int(head["at"])
            columns = []
            for width in (int(head["gap_width"]), int(head["count_width"])):
                columns.append(np.frombuffer(self.data, f"<u{width}", n, at).astype(np.int64) if width else np.zeros(n, np.int64))
                at += n * width
            documents = np.cumsum(columns[0]) + head["first"]
            self.blocks[number] = documents, self.weight * _part(columns[1] + 1, self.norms[documents])
        return self.blocks[number]

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        if self.all is None:
            blocks = [self.block(i) for i in range(len(self.heads))]
            self.all = tuple(map(np.concatenate, zip(*blocks, strict=True)))
        return self.all


def _least(scores: np.ndarray, k: int, least: int) -> int:
    """The score that the best ``k`` documents reach at least."""
    return max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least


def _best(lists: list[tuple[_List, int]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the best ``k``, and their scores; all others score below ``least`` or them.
    ``lists`` come with the number of times that the query has their term."""
    lists = sorted(lists, key=lambda x: x[0].bound * x[1])
    below = np.concatenate([[0], np.cumsum([x.bound * n for x, n in lists])]).tolist()  # of all lists before each
    essential = next((i for i in range(len(lists)) if below[i + 1] >= least), len(lists))
    scores = np.zeros(size, np.int64)
    for x, n in lists[essential:]:
        documents, parts = x.whole()
        scores[documents] += n * parts
    found = np.flatnonzero(scores)
    scores = scores[found]
    for i in range(essential - 1, -1, -1):
        least = _least(scores, k, least)
        x, n = lists[i]
        kept = scores + below[i + 1] >= least
        found, scores = found[kept], scores[kept]
        if not len(found):
            break
        block = np.searchsorted(x.heads["first"], found, side="right") - 1
        open_ = np.flatnonzero((block >= 0) & (scores + below[i] + n * x.bounds[block] >= least))
        for number in np.unique(block[open_]).tolist():
            documents, parts = x.block(number)
            own = open_[block[open_] == number]
            at = np.minimum(np.searchsorted(documents, found[own]), len(documents) - 1)
            scores[own] += np.where(documents[at] == found[own], n * parts[at], 0)
    kept = scores >= _least(scores, k, max(1, least))
    return found[kept], scores[kept]


def _search_block(index: DataFrame, queries: list[tuple[object, str | None]], statistics: tuple[int, int], k: int) -> DataFrame:
    """The best documents of each task's shards for each of the ``queries``."""
    spark = index.sparkSession
    keys, owners = _terms([text for _, text in queries])
    wanted = [Counter() for _ in queries]
    for key, owner in zip(keys.tolist(), owners.tolist(), strict=True):
        wanted[owner][key] += 1
    sought = F.broadcast(spark.createDataFrame([(key,) for key in sorted(set(keys.tolist()))], "term long"))
    lists = index.where("term IS NOT NULL").join(sought, "term")
    found = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term sought
    sent = spark.sparkContext.broadcast((wanted, _Statistics(*statistics, found)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, statistics = sent.value
        best = [[] for _ in wanted]  # (-score, id is NULL, id), the best first
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in groupby(rows, key=lambda row: row["shard"]):
            directory = next(shard)
            norms = statistics.norms(np.array(directory["lengths"], np.int64))
            lists = {row["term"]: _List(row, statistics.weights[row["term"]], norms, statistics) for row in shard}
            for number, terms in enumerate(wanted):
                own = [(lists[term], n) for term, n in terms.items() if term in lists]
                if not own:
                    continue
                top = best[number]
                documents, scores = _best(own, len(norms), k, -top[-1][0] if len(top) == k else 1)
                order = np.lexsort((documents, -scores))[:k]
                ids = [directory["ids"][i] for i in documents[order].tolist()]
                new = [(-score, i is None, i) for score, i in zip(scores[order].tolist(), ids, strict=True)]
                best[number] = sorted(top + new, key=lambda x: x[:2] if x[1] else x)[:k]
        found = [{"query": q, "score": -x[0], "id": x[2]} for q, top in enumerate(best) for x in top]
        types = pa.schema([("query", pa.int32()), ("score", pa.int64()), ("id", id_type)])
        yield pa.RecordBatch.from_pylist(found, types)

    element = index.schema["ids"].dataType.elementType
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(element.simpleString(), pa.string())
    needed = index.where("term IS NULL").unionByName(lists).repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("term"))
    return needed.mapInArrow(run, f"query int, score long, id {element.simpleString()}")


def search(index: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "item_id", id_column: str = "doc_id") -> DataFrame:
    """For each row of ``queries`` (an id and a ``text``) the ``k`` documents that score highest, with ``rank`` from 1.

    A document's score sums, over the query's terms with repeats, the term's weight (the rarer, the higher) times a part
    that grows with its occurrences and shrinks with the document's length. Equal scores rank by id, NULL last. Documents
    with score 0 are left out, as are queries without terms. Ids of documents are numbers or strings.
    """
    directory = index.where("term IS NULL").select(F.explode("lengths").alias("length"))
    sizes = tuple(directory.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first())
    texts = queries.select(F.col(query_id).alias("item"), F.col("text").cast("string").alias("text"))
    portions = 1 + texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // QUERY_BYTES
    item_type = texts.schema["item"].dataType.simpleString()
    found = []
    for portion in range(portions):
        own = [tuple(r) for r in texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == portion).collect()]
        items = index.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(own)], f"query int, item {item_type}")
        best = saved(_search_block(index, own, sizes, k))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(ranked.join(F.broadcast(items), "query"))
    ranked = reduce(DataFrame.union, found)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_column), "score")
