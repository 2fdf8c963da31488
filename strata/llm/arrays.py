"""Many texts as one byte array, so that numpy works on all their words and byte windows at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

PIECE_BYTES = 1 << 21
SPACES = bytes([32, *range(9, 14)])
IS_SPACE = np.isin(np.arange(256), list(SPACES))
IS_PLAIN = np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_CODES[IS_SPACE] = _CODES[32]


class Piece(NamedTuple):
    """Consecutive texts in ``data``, each followed by a line feed; the one that ends at ``ends[i]`` is ``owners[i]``."""

    owners: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def pieces(texts: Iterable[str | None], lower: bool = False) -> Iterator[Piece]:
    """All ``texts`` (None counts as empty) in pieces of about PIECE_BYTES.

    A text that is longer is cut at white space, and its parts carry the same owner: add up what they give.
    """
    owners, parts, size = [], [], 0

    def packed() -> Piece:
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        return Piece(np.array(owners), np.cumsum([len(p) + 1 for p in parts]), data)

    for owner, text in enumerate(texts):
        rest = (text or "").encode()
        rest = rest.lower() if lower else rest  # of bytes: A-Z only
        while rest is not None:
            part, rest = _cut(rest)
            owners.append(owner)
            parts.append(part)
            size += len(part)
            if size >= PIECE_BYTES:
                yield packed()
                owners, parts, size = [], [], 0
    if parts:
        yield packed()


def _cut(text: bytes) -> tuple[bytes, bytes | None]:
    if len(text) <= PIECE_BYTES:
        return text, None
    at = min((i for i in (text.find(bytes([c]), PIECE_BYTES) for c in SPACES) if i >= 0), default=-1)
    return (text, None) if at < 0 else (text[:at], text[at + 1 :])


def word_spans(data: np.ndarray, inside: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``inside`` marks."""
    edges = np.flatnonzero(np.diff(inside[data].view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (_ODD, _INVERSE))


class Hasher:
    """64-bit hashes of any spans of ``data``, from one running sum; equal bytes give equal hashes everywhere."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = _powers(max(22, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.power[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Of every window of ``length`` bytes, by its start."""
        n = max(0, len(self.sums) - length)
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sums_by_text(values: np.ndarray, positions: np.ndarray, piece: Piece) -> np.ndarray:
    """Sum of the ``values`` whose (sorted) ``positions`` lie in each text of the piece."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    upto = running[np.searchsorted(positions, piece.ends)]
    return np.diff(upto, prepend=0)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or if a column has it, with underscores behind it until none has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(
    docs: DataFrame, compute: Callable[[list[str | None]], list], new: dict[str, tuple[DataType, pa.DataType]], text_column: str = "text"
) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes of a list of texts; ``new`` has their Spark and Arrow types.

    The other columns pass through as they are; those that have the name of a new one are replaced.
    """
    kept = docs.drop(*new)
    schema = StructType(kept.schema.fields + [StructField(n, t) for n, (t, _) in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(text_column).to_pylist())
            arrays = [pa.array(a, t) for a, (_, t) in zip(made, new.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=schema.names)

    return kept.mapInArrow(run, schema)
