"""Words of whole Arrow text columns as NumPy arrays.

A batch of texts is one run of UTF-8 bytes, so word bounds and word names are
found for all of its texts at once.  Words are runs of bytes other than space
and the control characters 9 to 13; those bytes never occur inside a longer
UTF-8 character.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text handled at once; the arrays built beside it take some 30 times as much.
SLICE_BYTES = 1 << 19
# Stands for a null document id where ids are compared.
NO_ID = (1 << 63) - 1
# Word characters, as a Java and Python pattern.
WORD = r"[^\x20\x09-\x0D]+"

_rng = np.random.Generator(np.random.PCG64(20_011))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SEPARATOR] = 0


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``rows`` has, in any case."""
    taken, lead = {c.lower() for c in rows.columns}, "_"
    while any(lead + name in taken for name in names):
        lead += "_"
    return [lead + name for name in names]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece are about ``SLICE_BYTES`` long, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch[text])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts: the texts' bytes, byte bounds of each word, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    @cached_property
    def names(self) -> np.ndarray:
        """A 64-bit name for each word: equal words have equal names everywhere."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        at = int(self.starts[0])
        spans = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(at, len(self.data)) - np.repeat(self.starts, spans)
        factor = _PLACE[place & 0xFFFF]
        if spans.max() > 0xFFFF:
            factor = factor + (place >> 16).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
        return mix(np.add.reduceat(_BYTE[self.data[at:]] * factor, self.starts - at))


def find_words(column: pa.Array) -> Words:
    """The words of each text of a column."""
    data, offsets = text_bytes(column)
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside]) & ~edge
    after = np.concatenate([inside, [False]]) & ~edge
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_tags(words: Words) -> np.ndarray:
    """Upper bits of a place: they tell apart different texts that share a document id."""
    data = words.data
    bounds = zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)
    return np.array([zlib.crc32(data[a:b]) & 0xFFFFF for a, b in bounds], np.int64) << 36


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column and the row of each."""
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    )
