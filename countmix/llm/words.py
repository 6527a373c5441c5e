"""Words of whole Arrow text columns as numpy arrays, hashed without making Python strings.

A word is a run of characters other than space and the ASCII control characters 9 to 13. Those
separators are single bytes in UTF-8, so words are found on the raw bytes of a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1_000_000

_IS_SEPARATOR = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = np.where(_IS_SEPARATOR, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * _STEP))


@dataclass
class Words:
    """The words of some documents in order.

    data: UTF-8 bytes of all texts; starts, ends: byte range of each word; first: index of each
    document's first word, with the total as last entry; hashes: 64-bit hash of each word.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Text of each document's words where `keep` is true, joined by one space."""
        starts, sizes = self.starts[keep], (self.ends - self.starts)[keep] + 1
        until = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(until[-1]) + np.repeat(starts - until[:-1], sizes)
        text = np.append(self.data, np.uint8(32))[source]
        text[until[1:] - 1] = 32
        edges = until[np.concatenate([[0], np.cumsum(keep)])[self.first]]
        whole = pa.py_buffer(text)
        ends = np.maximum(edges[1:] - 1, edges[:-1])
        # Between two documents lies one space that belongs to neither.
        spans = np.stack([edges[:-1], ends], 1).ravel()
        texts = pa.Array.from_buffers(
            pa.large_string(), len(spans) - 1, [None, pa.py_buffer(spans.astype(np.int64)), whole]
        )
        return texts.take(pa.array(np.arange(0, len(spans), 2))).cast(pa.string())

    def documents(self) -> np.ndarray:
        """Index of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    """Find and hash the words of every text in a string column."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    inside = ~_IS_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash_words(data, starts))


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word; separators count as zero, so they add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    widths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
    powers = np.cumprod(np.full(widths.max(), _STEP | np.uint64(1)))
    return mix(np.add.reduceat(_BYTE_CODES[data[starts[0] :]] * powers[place], starts - starts[0]))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `limit` bytes of text, and one row at least."""
    _, offsets = text_bytes(batch[column])
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
