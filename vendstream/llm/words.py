"""Hashes of words and word sequences, computed over whole Arrow columns.

A word is a run of bytes other than blank and tab to carriage return, with
A-Z lower-cased. Everything works on the UTF-8 bytes of a column slice, so no
Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes taken from a batch at once; one longer text is taken whole.
SLICE_BYTES = 1 << 20
# Text bytes hashed at once, or one longer word.
BLOCK_BYTES = 1 << 18
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_set(members: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def release_memory() -> None:
    """Hand freed memory back to the system. Python workers outlive their task
    and would keep it beside whatever the next stages need."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` over a task's batches, with ``release_memory`` after the last."""
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()

    return task


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, one text after the other, and where each
    text begins (one more entry than texts). Null texts are empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_runs(raw: np.ndarray, offsets: np.ndarray, blanks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word of ``text_bytes``, where it begins, and its
    length. A word is a run of bytes outside ``blanks`` within one text."""
    found, at, size = [], 0, BLOCK_BYTES
    while at < len(raw):
        block = raw[at:at + size]
        blank = blanks[block]
        if at + size < len(raw):
            # A block ends with a blank, so that no word is cut.
            ends = np.flatnonzero(blank[::-1])
            if not len(ends):
                size *= 2
                continue
            block, blank = block[:len(block) - ends[0]], blank[:len(block) - ends[0]]
        edge = np.zeros(len(block) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(block), side="right")] - at] = True
        starts = np.flatnonzero(~blank & (np.concatenate(([True], blank[:-1])) | edge[:-1]))
        if len(starts):
            lengths = np.flatnonzero(~blank & (np.concatenate((blank[1:], [True])) | edge[1:])) + 1 - starts
            letters = LOWER[block[~blank]].astype(np.uint64) + np.uint64(1)
            word_at = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            powers = np.multiply.accumulate(np.full(int(lengths.max()), _BYTE_BASE))
            letters *= powers[np.arange(len(letters)) - np.repeat(word_at, lengths)]
            found.append((mix(np.add.reduceat(letters, word_at)), starts + at, lengths))
        at, size = at + len(block), BLOCK_BYTES
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, starts, lengths = (np.concatenate(part) for part in zip(*found))
    return hashes, starts, lengths


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and for each text where its words begin (one
    more entry than texts). Null texts have no words."""
    raw, offsets = text_bytes(texts)
    hashes, starts, _ = word_runs(raw, offsets)
    return hashes, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words of one text. A text with fewer
    words is one sequence; one without words has none."""
    if not len(words):
        return words
    n = min(size, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = runs * _WORD_BASE + words[k:len(words) - n + 1 + k]
    return mix(runs)
