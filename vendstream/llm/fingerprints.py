"""Document fingerprints by winnowing.

Every run of GRAM code points is hashed. Of each WINDOW neighbouring hashes
the smallest is selected, the rightmost one on ties. Two texts that share
any GRAM + WINDOW - 1 code points therefore share a selected hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendstream.llm.words import mix, slices

GRAM = 12
WINDOW = 32
# Hashes held at once; longer texts are walked in overlapping slabs.
SLAB = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The selected hashes (32 bits) of a text and the code-point positions
    of their runs, in order.

    A text shorter than ``gram`` is one run; an empty text selects nothing.
    With fewer runs than ``window``, their smallest is selected."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    gram = min(gram, len(points))
    runs = len(points) - gram + 1
    window = min(window, runs)
    picked = []
    for start in range(0, runs - window + 1, SLAB):
        part = points[start:start + SLAB + window + gram - 2].astype(np.uint64)
        n = len(part) - gram + 1
        hashes = np.full(n, gram, np.uint64)
        for k in range(gram):
            hashes = hashes * _BASE + part[k:n + k]
        # The low half counts down, so the smallest key is the rightmost one on ties.
        keys = (mix(hashes) >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(n, dtype=np.uint64))
        width = 1
        while width < window:
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
        picked.append((keys >> np.uint64(32), np.uint64(start) + np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))))
    hashes, positions = (np.concatenate(x).astype(np.int64) for x in zip(*picked))
    fresh = np.concatenate(([True], positions[1:] != positions[:-1]))
    return hashes[fresh], positions[fresh].astype(np.int32)


def fingerprint(text: Column) -> Column:
    """``winnow`` of a text column, as ``hashes`` and ``positions``; null texts
    are empty."""
    @F.pandas_udf("struct<hashes: array<long>, positions: array<int>>")
    def select(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in texts:
            found = [winnow(t or "") for t in column]
            yield pd.DataFrame({"hashes": [h for h, _ in found], "positions": [p for _, p in found]})

    return select(text)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of the two fingerprints' distinct hashes that both hold,
    from 0 to 1; two empty ones are alike."""
    one, other = np.unique(one), np.unique(other)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both) if len(one) or len(other) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """A fingerprint's hashes in text order, eight hex digits each."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprints_in_order(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts, of their ``edited`` versions, and how like they
    are to these (``near_edited``) and to the next text (``near_next``).

    Each partition of ``rows`` (doc_id, text, edited, guest) is walked in its
    order, so that every text is hashed once. A guest only serves as the next
    text of the row before it. Null texts are empty."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in (part for b in batches for part in slices(b, "text")):
            found = []
            for doc_id, text, edited, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "edited", "guest"))):
                own, _ = winnow(text or "")
                if waiting:
                    found.append((*waiting[0], likeness(waiting[1], own)))
                    waiting = None
                if not guest:
                    changed, _ = winnow(edited or "")
                    digest = hashlib.sha256((edited or "").encode()).hexdigest()
                    waiting = (doc_id, len(text or ""), digest, as_text(own), as_text(changed), likeness(own, changed)), own
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in (
        "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return rows.mapInArrow(walk, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")
