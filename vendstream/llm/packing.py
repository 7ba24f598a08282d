"""Packing tokenised documents into training sequences of near-equal length.

Documents are cut into whole windows and a remainder. The remainders are
partitioned by multiway Karmarkar-Karp differencing: partial partitions with
the widest spread are merged so that their imbalances oppose each other. If
a window comes out over capacity, the partition is made anew with more windows.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendstream.llm.words import releasing

WINDOW = 4096
END_ID = 2
# Pieces that are partitioned together.
GROUP = 1024
# Distinct words whose ids a task remembers.
KNOWN_WORDS = 1 << 18
# Printable ASCII, Latin-1 letters and white space, and how the vocabulary
# splits such text, in lower case, before it merges letters.
_PLAIN = re.compile(r"[ \t\n\r!-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\ra-z0-9ß-öø-ÿ]+")
# A whole word that holds any other character.
_OTHER_WORD = re.compile(r"((?<![^ \t\n\r])[!-~À-ÖØ-öø-ÿ]*+[^ \t\n\r][^ \t\n\r]*)")


class WordTokenizer:
    """Ids of texts under a vocabulary whose entries never span white space.

    A text's ids are then those of its words, so each is looked up once and
    remembered. Plain text goes in parts straight to the merge table; other
    words go through the whole tokenizer."""

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.merges = self.whole.model
        # The merge table spells letters beyond ASCII by their bytes.
        self.spelt = {c: self.whole.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        parts, known = _PARTS.findall(text.lower()), self.parts
        for part in set(parts).difference(known):
            spelt = part if part.isascii() else part.translate(self.spelt)
            known[part] = _as_bytes([t.id for t in self.merges.tokenize(spelt)])
        return b"".join([known[part] for part in parts])

    def word(self, word: str) -> bytes:
        if word not in self.words:
            self.words[word] = _as_bytes(self.whole.encode(word, add_special_tokens=False).ids)
        return self.words[word]

    def ids(self, text: str | None) -> bytes:
        """The ids of a text and END_ID, as little-endian 32-bit integers."""
        if max(len(self.words), len(self.parts)) > KNOWN_WORDS:
            self.words, self.parts = {}, {}
        text = text or ""
        if any(s in text for s in self.special):
            return _as_bytes([*self.whole.encode(text, add_special_tokens=False).ids, END_ID])
        # Every second piece of the split is a word of its own.
        pieces = [text] if _PLAIN.fullmatch(text) else _OTHER_WORD.split(text)
        found = [self.word(p) if n % 2 else self.plain(p) for n, p in enumerate(pieces)]
        return b"".join(found) + _as_bytes([END_ID])


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer per Python worker: later tasks find its words known."""
    return WordTokenizer(vocabulary)


def token_pieces(documents: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Cut each document's ids into pieces of at most ``window``: ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit).

    Null and empty texts are the single END_ID; repeated rows are repeated
    documents. The string of a special token becomes that token."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.ids(text)
                size = len(ids) // 4
                rows += [(doc_id, at, min(window, size - at), size, ids[4 * at:4 * (at + window)])
                         for at in range(0, size, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    # As text, ids keep their nulls and all their digits in pandas.
    plain = documents.select(F.col("doc_id").cast("string"), "text")
    return (plain.mapInPandas(releasing(cut), "doc_id string, start long, length long, doc_tokens long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def difference(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Partition pieces into ``windows`` sets of near-equal total length.

    A partial partition is a list of sets by falling total; the rest of its
    ``windows`` sets are empty. Two merge largest set to smallest."""
    heap = []
    for n, length in enumerate(lengths.tolist()):
        heap.append((-length if windows > 1 else 0, n, [(length, n)]))
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        apart = max(0, windows - len(other))
        merged = one[:apart] + other[:max(0, windows - len(one))]
        for (a, x), (b, y) in zip(one[apart:], reversed(other[max(0, windows - len(one)):])):
            joined.append((x, y))
            merged.append((a + b, len(lengths) + len(joined) - 1))
        merged.sort(reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    sets = []
    for _, top in heap[0][2]:
        members, open_nodes = [], [top]
        while open_nodes:
            node = open_nodes.pop()
            if node < len(lengths):
                members.append(node)
            else:
                open_nodes += joined[node - len(lengths)]
        sets.append(members)
    return sets


def pack(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The window of each piece, none over capacity."""
    placed, full = np.zeros(len(lengths), np.int64), lengths == window
    placed[full] = np.arange(full.sum())
    rest, first = np.flatnonzero(~full), int(full.sum())
    if len(rest):
        windows = int(np.ceil(lengths[rest].sum() / window))
        while True:
            sets = difference(lengths[rest], windows)
            if max(lengths[rest[s]].sum() for s in sets) <= window:
                break
            windows += 1 + windows // 200
        for n, members in enumerate(sets):
            placed[rest[members]] = first + n
    return placed


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``length`` and any other
    columns). The pieces are dealt out evenly, whatever they hold, and each
    task partitions ``group`` of them at a time."""
    names = pieces.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, waiting, held = TaskContext.get().partitionId() << 40, [], 0

        def finish(table: pd.DataFrame) -> pd.DataFrame:
            nonlocal base
            table = table.assign(sequence_id=base + pack(table["length"].to_numpy(), window))
            base = int(table["sequence_id"].max()) + 1
            table["offset"] = table.groupby("sequence_id")["length"].cumsum() - table["length"]
            return table

        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            # The last group takes the rest, so that none is nearly empty.
            while held >= 2 * group:
                table = pd.concat(waiting, ignore_index=True)
                yield finish(table.iloc[:group].reset_index(drop=True))
                waiting, held = [table.iloc[group:]], held - group
        if held:
            yield finish(pd.concat(waiting, ignore_index=True))

    tasks = max(1, min(pieces.count() // (2 * group), 10_000))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInPandas(releasing(place), f"{schema}, sequence_id long, offset long").select(
        *names, "sequence_id", "offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
