"""Alignment of the tokens that two vocabularies cut the same text into.

Tokens of both kinds are laid over the bytes of the text. Every token points
to the farthest-right token that it overlaps; following the pointers in
doubled steps leads each to the last token of its group, where both kinds
end. Neither vocabulary has tokens that run over a single space into the next
word, so a word's tokens are aligned once and looked up from then on.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendstream.llm.tables import numbered, small_side, stored
from vendstream.llm.words import slices

# Aligned words that a Python worker remembers, twice over.
KNOWN_WORDS = 1 << 17
# A single space between two words; other white space stays within its word.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")
ALIGNED = ("row_key long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two kinds, from the bytes where they end.
    Both kinds cover the same bytes without gaps."""
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    # Where both kinds end together, the token of the second kind is the last.
    to = np.concatenate((len(a_ends) + over_a, np.where(a_ends[over_b] > b_ends, over_b, own)))
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    _, group = np.unique(to, return_inverse=True)
    return group[:len(a_ends)], group[len(a_ends):]


class Aligner:
    """Aligned words. ``known`` maps a word to its numbers of tokens of both
    kinds, groups and links, its groups as text, and the linked id pairs with
    how often each is linked; to None if a vocabulary does not keep its bytes."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        # Strings of special tokens are ordinary text.
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        self.a_bytes = [bytes(letters.get(c, 0) for c in self.a.id_to_token(n) or "") for n in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode()
                        for n, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in names]) for names in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, all at once."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        spelt = lambda names, ids: b"".join([names[i] for each in ids for i in each])
        if not " ".join(["", *words]).encode() == spelt(self.a_bytes, a) == spelt(self.b_bytes, b):
            right = []
            for word, one, other in zip(words, a, b):
                if (" " + word).encode() == spelt(self.a_bytes, [one]) == spelt(self.b_bytes, [other]):
                    right.append((word, one, other))
                else:
                    self.known[word] = None
            if not right:
                return
            words, a, b = zip(*right)
        self._align(words, a, b)

    def _align(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_group, b_group = groups(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]))
        n_groups = int(a_group[-1]) + 1
        a_size, b_size = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        a_end, b_end = np.cumsum([len(x) for x in a]), np.cumsum([len(x) for x in b])
        group_end = a_group[a_end - 1] + 1

        # As text, each group's ids of the first kind stand before the others.
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        marks = np.full(len(order), ",")
        marks[np.cumsum(a_size + b_size) - 1] = ";"
        marks[np.cumsum(a_size + b_size) - b_size - 1] = "|"
        marks[a_end + b_end - 1] = "\n"
        said = "".join([f"{i}{m}" for i, m in zip(np.concatenate((a_ids, b_ids))[order].tolist(), marks.tolist())]).split("\n")

        # Equal ids of a group are linked at once, so that long runs stay small.
        one, one_n = np.unique(a_group << 32 | a_ids, return_counts=True)
        other, other_n = np.unique(b_group << 32 | b_ids, return_counts=True)
        first = np.searchsorted(other >> 32, np.arange(n_groups + 1))
        partners = np.diff(first)[one >> 32]
        left = np.repeat(np.arange(len(one)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[one[left] >> 32]
        pairs = (one[left] & 0xFFFFFFFF) * len(self.b_bytes) + (other[right] & 0xFFFFFFFF)
        links = one_n[left] * other_n[right]
        link_end = np.searchsorted(one[left] >> 32, group_end)
        total = np.diff(np.cumsum(links)[link_end - 1], prepend=0)
        linked = np.column_stack((pairs, links)).tobytes()
        numbers = (np.diff(ends, prepend=0).tolist() for ends in (a_end, b_end, group_end))
        ends = (16 * link_end).tolist()
        self.known.update(zip(words, zip(*numbers, total.tolist(), said, [linked[x:y] for x, y in zip([0, *ends], ends)])))

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text the numbers of tokens of both kinds, groups and links, the
        digest of its groups, and its distinct id pairs with their links."""
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        cut = [_CUT.split(t) if _UNEVEN.search(t) else t.split(" ") for t in (t or "" for t in texts)]
        fresh = set().union(*cut).difference(self.known, [""])
        # Words that are still in use stay known.
        self.known.update((w, self.older[w]) for w in fresh.intersection(self.older))
        fresh = fresh.difference(self.known)
        if fresh:
            self.learn(list(fresh))
        self.known[""] = None
        for words in cut:
            found = [self.known[w] for w in words]
            if None in found:
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            n_a, n_b, n_groups, n_links, said, linked = zip(*found)
            linked = np.frombuffer(b"".join(linked), np.int64).reshape(-1, 2)
            linked = linked[np.argsort(linked[:, 0], kind="stable")]
            first = np.flatnonzero(np.diff(linked[:, 0], prepend=-1))
            pairs, total = linked[first, 0], np.add.reduceat(linked[:, 1], first)
            yield (sum(n_a), sum(n_b), sum(n_groups), sum(n_links), hashlib.sha256(";".join(said).encode()).hexdigest(), pairs, total)


@functools.lru_cache(1)
def _aligner(vocabularies: tuple[str, str]) -> Aligner:
    """One aligner per Python worker: later tasks find its words known."""
    # Threads of the tokenizer would each hold memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(*vocabularies)


def aligned_rows(rows: DataFrame, vocabularies: tuple[str, str]) -> DataFrame:
    """``Aligner.texts`` for every row of ``rows`` (row_key, doc_id, text)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies)
        for batch in (part for b in batches for part in slices(b, "text")):
            *numbers, said, pairs, links = zip(*aligner.texts(batch.column("text").to_pylist()))
            starts = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id").cast(pa.int64()), *(pa.array(n, pa.int64()) for n in numbers),
                 pa.array(said), *(pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x))) for x in (pairs, links))],
                names=[c.split()[0] for c in ALIGNED.split(", ")])

    return rows.select("row_key", "doc_id", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """For every linked id pair, the number ``n`` of documents that hold it,
    and ``best``, whether no pair of its first id has more. A pair's number is
    its first id times ``second_size``, the second vocabulary's size, plus its
    second."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    first = F.expr(f"pair div {second_size}")
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(documents: DataFrame, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) how its tokens align: the
    numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and ``n_links``, the
    digest of the groups, ``n_best``, its links that are the most usual ones of
    their first id, and ``count_sum``, how many documents hold each link, added up.

    Texts that are null or empty, or whose bytes a vocabulary does not keep,
    have no tokens. Each row counts as a document, repeated ones too."""
    vocabularies = vocabularies or default_vocabularies()
    aligned = stored(aligned_rows(numbered(documents.select("doc_id", "text")), vocabularies), "aligned")
    counts = stored(pair_counts(aligned, SentencePieceProcessor(model_file=vocabularies[1]).get_piece_size()), "pair_counts")
    links = aligned.select("row_key", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select(
        "row_key", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
    sums = links.join(small_side(counts), "pair").groupBy("row_key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "links").join(sums, "row_key", "left").drop("row_key").fillna(0, ["n_best", "count_sum"])
