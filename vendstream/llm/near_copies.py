"""Near-duplicate documents by a chosen-path set-similarity join.

Each tree sends a document to the node of its smallest shingle under the
tree's hash function. Nodes that stay small are compared exhaustively; larger
ones branch again by further minwise values, which near copies share and
other documents do not. Independent trees make up for a pair that one tree
parts. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.components import components
from vendstream.llm.tables import rows_of, stored, stored_from_texts
from vendstream.llm.words import mix, releasing, sequence_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIMILAR = 0.75
# A pair at SIMILAR misses every tree with a chance of 0.25 ** TREES.
TREES = 8
# Minwise values that estimate a similarity, 0.04 off on average at SIMILAR.
# Pairs estimated at NEAR or more are confirmed: four times that below.
SKETCH = 128
NEAR = 0.6
# Near pairs of a document that are confirmed first.
BEST = 2
# Documents of a node that are compared with one another.
SMALL = 1024
# Paths that a document takes from a large node on, and the most levels of one.
PATHS, LEVELS = 2, 16
_FUNCTIONS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
FEATURES = "doc_id long, n_shingles long, same_a long, same_b long, roots array<long>, sketch binary"


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, starts = word_hashes(texts)
    for a, b in zip(starts[:-1], starts[1:]):
        yield np.unique(sequence_hashes(words[a:b], SHINGLE_WORDS))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SKETCH, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096, None] * _FUNCTIONS).min(axis=0))
    return mix(least)


def features(documents: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, 128 bits that equal sets
    share, the node it enters in each tree, and a minwise sketch. Texts
    without words have the size 0 and no nodes."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FEATURES.split(", ")]
        for batch in (part for b in batches for part in slices(b, "text")):
            sizes, same, roots, sketches = [], [], [], []
            for shingles in _shingle_sets(batch.column("text")):
                least = _minwise(shingles) if len(shingles) else np.zeros(0, np.uint64)
                sizes.append(len(shingles))
                same.append((int(shingles.sum().view(np.int64)), int(mix(shingles ^ _FUNCTIONS[0]).sum().view(np.int64)))
                            if len(shingles) else (0, 0))
                roots.append(least[:TREES].view(np.int64))
                sketches.append((least >> np.uint64(48)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([a for a, _ in same], pa.int64()), pa.array([b for _, b in same], pa.int64()),
                pa.array(roots, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names=names)

    return documents.select("doc_id", "text").mapInArrow(releasing(build), FEATURES)


def _near(sketches: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows with different labels estimated at NEAR or more, and
    how many minwise values they share."""
    ones, others, scores = [], [], []
    for i in range(len(sketches) - 1):
        alike = np.count_nonzero(sketches[i + 1:] == sketches[i], axis=1)
        hit = np.flatnonzero((alike >= NEAR * SKETCH) & (labels[i + 1:] != labels[i]))
        ones.append(np.full(len(hit), i))
        others.append(hit + i + 1)
        scores.append(alike[hit])
    return np.concatenate(ones), np.concatenate(others), np.concatenate(scores)


def _best_pairs(block: dict[str, np.ndarray]) -> np.ndarray:
    """The near pairs of a block that are among the BEST of one of their rows."""
    ones, others, scores = _near(block["sketch"], block["id"])
    order = np.argsort(-scores, kind="stable")
    ends = pd.Series(np.column_stack((ones[order], others[order])).ravel())
    rank = ends.groupby(ends).cumcount().to_numpy().reshape(-1, 2).min(axis=1)
    order = order[rank < BEST]
    return np.column_stack((block["id"][ones[order]], block["id"][others[order]]))


def _undecided(block: dict[str, np.ndarray]) -> np.ndarray:
    """The rows of a block that are near a row of another component."""
    ones, others, _ = _near(block["sketch"], block["label"])
    rows = np.union1d(ones, others).astype(np.int64)
    return np.column_stack((block["block"][rows], block["id"][rows], block["label"][rows]))


def _links(block: dict[str, np.ndarray]) -> np.ndarray:
    """Compare the full shingle sets of a block. Of the links found, those
    that join its rows into components are enough."""
    sets = list(_shingle_sets(pa.array(block["text"], pa.large_string())))
    sizes, labels, links = np.array([len(s) for s in sets]), block["label"].copy(), []
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    for i in range(len(sets) - 1):
        own = np.zeros(len(every), np.int64)
        own[place[starts[i]:starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(own[place[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        alike = np.flatnonzero(both >= SIMILAR * (sizes[i] + sizes[i + 1:] - both)) + i + 1
        for j in alike:
            if labels[j] != labels[i]:
                links.append((block["id"][i], block["id"][j]))
                labels[labels == labels[j]] = labels[i]
    return np.array(links, np.int64).reshape(-1, 2)


def _in_blocks(rows: DataFrame, n: int, compare: Callable[[dict[str, np.ndarray]], np.ndarray], names: tuple[str, ...]) -> DataFrame:
    """Apply ``compare`` to every block of the ``n`` ``rows`` (block, id, ...)
    with two rows or more. Many small blocks share a task's group; a group
    holds a few times SMALL rows however many there are."""
    groups = max(1, n // (4 * SMALL))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "id"])
        columns = {c: group[c].to_numpy() for c in group.columns}
        if "sketch" in columns:
            columns["sketch"] = np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(-1, SKETCH)
        cuts = [0, *(np.flatnonzero(np.diff(columns["block"])) + 1), len(group)]
        found = [compare({c: v[a:b] for c, v in columns.items()}) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, len(names)), np.int64), columns=names)

    part = F.pmod(F.xxhash64("block"), F.lit(groups)).alias("part")
    return rows.groupBy(part).applyInPandas(lambda g: run(g), ", ".join(f"{n} long" for n in names)).distinct()


def confirm(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text_a")):
            keep = []
            for one, other in zip(_shingle_sets(batch.column("text_a")), _shingle_sets(batch.column("text_b"))):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(both > 0 and both >= SIMILAR * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(rows_of(documents.select("doc_id", "text"), ids), "texts")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(releasing(check), "a long, b long"))


def _branch(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Cut the ``nodes`` (node, id, label) with more than SMALL documents down
    to blocks. The label is the document's component so far.

    A node whose documents are all linked already is done. One with few
    documents beside its largest component gets them compared with all
    others, in blocks that each hold these few. Any other branches by a minwise
    value of its own choice. A document takes PATHS independent paths from the
    first node and enters one child from then on, so that its rows do not
    multiply. What LEVELS do not part is cut into a grid in which every two
    documents meet."""
    done = []
    for level in range(LEVELS + 1):
        largest = nodes.groupBy("node", "label").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("top"))
        named = nodes.join(largest.filter("n > 1 and n > top.n"), "node")
        few = F.col("n") - F.col("top.n") <= SMALL // 2
        chunks = F.ceil(F.col("n") / (SMALL // 2)).cast("int")
        chunk = F.pmod(F.xxhash64("id"), chunks).cast("int")
        small = F.col("n") <= SMALL
        everywhere = F.sequence(F.lit(0), chunks - 1)
        done.append(named.filter(small | few).select(
            F.explode(F.when(small, F.array(F.lit(0))).when(F.col("label") == F.col("top.label"), F.array(chunk))
                      .otherwise(everywhere)).alias("chunk"), "node", "id")
            .select(F.xxhash64("node", "chunk").alias("block"), "id"))
        nodes = stored(named.filter(~small & ~few).select("node", "id", "label", "n"), "nodes")
        if nodes.isEmpty():
            break
        if level == LEVELS:
            chunks = F.ceil(F.col("n") / (SMALL // 2)).cast("int")
            chunk = F.pmod(F.xxhash64("id"), chunks).cast("int")
            done.append(nodes.select("node", "id", chunk.alias("mine"), F.explode(
                F.sequence(F.lit(0), chunks - 1)).alias("other")).select(
                F.xxhash64("node", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"), "id"))
            break
        if level == 0:
            nodes = nodes.select(F.explode(F.array(*(F.xxhash64("node", F.lit(k)) for k in range(PATHS)))).alias("node"), "id", "label")
        choice = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(SKETCH)).cast("int")
        value = F.substring("sketch", 2 * choice + 1, F.lit(2))
        # Several steps read the children; they are made once.
        nodes = stored(nodes.join(sketches, "id").select(F.xxhash64("node", value).alias("node"), "id", "label"), "children")
    blocks = done[0]
    for more in done[1:]:
        blocks = blocks.union(more)
    return blocks


def near_copies(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id reachable over links, and ``kept``,
    true where that is the document itself.

    Equal shingle sets form one class and are compared once. Texts without
    words are linked with nothing. A repeated row gets the same answer each
    time. A row without doc_id joins the component of an equal text that has
    one, and else has a null component and stays."""
    found = stored_from_texts(features(documents), "features")
    classes = (found.filter("n_shingles > 0 and doc_id is not null").groupBy("same_a", "same_b")
               .agg(F.min("doc_id").alias("id")))
    first = stored(found.alias("f").join(classes.alias("c"), ["same_a", "same_b"]).filter(F.col("doc_id") == F.col("id"))
                   .select("id", "same_a", "same_b", "roots", "sketch").dropDuplicates(["id", "same_a", "same_b"]), "classes")
    sketches = first.select("id", "sketch")
    nodes = first.select("id", F.posexplode("roots").alias("tree", "least")).select(
        F.xxhash64("tree", "least").alias("node"), "id")
    shared = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    nodes = stored(nodes.join(shared, "node"), "nodes")

    # Large nodes are cut by chance here: most of their near copies meet one.
    # Each is cut in its own way, so that the trees together link a large group
    # whole: cut alike, it would stay in as many parts, all to be compared again.
    cut = F.pmod(F.xxhash64("node", "id"), F.ceil(F.col("n") / SMALL).cast("int"))
    blocks = stored(nodes.select(F.xxhash64("node", cut).alias("block"), "id"), "blocks")
    pairs = stored(_in_blocks(blocks.join(sketches, "id"), blocks.count(), _best_pairs, ("a", "b")), "pairs")
    confirmed = stored_from_texts(confirm(documents, pairs), "confirmed")
    # A document is in many blocks. Its component so far is looked up once.
    labelled = stored(sketches.join(components(confirmed), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"), "sketch"), "labelled")
    large = nodes.filter(F.col("n") > SMALL).select("node", "id")
    if not large.isEmpty():
        large = stored(large.join(labelled.select("id", "label"), "id").select("node", "id", "label"), "large")
        blocks = stored(blocks.union(_branch(large, sketches)), "blocks")
    # Most near copies are linked by now. What is near another component is
    # compared on the full sets, block by block, so that no pairs are listed.
    rest = stored(_in_blocks(blocks.join(labelled, "id"), blocks.count(), _undecided, ("block", "id", "label")), "undecided")
    texts = rows_of(documents.select("doc_id", "text"), rest.select(F.col("id").alias("doc_id")).distinct())
    compared = rest.join(texts.withColumnRenamed("doc_id", "id"), "id")
    labels = components(confirmed.union(_in_blocks(compared, rest.count(), _links, ("a", "b"))))
    near = found.join(classes, ["same_a", "same_b"], "left").join(labels, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return near.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"))
