"""Token alignment, repeated lines and phrases against plain versions that
hold everything in memory. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendstream.llm import collocations, line_copies, token_alignment

DOCUMENTS = "doc_id long, text string, lang string, row_key string"
rng = random.Random(3)


def table(spark, rows):
    """Documents with a column whose name the operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], DOCUMENTS).repartition(5)


def aligned(text, a, b):
    """Groups of (A ids, B ids) by walking both token lists side by side."""
    letters = token_alignment._byte_letters()
    ones = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    others = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    whole = (" " + text).encode()
    if not text or b"".join(x for _, x in ones) != whole or b"".join(x for _, x in others) != whole:
        return []
    found, at_a, at_b = [([], [])], 0, 0
    while ones or others:
        if at_a <= at_b:
            i, x = ones.pop(0)
            found[-1][0].append(i)
            at_a += len(x)
        else:
            i, x = others.pop(0)
            found[-1][1].append(i)
            at_b += len(x)
        if at_a == at_b:
            found.append(([], []))
    return found[:-1]


def test_tokens_align_like_a_walk_over_both(spark):
    odd = ["a  b", " lead", "trail ", "\n\nx\t y", "<|endoftext|> <s> <0x41>", "é ﬁ 中文 😀 ①", "it's 12,5% a　b", "\x1c \x85 c",
           "▁ not kept", "=" * 5000, "ab" * 3000 + " end", None, "", " ", "word", "word"]
    texts = odd + ["".join(rng.choices("ab 's1.,\n\t é中😀xyz", k=rng.randint(1, 60))) for _ in range(150)] + ["The token of the text. " * 4000]
    a_path, b_path = token_alignment.default_vocabularies()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    groups = [aligned(t or "", a, b) for t in texts]
    links = [Counter((x, y) for one, other in g for x in one for y in other) for g in groups]
    held = Counter(pair for each in links for pair in each)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = {}
    for n, (g, each) in enumerate(zip(groups, links)):
        said = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in g)
        want[n] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(each.values()),
                   hashlib.sha256(said.encode()).hexdigest() if g else "",
                   sum(k for (x, y), k in each.items() if held[x, y] == most[x]), sum(k * held[p] for p, k in each.items()))
    rows = token_alignment.align_tokens(table(spark, [(n, t, "en") for n, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows} == want
    assert token_alignment.align_tokens(table(spark, [])).count() == 0


def test_pointers_lead_to_the_last_token_of_a_group():
    one, other = token_alignment.groups(np.array([2, 4, 6, 9]), np.array([3, 5, 6, 7, 9]))
    assert one.tolist() == [0, 0, 0, 1] and other.tolist() == [0, 0, 0, 1, 1]


@pytest.mark.parametrize("ranges", [1, 40])
def test_repeated_lines_stay_in_the_last_document_only(spark, ranges):
    lines = [f"{n} " + "".join(rng.choices("abcdé ", k=rng.choice([20, 37, 38, 39, 60]))) for n in range(40)] + ["", "short"]
    def text():
        return "\n".join(rng.choice(["", " \t"]) + (x.upper() if rng.random() < 0.2 else x) for x in rng.choices(lines, k=rng.randint(0, 9)))
    hot = "a line that a third of all the documents hold, word for word"
    rows = [(n // 2 if n < 20 else n, text() + ("\n" + hot) * (n % 3), "en") for n in range(300)]
    rows += [(None, hot, "en"), (None, hot + "\n" + lines[0], "en"), (400, None, "en"), (401, "", "en"), (402, ("x" * 50 + "\n") * 9000, "en")]
    blanks, lower = " \t\n\v\f\r", {c: c + 32 for c in range(65, 91)}
    holders, keys = defaultdict(set), [[x.strip(blanks).translate(lower) for x in (t or "").split("\n")] for _, t, _ in rows]
    name = [(d is not None, d if d is not None else n) for n, (d, _, _) in enumerate(rows)]
    for doc, ks in zip(name, keys):
        for k in ks:
            holders[k].add(doc)
    want = Counter()
    for (doc_id, t, _), doc, ks in zip(rows, name, keys):
        if doc_id is None:  # which of these comes last is open, but here an id does
            assert max(holders[hot]) != doc
        left = [x for x, k in zip((t or "").split("\n"), ks) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc]
        want[doc_id, "\n".join(left), len(ks), len(ks) - len(left)] += 1
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = line_copies.without_repeated_lines(table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == want
    assert line_copies.without_repeated_lines(table(spark, [])).count() == 0


def test_texts_are_read_once_for_their_repeated_lines(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "row_key long, doc_id long, text string"
    rows = spark.createDataFrame([(n, n, f"{'a notice on every page ' * 3}\nline {n}") for n in range(50)], schema)
    bitmaps = line_copies.keep_bitmaps(rows.mapInArrow(count, schema)).collect()
    assert {(b.row_key, b.n_dropped) for b in bitmaps} == {(n, 1) for n in range(49)}
    assert read.value == 50


def plain_collocations(rows, least, listed):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    around[p[k:k + size]] = max(around[p[k:k + size]], a)
        best = []
        for p, a in candidates.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(v for p, v in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(best)[:listed], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaves, numbered", [(2_000_000, 1 << 20), (400, 6)])
def test_phrases_rank_like_plain_counts(spark, monkeypatch, leaves, numbered):
    """With small groups, heavy prefixes are split by further words; with few
    numbers, most words go by their hash."""
    monkeypatch.setattr(collocations, "GROUP_LEAVES", leaves)
    monkeypatch.setattr(collocations, "NUMBERED_WORDS", numbered)
    monkeypatch.setattr(collocations, "SLICE", 5000)
    words = ["".join(rng.choices("abcdeé中", k=rng.randint(1, 4))) for _ in range(12)]
    def text():
        return "".join(rng.choice(["new york ", "The Big apple pie ", "a b ", rng.choice(words) + rng.choice([" ", "  ", "\t", ". ", "\n"])])
                       for _ in range(rng.randint(0, 80)))
    rows = [(n, text(), rng.choice(["en", "de", None])) for n in range(300)] + [(5, None, "en"), (6, "", None), (7, "word", "fr")]
    got = collocations.collocations(table(spark, rows), 5, 60).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows, 5, 60)
    assert collocations.collocations(table(spark, [])).count() == 0
