"""Corpus operators against brute force, exact round trips and held-out
accuracy. All texts, pages and credentials here are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vendstream.llm import (benchmark_leaks, block_labeller, fingerprints, html_text, near_copies, packing, passages,
                            quality, secrets, sharding, web_archive)
from vendstream.llm.html_blocks import blocks
from vendstream.llm.tables import stored

DOCUMENTS = "doc_id long, text string, source string, lang string, label string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 8))) for _ in range(3000)]


def prose(words):
    picked = rng.choices(VOCABULARY, k=words)
    return " ".join(w + "." * (n % 9 == 8) for n, w in enumerate(picked))


def edited(text, every):
    return " ".join("changed" if n % every == every - 1 else w for n, w in enumerate(text.split()))


def documents(spark, texts):
    """Rows with these texts, and a column whose name other tables use too."""
    return spark.createDataFrame([(n, t, f"s{n % 3}", "en", "x") for n, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    base = [prose(rng.randint(60, 400)) for _ in range(60)]
    copies = [edited(t, 60) for t in base[:15]] + [edited(t, 25) for t in base[10:30]] + base[:5]
    return [*base, *copies, None, "", "  \n", "word", "word", "two words", "long " * 20000]


def test_shards_are_even_and_gapless_and_grow_by_few_moves(spark, texts, scratch):
    rows = sharding.shard_documents(documents(spark, texts), 4, scratch).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    for r in rows.itertuples():
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = spark.createDataFrame([(n, 10 + n % 7, 1) for n in range(400)], "virtual_slot int, bytes long, rows long")
    old = sharding.edit_map(sizes, 10).toDF("virtual_slot", "shard").cache()
    new = sharding.edit_map(sizes, 11, old).withColumnRenamed("shard", "now")
    both = old.join(new, "virtual_slot").join(sizes, "virtual_slot").toPandas()
    assert len(both) == 400 and both.groupby("now").bytes.sum().max() - both.groupby("now").bytes.sum().min() <= 17
    assert (both.shard != both.now).sum() <= 60
    assert sharding.shard_documents(documents(spark, []), 4, f"{scratch}/none").count() == 0


def test_page_text_is_the_article(spark):
    html = ("<body><nav><ul><li><a href=x>Home</a></ul></nav><div class='cookie-notice'><p>We use cookies.</p></div>"
            "<article><h1>A &amp; B</h1><p>First\n  line<br>second<b>bold</b>.<script>if (a<b) '</p>'</script>"
            "<p>More text of the article, &lt;quoted&gt;.</article><section class=comments><p>Nice one!</p></section>"
            "<footer>Imprint</footer></body>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages, block_labeller.train()).collect()}
    want = "A & B First line secondbold. More text of the article, <quoted>."
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}
    assert blocks("<p>a<p>b &nbsp; c")[1].text == "b c"


def test_labeller_is_right_on_held_out_pages():
    pages = block_labeller.practice_pages(200, np.random.default_rng(77))
    got = np.concatenate(block_labeller.label([p for p, _ in pages], block_labeller.train()))
    assert (got == np.concatenate([np.array(y) for _, y in pages])).mean() > 0.98


def test_packed_pieces_restore_every_text(spark, texts):
    path = packing.default_vocabulary()
    rows = packing.pack_pieces(packing.token_pieces(documents(spark, texts), path)).toPandas()
    whole = Tokenizer.from_file(path)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == whole.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= packing.WINDOW
        assert (window.offset == window.length.cumsum() - window.length).all()
    odd = "It's ÉTÉ STRASSE ß ÷ x² ñ'd ﬁ a_b 12,5% <|endoftext|> \x1c end"
    for text in (odd, odd.replace("<|endoftext|>", ""), "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> <|", "é<|endoftext|>"):
        assert np.frombuffer(packing.WordTokenizer(path).ids(text), "<u4").tolist()[:-1] == whole.encode(
            text, add_special_tokens=False).ids


def test_near_copies_equal_brute_force(spark, texts, monkeypatch):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {n: (len(sets[n]), group[n], group[n] == n) for n in range(len(sets))}
    got = lambda: {r[0]: tuple(r[1:]) for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert got() == want
    # With tiny nodes the trees must branch, and still lose no link.
    monkeypatch.setattr(near_copies, "SMALL", 4)
    assert got() == want
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_near_copies_among_documents_that_share_a_passage(spark, monkeypatch):
    """Most of 600 documents are over half alike, but not near copies. Trees
    must part them without losing the 60 true copies or adding rows."""
    monkeypatch.setattr(near_copies, "SMALL", 64)
    passage = prose(60)
    base = [f"{passage} {prose(45)}" for _ in range(540)]
    copies = [edited(t, rng.choice([40, 60, 80])) for t in base[:60]]
    entered = []
    keep = near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: entered.append(t.count()) or t if (t := keep(df, name)) and name == "nodes" else t)
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(documents(spark, base + copies)).collect()}
    words = [t.lower().split() for t in base + copies]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in words]
    near = [n for n in range(60) if 100 * len(sets[n] & sets[540 + n]) >= 75 * len(sets[n] | sets[540 + n])]
    assert len(near) >= 40 and sum(found[540 + n] == found[n] for n in near) >= 0.98 * len(near)
    assert len(set(found.values())) >= 600 - len(near)
    assert max(entered) <= near_copies.PATHS * near_copies.TREES * 600


def test_a_large_group_of_near_copies_is_linked_before_it_branches(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL", 64)
    entered = []
    keep = near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: entered.append(t.count()) or t if (t := keep(df, name)) and name == "nodes" else t)
    common = " ".join(f"w{n}" for n in range(300))
    found = near_copies.near_copies(documents(spark, [f"{common} end{n}" for n in range(300)])).collect()
    assert len(found) == 300 and len({r.component_id for r in found}) == 1
    assert entered[0] > 300 and not any(entered[1:])


def test_components_are_looked_up_once_however_often_nodes_branch(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL", 16)
    read, sizes, keep = spark.sparkContext.accumulator(0), [], near_copies.components

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def components(links):
        found = keep(links)
        sizes.append(found.count())
        return found.mapInArrow(counted, found.schema)

    monkeypatch.setattr(near_copies, "components", components)
    passage = " ".join(f"shared{n}" for n in range(60))
    base = [f"{passage} " + " ".join(f"own{n}x{k}" for k in range(45)) for n in range(200)]
    found = near_copies.near_copies(documents(spark, base + [f"{t} end" for t in base[:40]])).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id >= 200} == {200 + n: n for n in range(40)}
    assert read.value == sum(sizes) > 0


def test_benchmark_copies_are_found_also_edited(spark, texts):
    items = [prose(40) for _ in range(8)]
    held = {100: items[0], 101: edited(items[1], 8), 102: " ".join(items[2].split()[:25])}
    leaky = documents(spark, texts).union(spark.createDataFrame(
        [(n, f"{prose(50)} {t} {prose(50)}", "s", "en", "x") for n, t in held.items()], DOCUMENTS))
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(leaky, benchmark).collect()}
    assert found == {(100, 0), (101, 1), (102, 2)}
    assert benchmark_leaks.align(np.arange(9), np.arange(9)) == 1.0


def test_benchmark_copies_may_keep_few_seeds(spark):
    """Copies that keep less than half of an item's seeds, also beside a full
    copy, which holds them all."""
    items = [prose(40) for _ in range(4)]
    held = [edited(items[0], 7), " ".join(items[1].split()[:20]), edited(items[2], 7), items[2], " ".join(items[3].split()[:10])]
    leaky = documents(spark, [f"{prose(50)} {t} {prose(50)}" for t in held])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(leaky, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 2)}


def test_a_common_phrase_brings_no_document_and_item_together(spark):
    phrase = "which of the following is"
    items = [(n, f"{phrase} {prose(35)}") for n in range(100)]
    rows = [(n, n, f"{prose(40)} {phrase} {prose(40)}") for n in range(100)]
    rows += [(200 + n, n, f"{prose(40)} {edited(text, 7)} {prose(40)}") for n, text in items[:5]]
    rows = spark.createDataFrame(rows, "row_key long, doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    places = benchmark_leaks.candidate_places(rows, benchmark)
    assert places.filter("row_key < 200").count() < 100
    found = {(r.row_key, r.item_id) for r in benchmark_leaks.leaks_by_row(rows, benchmark).collect()}
    assert found == {(200 + n, n) for n in range(5)}


def test_items_that_share_all_their_seeds_are_each_found(spark):
    item = prose(30)
    benchmark = spark.createDataFrame([(n, item) for n in range(20)], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(documents(spark, [f"{prose(50)} {edited(item, 7)}", prose(80)]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, n) for n in range(20)}


def test_short_benchmark_items_are_found_whole(spark):
    benchmark = spark.createDataFrame([(0, "what is rlhf"), (1, "Define entropy"), (2, "why")], "item_id long, text string")
    texts = ["he asked what is RLHF and left", "what is it", "define entropy", "why not", "why", None, ""]
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (2, 1), (4, 2)}


def test_without_items_or_documents_nothing_is_a_benchmark_copy(spark):
    some, none = documents(spark, [prose(20)]), documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(0, prose(20))], "item_id long, text string")
    assert not benchmark_leaks.benchmark_leaks(some, items.limit(0)).count()
    assert not benchmark_leaks.benchmark_leaks(none, items).count()


def test_benchmark_copies_are_found_without_a_doc_id(spark, scratch):
    item, clean = prose(40), [prose(60) for _ in range(2)]
    rows = [(None, f"{prose(50)} {item}"), (None, clean[0]), (2**60 + 1, item), (2**60 + 1, clean[1])]
    docs = spark.createDataFrame([(n, t, "s", "en", "x") for n, t in rows], DOCUMENTS)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(None, 0, 1.0), (2**60 + 1, 0, 1.0)} and len(found) == 2
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, scratch).collect()
    assert sorted(r.text for r in kept) == sorted(clean)


def test_winnowing_keeps_its_guarantee():
    text = prose(800)
    hashes, positions = fingerprints.winnow(text)
    assert np.all(np.diff(positions) > 0) and np.diff(positions).max() <= fingerprints.WINDOW
    shared = text[500:500 + fingerprints.GRAM + fingerprints.WINDOW - 1]
    assert set(fingerprints.winnow(shared)[0]) & set(hashes)
    assert len(fingerprints.winnow("")[0]) == 0 and len(fingerprints.winnow("ab")[0]) == 1
    assert fingerprints.winnow("a" * 100)[1][0] == fingerprints.WINDOW - 1


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = prose(70)
    rows = documents(spark, [f"{prose(40)}.\n{passage}.\n{prose(40)}", f"{prose(40)}.\n{passage}.\n{prose(30)}", prose(90), None, ""])
    left = passages.remove_passages(rows).collect()
    assert [r.doc_id for r in left] == [1] and passage[:200] not in left[0].text
    original = {r.doc_id: r.text for r in rows.collect()}[1]
    cut = original
    for span in reversed(left[0].removed):
        cut = cut[:span.start] + cut[span.end:]
        assert span.first_doc_id == 0
    assert cut == left[0].text


def test_passages_are_judged_row_by_row(spark):
    """Different texts under one doc_id, repeated rows, rows without a doc_id
    and a column with the name of an output."""
    passage, clean = prose(70), [prose(60) for _ in range(4)]
    rows = [(1, f"{clean[0]}.\n{passage}."), (5, f"{clean[1]}.\n{passage}."), (5, clean[2]), (None, f"{clean[3]}.\n{passage}."),
            (7, f"{passage}."), (7, f"{passage}.")]
    table = spark.createDataFrame([(n, t, "x") for n, t in rows], "doc_id long, text string, removed string").repartition(3)
    left = [(r.doc_id, r.text.strip(), r.removed[0].first_doc_id) for r in passages.remove_passages(table).collect()]
    assert sorted(left, key=str) == sorted([(5, f"{clean[1]}.", 1), (None, f"{clean[3]}.", 1), (7, "", 1), (7, "", 1)], key=str)
    assert passages.remove_passages(table.limit(0)).count() == 0


def test_secrets_are_found_masked_and_scanned_once(spark, scratch):
    key = "AKIA" + "ABCDEFGHIJ12345678"
    rows = documents(spark, [f"é Token = \"abcdefghijkl0123\" and {key}", "password: short", None, "0123456789abcdef", "0123456789abcdef"])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_versions(rows, scratch).collect()}
    assert found == {0: [("assign", 2, 27), ("access", 33, 33 + len(key))], 1: [], 2: [], 3: [("hex", 0, 16)], 4: [("hex", 0, 16)]}
    assert spark.read.parquet(scratch).count() == 4
    secrets.scan_versions(rows, scratch).count()
    assert spark.read.parquet(scratch).count() == 4
    masked = corpus_pipeline.mask_secrets(spark, rows, "").orderBy("doc_id").collect()
    assert [r.text for r in masked] == [f'é {secrets.MASK}" and {secrets.MASK}', "password: short", None, secrets.MASK, secrets.MASK]


def test_quality_filter_on_held_out_documents(spark):
    bad = [n % 4 == 0 for n in range(400)]
    rows = documents(spark, [prose(60) + (" vile" if b else "") for b in bad] + [None, ""])
    labels = spark.createDataFrame([(n, 1, int(b)) for n, b in enumerate(bad[:200])] + [(900, None, None)],
                                   "doc_id long, quality int, toxic int")
    scored = quality.score_documents(rows, quality.fit_classifier(rows, labels)).collect()
    assert {r.doc_id for r in scored if not r.kept} == {n for n, b in enumerate(bad) if b}
    assert quality.fit_classifier(rows, labels.limit(0)) == {"": 0.0}


def test_archives_give_back_every_page(spark, scratch):
    html = {1: "<p>é</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "x" * 100_000}
    pages = spark.createDataFrame([(n, None if n == 1 else f"http://a/{n}\n", h) for n, h in html.items()],
                                  "page_id long, url string, html string")
    packages = web_archive.write_packages(pages, scratch, package_bytes=200)
    found = {r.page_id: r for r in web_archive.read_packages(packages).collect()}
    assert found.keys() == html.keys() and found[2].url == "http://a/2\n" and found[1].url is None
    for n, r in found.items():
        raw = (html[n] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == {3: ("revisit", 2), 5: ("revisit", 4)}.get(n, ("response", None))
        assert r.payload is None or bytes(r.payload) == raw


def test_member_places_in_a_zip64_directory(scratch):
    path = os.path.join(scratch, "wide.zip")
    with zipfile.ZipFile(path, "w") as z:
        for n in range(66_000):
            z.writestr(f"m{n}", str(n))
    with open(path, "rb") as f:
        found = web_archive.members(f, os.path.getsize(path))
        assert len(found) == 66_000
        f.seek(found["m65999"][0])
        assert f.read(found["m65999"][1]) == b"65999"


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = stored(kept, "stage")


def test_pipeline_judges_each_row_by_itself(spark, scratch):
    """Rows without a doc_id, and different or equal rows under one."""
    clean = [prose(60) for _ in range(300)]
    rows = [(n, t + " vile" * (n % 4 == 0), "s", "en", "x") for n, t in enumerate(clean)]
    odd = [(None, prose(60)), (None, prose(60) + " vile"), (900, prose(60)), (900, prose(60) + " vile")]
    docs = spark.createDataFrame(rows + [(n, t, "s", "en", "x") for n, t in odd], DOCUMENTS)
    spark.createDataFrame([(n, 1, int(n % 4 == 0)) for n in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, scratch).collect()
    assert sorted(r.text for r in kept) == sorted(r[1] for r in rows + odd if "vile" not in r[1])

    one, two, three, four = (prose(60) for _ in range(4))
    copies = [(None, one), (5, one), (None, two), (7, three), (7, three), (7, four), (None, None), (3, four)]
    docs = spark.createDataFrame([(n, t, "s", "en", "x") for n, t in copies], DOCUMENTS)
    for table in (docs, stored(docs.repartition(3), "table")):
        kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, table, "").collect()]
        assert sorted(kept, key=str) == sorted([(5, one), (None, two), (7, three), (3, four), (None, None)], key=str)
