"""Manifests, aligned tokenizers, found test passages and hard web pages against plain Python; all rows are made up."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus import SCHEMA, prose, sample_rows
from workforce.llm import alignment, decontamination, merkle, page_text
from workforce.llm.jobs import tokenizer_file
from workforce.llm.packing import byte_vocabulary

DOC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).withColumns(
        {"tree": F.lit("t"), "number": F.lit(-1), "links": F.lit(None).cast("int"), "a.b": F.lit(2.5)})


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def check_manifest(rows, found):
    by_lang = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        leaf = sha(*map(written, (doc_id, source, lang, n_chars, text)))
        by_lang[lang].append((doc_id is not None, doc_id, leaf))
    trees = {lang: tree_levels([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in by_lang.items()}
    root = tree_levels([trees[lang][-1][0] for lang in sorted(trees, key=lambda k: (k is not None, k))])[-1][0]
    assert Counter((r["leaf"], r["subroot"], r["root"]) for r in found) == Counter(
        (leaf, tree[-1][0], root) for tree in trees.values() for leaf in tree[0])


def test_manifest_proves_every_row_and_no_changed_one(docs):
    received = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    found = merkle.verify_documents(docs, received).collect()
    check_manifest(sample_rows(), found)
    changed = {r[0] for r in sample_rows() if r[0] is not None and r[0] % 5 == 0 and r[1] and r[1] != r[1].upper()}
    assert {r["doc_id"] for r in found if not r["verified"]} == changed


def test_manifest_of_several_turns(spark):
    rows = [(i, f"t{i}", "en" if i % 50 else None, None, i) for i in range(9001)]
    found = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    check_manifest(rows, found)
    assert all(r["verified"] for r in found)


def test_log_positions_follow_from_subtree_sizes():
    for leaves in (1, 2, 8, 9, 64, 65, 100, 513):
        height = merkle.tree_height(leaves)
        levels = tree_levels([sha(str(i)) for i in range(leaves)])
        log = merkle.append_log(levels[0], height)
        assert len(log) == merkle.subtree_size(leaves, height)
        for level, nodes in enumerate(levels):
            assert [log[merkle.log_position(level, i, leaves, height)] for i in range(len(nodes))] == nodes


def plain_alignment(rows):
    """Groups by walking both token lists at once, then counts over all documents."""
    a_file, b_file = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    a_side = Tokenizer.from_file(a_file)
    a_side.encode_special_tokens = True
    with open(a_file, encoding="utf-8") as f:
        a_token = {i: t for t, i in byte_vocabulary(f.read()).items()}
    b_side = sentencepiece.SentencePieceProcessor(model_file=b_file)

    def b_token(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts, best = [], Counter(), defaultdict(int)
    for doc_id, text, *_ in rows:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        if b"".join(map(b_token, b)) != (" " + (text or "")).encode():
            a, b = [], []
        groups, left, right, ends = [], [], [], [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            if a and ends[0] <= ends[1]:
                left.append(a.pop())
                ends[0] += len(a_token[left[-1]])
            else:
                right.append(b.pop())
                ends[1] += len(b_token(right[-1]))
            if ends[0] == ends[1]:
                groups.append((left, right))
                left, right = [], []
        links = Counter((x, y) for p, q in groups for x in p for y in q)
        counts.update(links.keys())
        found.append((doc_id, groups, links))
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(doc_id, sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), sum(links.values()),
             sum(n for (x, y), n in links.items() if counts[x, y] == best[x]), sum(n * counts[k] for k, n in links.items()),
             sha(";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)) if groups else "")
            for doc_id, groups, links in found]


def test_aligned_tokenizers_match_a_walk_over_both(spark, docs):
    odd = ["<|endoftext|> a", "a▁b", "  two  spaces ", " ", "x" * 5000, "é" * 300 + "😀" * 50, "tab\tand\nline ", "abab" * 900]
    rows = [(i, t, None, None, None) for i, t in enumerate(odd, start=500)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text"))
    want = sorted(map(str, plain_alignment(sample_rows() + rows)))
    for sent in (1 << 19, 200):  # all links sent, and most of them joined
        got = alignment.align_corpus(every, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), sent)
        assert sorted(str(tuple(r)) for r in got.collect()) == want


def test_large_groups_are_linked_by_distinct_ids():
    import numpy as np
    a, b = np.array([1, 1, 2] * 60), np.array([5, 6] * 90)
    one = alignment.Alignment(a, b, np.array([0, 9]), np.array([0, len(a)]), np.array([0, len(b)]))
    links, times = alignment.counted([b""], [one.linked_often(np.array([True]))])
    assert dict(zip(links.tolist(), times.tolist())) == Counter(x << 32 | y for x in a.tolist() for y in b.tolist())


def test_passages_of_test_items_are_found(spark, docs):
    texts = {r[0]: r[1] for r in sample_rows()}
    items = [(1, " ".join(texts[5].split()[10:40])), (2, "no id, HERE!"), (3, " ".join(texts[105].split()[4000:4012])),
             (4, " ".join(prose(77, 30))), (5, None), (6, " ?! "), (7, "é ü"), (7, "é ü"), (None, " ".join(texts[7].split()[:12]))]
    windows = defaultdict(set)
    for item, text in items:
        said = DOC_WORD.findall((text or "").lower())
        for i in range(max(1, len(said) - 9) if said else 0):
            windows[tuple(said[i:i + 10])].add(item)
    want = []
    for doc_id, text, *_ in sample_rows():
        said, hits, found = DOC_WORD.findall((text or "").lower()), set(), set()
        for window, named in windows.items():
            for i in range(len(said) - len(window) + 1):
                if tuple(said[i:i + len(window)]) == window:
                    hits.update(range(i, i + len(window)))
                    found |= named - {None}
        want.append(str((doc_id, len(said), sorted(hits), sorted(found))))
    index = decontamination.index_documents(docs.repartition(3))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.search(index, table).collect()
    assert sorted(str((r["doc_id"], r["n_words"], r["hits"], r["items"])) for r in got) == sorted(want)


def test_readers_of_the_index_hold_few_segments(spark):
    texts = spark.range(4, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), 1 << 20).alias("text"))
    index = decontamination.index_documents(texts)
    assert index.count() == 4
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in index.inputFiles()]
    assert all(f.row_group(i).num_rows <= 2 for f in files for i in range(f.num_row_groups))


def test_words_in_another_order_are_near(spark):
    said = prose(3, 60)
    shuffled = said[:20] + said[20:30][::-1] + ["new"] + said[30:]
    index = decontamination.index_documents(spark.createDataFrame([(1, " ".join(shuffled)), (2, " ".join(said[:25]))], "doc_id long, text string"))
    got = decontamination.search(index, spark.createDataFrame([(9, " ".join(said[20:30]))], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["hits"], r["near_items"]) for r in got} == {1: ([], [9]), 2: ([], [])}


def test_empty_tables(spark):
    empty, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert merkle.verify_documents(empty, F.col("text")).count() == 0
    assert alignment.align_corpus(empty, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).count() == 0
    some = spark.createDataFrame(sample_rows(), SCHEMA)
    assert decontamination.search(decontamination.index_documents(empty), items).count() == 0
    assert decontamination.search(decontamination.index_documents(some), items).where("size(hits) > 0").count() == 0


def said(html):
    return " ".join(text for kind, text in page_text.page_blocks(html) if kind != "dropped")


def test_an_article_survives_what_is_around_it():
    for html in ('<form id="all"><nav>Home</nav><article>the body</article></form>', "<nav><a>Home</a><article>the body</article>",
                 '<div role="search"><main>the body</main></div>', "<main>the body</main><aside><article>a teaser</article></aside>"):
        assert said(html) == "the body"
    assert said('<article>soup <ul class="menu"><li>leek</li></ul><p class="ad">buy</p></article>') == "soup leek"


def test_broken_pages_take_no_longer_than_their_size():
    for piece in ("<a ", "<b>x</i>", "<!--", "<![CDATA[", "<div>", "</"):
        began = time.process_time()
        page_text.page_blocks("<article>" + piece * (500_000 // len(piece)))
        assert time.process_time() - began < 10, piece


def test_a_menu_is_dropped_however_many_pages_the_host_has(spark):
    menu = "<div>Start here and then read all about our many fine offers today</div>"
    texts = {}
    for n in (30, 400):
        rows = [(i, f"http://site.example/{i}", f"{menu if i < 15 else ''}<div>{' '.join(prose(i, 30))}</div>") for i in range(n)]
        found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id < 15")
        texts[n] = sorted((r["page_id"], r["text"]) for r in found.collect())
    assert texts[30] == texts[400] == [(i, " ".join(prose(i, 30))) for i in range(15)]


def test_packed_sequences_can_be_read_back(spark, docs):
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, "").collect()
    decoder = Tokenizer.from_file(tokenizer_file())
    sequences, by_doc = defaultdict(list), Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == len(sequences[r["sequence_id"]]) and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]] += r["ids"]
        if r["piece"] == 0 and r["ids"][-1] == 0:
            by_doc[decoder.decode(r["ids"][:-1], skip_special_tokens=False)] += 1
    assert max(map(len, sequences.values())) <= 2048
    short = Counter(r[1] or "" for r in sample_rows() if len(r[1] or "") < 2000)
    assert all(by_doc[text] == n for text, n in short.items())
