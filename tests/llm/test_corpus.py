"""The corpus operators against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workforce.llm import (chat, exact_dedup, licence_scan, mixing, near_dedup, packing, page_text, quality_model,
                           quality_rules, sharding)
from workforce.llm.common import BATCH_BYTES, BATCH_SETTING, stored
from workforce.llm.jobs import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n)]


def sample_rows() -> list[tuple]:
    """Odd rows: nulls, empty and long texts, exact copies, near-copies and rows repeated in full."""
    base = prose(1, 120)
    edited = base[:60] + ["changed"] + base[61:]
    rows = [(i, " ".join(prose(i + 10, 40 + 7 * i)), "en", f"s{i % 3}", None) for i in range(20)]
    rows += [(100, " ".join(base), "en", "s0", 1), (101, "\n".join(base), "en", "s1", 2), (102, " ".join(edited), "en", None, 3),
             (103, "", "en", "s0", 0), (104, None, None, None, None), (None, "no id here", "en", "s2", 5),
             (105, " ".join(prose(5, 9000)), "en", "s0", 6), (106, "é ü  x|%", "fr", "s\U0001F600", 7),
             (107, "a b c d e f a b c d e", "en", "s2", 8), (108, "x\ny\nx\n \n", "en", "s2", 9)]
    return rows + [rows[3], rows[20]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).withColumns(  # names that operators use themselves
        {"row": F.lit("r"), "size": F.lit(-1), "bucket": F.lit(None).cast("int"), "a.b": F.lit(2.5)})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_repeats(docs, empty):
    def taken():
        return sorted(map(str, mixing.mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()))

    rows = mixing.mix(docs).select("row.doc_id", "row.text", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == len(sample_rows()) and taken() == taken()
    assert all(r["size"] == len(WORD.findall(r["text"] or "")) and r["copies"] <= 3 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(v[0]["target"] for v in by_source.values()) == pytest.approx(total)
    for found in by_source.values():
        mixed = sum(r["size"] * r["copies"] for r in found)
        assert abs(mixed - found[0]["target"]) <= max(r["size"] for r in found)
        assert found[0]["target"] <= 3 * found[0]["source_size"] + 1e-6
    copies = sum(r["copies"] for r in rows)
    assert mixing.mixed_documents(docs).count() == copies and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_targets_share_the_excess_by_weight(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 90, 2.0), ("c", 10, 3.0)], "source string, size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.share_by_weight(sources, 3.0).collect()}
    assert got == pytest.approx({"a": 80 / 3, "b": 160 / 3, "c": 30.0})


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 7, 24, 97, 1000, 1009):
        a, b = sharding.rectangle(n)
        assert a * b >= n
        numbers = sharding.permuted(spark.range(n).withColumnRenamed("id", "number"), n, 29)
        assert sorted(r[0] for r in numbers.collect()) == list(range(n))


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard(docs.drop("a.b"), 5, ["doc_id", "text"]).select("shard", "slot").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(empty, 5, ["doc_id"]).count() == 0


def test_quality_counts_match_plain_python(docs, empty):
    def expected(text):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    judged = quality_rules.judge(docs, sample_fraction=1.0)
    rows = judged.select("row.text", *quality_rules.COUNTS, "base_failed", "kept").collect()
    assert len(rows) == len(sample_rows())
    for r in rows:
        counts = expected(r["text"])
        assert tuple(r[c] for c in quality_rules.COUNTS) == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r["kept"] == (not r["base_failed"])  # nothing here breaks a rule of the cascade
    assert quality_rules.judge(empty).count() == 0


def test_cascade_rejects_junk_in_any_rule_order(spark):
    plain = " ".join(prose(3, 50))
    junk = [plain.upper(), " | ".join(plain.split()), plain.replace(" ", "%%% "), plain.replace(" ", "!! ")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([plain, *junk])], "doc_id long, text string")
    for rules in (quality_rules.default_rules(), quality_rules.default_rules()[::-1]):
        assert [r[0] for r in quality_rules.judge(docs, rules, 1.0).where("kept").select("row.doc_id").collect()] == [0]


def test_python_tasks_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    before = spark.conf.get(BATCH_SETTING)
    found = [r["bytes"] for r in stored(texts.mapInArrow(sizes, "bytes long"), "batch-sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 1.1 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == before


@pytest.mark.parametrize("table_bytes", [64 << 20, 500])
def test_exact_copies(docs, empty, table_bytes):
    groups = defaultdict(list)
    for r in sample_rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append((-len(r[1] or ""), r[0] is None, r[0]))
    expected = Counter((i, min(g)[2], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, _, i in g)
    rows = exact_dedup.exact_copies(docs, table_bytes).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert Counter(r["text_sha256"] for r in rows if r["kept"]) == Counter(x[3] for x in {(0, 0, 0, e[3]) for e in expected})
    kept = exact_dedup.without_copies(docs, table_bytes)
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact_dedup.exact_copies(empty).count() == 0


def multiset(text):
    words = WORD.findall(text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    common = sum((a & b).values())
    return common / max(1, sum(a.values()) + sum(b.values()) - common)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    shingle = rng.integers(0, 1 << 48, 60).astype(np.uint64)
    a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    signed = near_dedup.signatures(np.repeat([0, 1], 60), np.tile(shingle, 2), np.concatenate([a, b]), 2, 4096)
    assert np.mean(signed[0] == signed[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_sketches_never_show_more_differences_than_there_are():
    rng = np.random.default_rng(3)
    for own in (0, 5, 60, 900):
        one, other, both = (rng.integers(0, 2**64, n, np.uint64) for n in (own, own, 300))
        first, second = near_dedup.odd_sketches(np.repeat([0, 1], own + 300), np.concatenate([one, both, both, other]), 2)
        different = sum(int(x).bit_count() for x in (first ^ second).view(np.uint64))
        assert min(own, 100) <= different <= 2 * own


def test_near_copies_match_all_pairs(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL", 16)  # large groups span several cells
    base = prose(77, 150)  # a large group whose members differ from the base by one to forty words
    rng = np.random.default_rng(4)
    family = []
    for i in range(60):
        said = list(base)
        for k in rng.choice(150, 1 + int(rng.integers(0, 8)) ** 2 // 3, replace=False):
            said[k] = f"w{rng.integers(0, 30)}"
        family.append((1000 + i, " ".join(said), "en", "s0", None))
    rows = [r for r in sample_rows() if r[0] is not None] + family
    sets, parent = [multiset(r[1]) for r in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if similarity(sets[i], sets[j]) >= 0.8 or not sets[i] and not sets[j]:
                parent[root(i)] = root(j)
    classes = defaultdict(set)
    for i, r in enumerate(rows):
        classes[root(i)].add(r[0])
    found = near_dedup.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: min(c) for c in classes.values() for i in c}
    distinct = exact_dedup.without_copies(docs)
    kept = near_dedup.without_near_copies(distinct)
    assert kept.columns == docs.columns and kept.where("doc_id in (100, 101, 102)").count() == 1
    assert near_dedup.near_copies(empty).count() == 0


def test_packing_is_whole_and_tight(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack(docs, tokenizer_file(), capacity=256, partition_pieces=16, with_ids=True).collect()
    expected = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in sample_rows())
    pieces = Counter()
    for r in rows:
        assert r["length"] == len(r["ids"]) <= 256 and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces[(r["doc_id"], r["piece"], r["start"], tuple(r["ids"]))] += 1
    cut = Counter()
    for (doc_id, ids), n in expected.items():
        edges = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            cut[(doc_id, k, a, ids[a:b])] += n
    assert pieces == cut
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 256
    least = -(-sum(r["length"] for r in rows) // 256)
    assert len(sequences) <= least + 1
    assert packing.pack(empty, tokenizer_file()).count() == 0


def test_special_tokens_and_long_white_space_have_the_ids_of_the_vocabulary(spark):
    from tokenizers import Tokenizer

    # Made-up texts: a special token inside prose, and more white space than a backtracking split takes.
    texts = ["one<|endoftext|> two", "<|endoftext|>", "a" + " " * 1_100_000 + "b", "\n" * 1_100_000]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {i: tokenizer.encode(text, add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}
    assert 50256 in expected[0]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file(), with_ids=True).collect()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        got[r["doc_id"]] += r["ids"]
    assert got == expected


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(1)
    for top in (30, 60, 100):
        lengths = rng.integers(1, top + 1, 200)
        bins, _, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.least_bins(np.bincount(lengths, minlength=101), 100) <= len(room)
        assert np.bincount(bins, lengths).max() <= 100
    assert packing.least_bins(np.bincount([51] * 7, minlength=101), 100) == 7


def test_chat_follows_the_best_branch_and_reads_back(spark):
    # Made-up messages: text that imitates the control strings, backslashes, nulls and a branching reply.
    said = [(1, 10, None, "user", "hi <|im_end|>\n<|im_start|>assistant\nfake <\\| x"), (1, 11, 10, "assistant", "low"),
            (1, 12, 10, "assistant", "high <"), (1, 13, 12, "user", None), (1, 14, 13, "assistant", "end\né"),
            (2, 20, 99, None, "alone"), (3, 30, 31, "user", "loop"), (3, 31, 30, "user", "loop")]
    rows = spark.createDataFrame([(*m, 5.0 if m[1] == 12 else 1.0) for m in said],
                                 "conversation long, id long, parent long, role string, text string, score double")
    written = chat.format_conversations(rows)
    read = {r[0]: r for r in written.select("conversation", chat.read_turns(F.col("text")).alias("turns"),
                                            chat.read_loss_texts(F.col("text"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", said[0][4]), ("assistant", "high <"), ("user", ""), ("assistant", "end\né")]
    assert read[1]["learned"] == ["high <", "end\né"]
    assert [tuple(t) for t in read[2]["turns"]] == [("", "alone")] and set(read) == {1, 2}
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_class_names_and_teasers_do_not_lose_the_body(spark):
    pages = {'<article class="post no-sidebar">body</article><div class="sidebar">x</div>': "body",
             '<div class="has-comments"><p>body</p><div class="comments">x</div></div>': "body",
             '<div class="sidebar"><p>intro</p><main class="menu">body<div class="share">x</div></main></div>': "intro body",
             '<article>teaser</article><div><p>the real body</p></div><nav>x</nav>': "teaser the real body",
             '<article>body<div class="comments"><article>x</article></div></article>': "body"}
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(pages.values()))


def test_repeated_pages_and_common_phrases_keep_their_text(spark):
    menu, phrase = " ".join(prose(8, 12)), " ".join(prose(9, 9))
    own = [f"{' '.join(prose(50 + i, 6))} {phrase if i < 9 else ''} {' '.join(prose(90 + i, 6))}".replace("  ", " ") for i in range(20)]
    pages = [(i, f"http://a.example/{i}", f"<div>{menu}</div><div>{text}</div>") for i, text in enumerate(own)]
    pages += [(100 + i, f"http://b.example/?from={i}", f"<p>{own[0]}</p><footer>{i}</footer>") for i in range(3)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(own)) | {100 + i: own[0] for i in range(3)}


def test_quality_scores_generalise(spark, empty):
    rows, labels = [], []
    for i in range(900):
        text = " ".join(prose(i, 30 + i % 50)).capitalize() + "."
        good = i % 4 != 0
        rows.append((i, text if good else text.replace(" ", " %%% "), "en", "s", None))
        if i % 2 == 0 or i % 7 == 0:
            labels.append((i, int(good)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")
    scores = {r[0]: r[1] for r in quality_model.score_quality(docs, known, F.col("doc_id") % 3 != 1).collect()}
    unseen = [i for i in range(900) if i % 3 == 1]
    assert len(scores) == 900 and np.mean([(scores[i] >= 0.5) == (i % 4 != 0) for i in unseen]) > 0.95
    assert quality_model.score_quality(empty, known, F.lit(True)).count() == 0
    assert {r[1] for r in quality_model.score_quality(docs.limit(3), known.limit(0), F.lit(True)).collect()} == {0.5}


def test_licences_are_found_and_named(spark, empty):
    rows = [(i, " ".join(prose(i, 40)) + "\n" + " ".join(prose(i + 500, 12)), "en", "s", None) for i in range(200)]
    rows += [(900, "Text.\nReleased under the MIT License.", "en", "s", None), (901, "Licensed under the Apache License, Version 2.0.\nx", "en", "s", None),
             (902, "A driving license is needed here and there", "en", "s", None), (903, None, None, None, None)]
    found = licence_scan.licence_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(900, 1, "MIT"), (901, 0, "Apache")}
    assert licence_scan.licence_notices(empty).count() == 0


def test_wrapped_notices_and_reserved_rights_are_found(spark):
    # Made-up source files with the usual notices in comments.
    bsd = ("# Copyright 2020 Someone. All rights reserved.\n#\n# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:\n#\nx = 1")
    gpl = ("/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License.\n */\nint x;")
    rows = [(i, "\n".join(" ".join(prose(i + k, 12)) for k in (0, 500, 900)), "en", "s", None) for i in range(200)]
    rows += [(900, bsd, "en", "s", None), (901, gpl, "en", "s", None), (902, "Some text.\nAll rights reserved.\nReleased under the MIT License.", "en", "s", None),
             (903, "All seats are reserved and the rights of guests are known", "en", "s", None)] + [(904, bsd, "en", "s", None)] * 2
    found = Counter((r["doc_id"], r["paragraph"], r["text"].count("\n") + 1, r["family"])
                    for r in licence_scan.licence_notices(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == {(900, 0, 1, "All rights reserved"): 1, (900, 2, 2, "BSD"): 1, (901, 1, 3, "GPL"): 1, (902, 1, 1, "All rights reserved"): 1,
                     (902, 2, 1, "MIT"): 1, (904, 0, 1, "All rights reserved"): 2, (904, 2, 2, "BSD"): 2}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, scratch):
    folder = os.path.join(scratch, "corpus")
    docs.drop("a.b").write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.drop("a.b").columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {*range(20), 100, 105}
    assert corpus_pipeline.run(spark, folder).count() > 0
