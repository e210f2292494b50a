"""Operators for training data against plain Python versions, on small rows made up for the tests."""

import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zipcontours.llm import (
    decontaminate, lattice_lm, licences, packing, pairwise_quality, quality_rules, sampling, simhash, token_counts, token_files, url_rules,
)
from zipcontours.llm.tokens import Encoder, tokenizer_path

ODD = [None, "", " \n\t ", "one", "One TWO\x0bthree\x0cfour", "é ß 漢字 \x1c x\u00a0y", "a b c a b c a b c", "x\nx\n\nx\ny", "#R&D| <b> 100%",
       "word " * 5000, "<|endoftext|> it's  two   spaces\n\n  end ", "É\u0301 n\u0303"]


def texts(seed=1, n=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(40)]
    return ODD + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_the_tokenizer(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    plain = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(3)
    letters = "ab ZéÉ\n\t  ,.'s!9٣\x1c\x85\u00a0\u3000ß漢ΣςİI<|>≠ÿ×"
    for text in [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randint(0, 20))) for _ in range(3000)] + [
            f"ab {t} c{t}" for t in encoder.special]:
        assert np.frombuffer(encoder(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "block"),
             ("org", "/fr/", "allow"), ("org", "/fr/", "block")]
    urls = [None, "no host", "http://", "HTTP://A.Example.NET/en/xy?q#f", "http://example.net/en/", "http://example.net/enx", "x://net",
            "x://net/", "x://badexample.net/en/", "http://b.org?x=/fr/", "http://org/fr/1", "http://network/", "http://com/a://b.net/"] * 20
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    got = {r["page_id"]: r for r in url_rules.judge_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits)[3:] if fits else (None, "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, *best), url


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.measured(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
        assert [r[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_binomial_tail_is_exact(spark):
    k, n, p = 7, 500, 0.03
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_rules_reject_symbol_junk_and_few_good_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        bad = i % 6 == 0
        rows.append((i, " ".join(w + "#" * bad for w in words), "en", int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality_rules.apply_quality_rules(table.drop("quality"), table.select("doc_id", "quality")).join(table.select("doc_id", "quality"), "doc_id")
    assert got.where("quality = 0 and kept").count() == 0
    assert got.where("quality = 1 and not kept").count() <= 0.02 * 2500
    few = quality_rules.apply_quality_rules(table.drop("quality"), table.select("doc_id", "quality").limit(50))
    assert few.where("not kept").count() == 0  # too few labels for a safe cutoff
    assert quality_rules.apply_quality_rules(empty(table), table.select("doc_id", "quality")).count() == 0


def test_languages_with_few_hundred_good_documents_are_judged(spark):
    rng = random.Random(6)
    rows = []
    for lang, good in (("en", 2000), ("fr", 300), ("de", 240), ("xx", 100)):
        for i in range(good + 20):
            words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
            rows.append((len(rows), " ".join(w + "#" * (i >= good) for w in words), lang, int(i < good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality_rules.apply_quality_rules(table.drop("quality"), table.select("doc_id", "quality"))
    rejected = got.where("not kept").join(table.select("doc_id", "quality"), "doc_id").groupBy("lang", "quality").count().collect()
    assert {tuple(r) for r in rejected} == {("en", 0, 20), ("fr", 0, 20), ("de", 0, 20)}  # xx has too few labels


def test_pairwise_scores_tell_held_out_documents_apart(spark, docs):
    rng = random.Random(7)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(30 + i % 40)), 1) for i in range(300)]
    rows += [(300 + i, t.upper() + "!!", 0) for i, t, _ in rows[:100]]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = pairwise_quality.learn_quality(table, table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    held_out = pairwise_quality.quality_scored(table.where("doc_id % 2 = 1"), model)
    assert held_out.where("predicted = quality").count() >= 0.97 * held_out.count()
    odd = pairwise_quality.quality_scored(docs, model)
    assert odd.where("score between 0 and 1").count() == docs.count()
    unlearned = pairwise_quality.learn_quality(table, table.where("false").select("doc_id", "quality"))
    assert pairwise_quality.quality_scored(docs, unlearned).count() == docs.count()


@pytest.mark.parametrize("limits", [{}, {"documents": 3}, {"attention": 2500}])
@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packed_sequences_keep_every_capacity(spark, limits, score):
    rng = random.Random(9)
    rows = [(i, rng.choice([1, 2, 3, 5, 17, 30, 50])) for i in range(500)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long").repartition(5), 50, score=score, **limits).collect()
    assert sorted((r["doc_id"], r["length"]) for r in packed) == rows
    bins = {}
    for r in packed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 50 and len(held) <= limits.get("documents", 50)
        assert sum(n * n for _, n in held) <= limits.get("attention", 2500)
    if not limits:
        assert len(bins) <= 1.02 * sum(n for _, n in rows) / 50 + 1


def test_documents_and_attention_cost_count_in_the_choice_of_a_bin():
    # The last piece leaves no token free in any bin; the one with two pieces has the least left of documents.
    assert packing.plan_bins({19: 2, 17: 1, 2: 1, 1: 1}, 20) == [(2, [(19, 1)]), (1, [(17, 1), (2, 1), (1, 1)])]


def test_pieces_join_to_the_documents_ids(docs):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    pieces = packing.document_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 64, 2).orderBy("doc_id", "piece").collect()
    for doc in docs.collect():
        own = [p for p in pieces if p["doc_id"] == doc["doc_id"]]
        assert b"".join(bytes(p["ids"]) for p in own) == encoder(doc["text"] or "") + b"\2\0\0\0"
        assert all(p["length"] == 64 for p in own[1:]) and [p["piece"] for p in own] == list(range(len(own)))
        assert all(p["start"] == sum(q["length"] for q in own[:i]) for i, p in enumerate(own))


def test_fingerprints_equal_a_bitwise_count():
    for text in [t or "" for t in texts()]:
        words = [w.translate(str.maketrans(lattice_lm.UPPER, lattice_lm.LOWER)) for w in re.findall(r"[^\x20\x09-\x0d]+", text)]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert simhash.fingerprint(text, 3) % 2**64 == want


@pytest.mark.parametrize("max_group", [2048, 4])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, max_group):
    monkeypatch.setattr(simhash, "FEW_OPEN", 6 if max_group == 4 else simhash.FEW_OPEN)
    rng = random.Random(11)
    prints = {0, 2**64 - 1}
    for _ in range(30):
        x = rng.getrandbits(64)
        for _ in range(12):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(x)
    prints = sorted(prints)
    table = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in prints], "fp long")
    links = [(r[0] % 2**64, r[1] % 2**64) for r in simhash.fingerprint_links(table, 3, max_group).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        root = {x: x for x in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(y for y in prints if find(y) == find(x)) for x in prints}

    assert groups(links) == groups((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_near_duplicates_take_the_smallest_id(spark, docs):
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1000).unionByName(docs)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(copies).collect()}
    assert len(got) == copies.count() and all(got[i + 1000] == got[i] <= i for i in range(docs.count()))
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_licences_are_found_and_ordinary_text_is_not(spark):
    rng = random.Random(13)
    rows = [(i, "\n".join(" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(12)) for _ in range(4))) for i in range(60)]
    rows += [(100, "some text\nReleased under the MIT License."), (101, "This file is licensed under the Apache License, Version 2.0."),
             (102, "A driving licence is needed."), (103, None), (104, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(table, licences.learn_licences(table)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(100, 1, "MIT"), (101, 0, "Apache-2.0")}


def test_notices_are_found_across_line_breaks(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use it.")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:")
    rng = random.Random(14)
    prose = [" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(12)) for _ in range(300)]
    rows = [(i, "\n".join(prose[4 * i:4 * i + 4])) for i in range(60)]
    want = Counter({(None, i, "MIT"): 2 for i in range(30)})
    for family, notice, start in (("MIT", mit, "Permission"), ("GPL-3.0", gpl, "under the"), ("BSD-3-Clause", bsd, "Redistribution")):
        for width in (40, 72, 80, 1000):
            wrapped = textwrap.wrap(notice, width, initial_indent=" * ", subsequent_indent=" * ")
            text = "\n".join([*prose[240:240 + width % 7], "", *wrapped, *prose[250:255]])
            want[len(rows), text[:re.search(start.replace(" ", r"\W+"), text).start()].count("\n"), family] += 1
            rows.append((len(rows), text))
    rows += [(None, "SPDX-License-Identifier: MIT\n" * 30)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["paragraph"], r["family"]) for r in licences.find_licences(table, licences.learn_licences(table)).collect())
    assert found == want


def test_a_text_without_telling_words_holds_too_little_of_every_notice():
    notices = [n for texts in licences.NOTICES.values() for n in texts]
    telling = set(licences.telling_words(notices))
    for notice in notices:
        words = re.findall("[a-z0-9]+", notice.lower())
        pairs = set(zip(words, words[1:], strict=False))
        held = {pair for pair in pairs if not telling & set(pair)}
        assert len(held) < licences.MIN_WORDING * len(pairs), notice


def test_spellings_and_expected_pieces_equal_all_segmentations():
    pieces = {" ": -3.0, " a": -1.0, " ab": -2.0, "a": -1.5, "b": -1.0, "ab": -2.0, "bab": -2.5}
    lattice = lattice_lm.Lattice(list(pieces), np.array([-5.0] * 256 + [-1.0, *pieces.values()]))
    weights = dict(zip(pieces, lattice.weights[lattice_lm.PIECES:], strict=True))

    def every(text):
        """All ways to cut a text: probability and pieces (bytes for characters without one)."""
        if not text:
            yield math.exp(lattice.weights[lattice_lm.STOP]), []
        for n in range(1, len(text) + 1):
            part = text[:n]
            if part in weights or n == 1:
                p = weights[part] if part in weights else sum(lattice.weights[b] for b in part.encode())
                for q, rest in every(text[n:]):
                    yield math.exp(p) * q, [*([part] if part in weights else part.encode()), *rest]

    words, counts = ["a", "ab", "abab", "baab", "b漢a漢", "é"], np.array([1.0, 2, 3, 4, 5, 6])
    want = np.zeros(len(lattice.weights))
    for word, count, got in zip(words, counts, lattice.spell(words), strict=True):
        ways = list(every(" " + word))
        total = sum(p for p, _ in ways)
        assert got == pytest.approx(math.log(total))
        want[lattice_lm.STOP] += count
        for p, parts in ways:
            for part in parts:
                want[part if isinstance(part, int) else lattice_lm.PIECES + list(pieces).index(part)] += count * p / total
    assert lattice.spell(words, counts) == pytest.approx(want)
    assert lattice.spell(["漢" * 400, "a"])[0] < -1000 and len(lattice.spell([])) == 0


def test_fitting_makes_the_learned_words_likelier(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = [("the", 50), ("house", 9), ("houses", 3), ("zyqx", 1), ("漢字", 2)]
    table = spark.createDataFrame(words, "word string, count long")
    counts = np.array([n for _, n in words])
    totals = [(lattice_lm.fit_lattice(table, *lattice_lm.vocabulary(path), rounds=n).spell([w for w, _ in words]) * counts).sum()
              for n in range(4)]
    assert totals == sorted(totals)


def test_text_scores_do_not_depend_on_the_frequent_words(docs):
    table = docs.withColumn("learn", F.col("doc_id") % 3 != 0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    few, many = ({r["doc_id"]: r for r in lattice_lm.text_scores(table, "learn", path, frequent=n).collect()} for n in (5, 10_000))
    learned = Counter(w for i, t in enumerate(texts()) if i % 3 for w in [*re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower()), b"\n"])
    n, v = sum(learned.values()), len(learned)
    for i, text in enumerate(texts()):
        tokens = [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b"\n"]
        assert few[i]["score"] == pytest.approx(many[i]["score"]) and few[i]["score"] < 0
        assert (few[i]["n_tokens"], few[i]["n_known"], few[i]["train_tokens"]) == (len(tokens), sum(t in learned for t in tokens), n)
        assert few[i]["base_score"] == pytest.approx(sum(math.log10((learned[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))


def test_token_files_give_back_what_was_written(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    token_files.write_token_files(docs, f"{scratch}/ids", path, 2)
    start = 0
    for r in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = encoder(texts()[r["doc_id"]] or "") + b"\2\0\0\0"
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    ids = np.random.default_rng(0).zipf(1.1, 200_000).clip(0, 2**32 - 1).astype("<u4")
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(17)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 13, 20])))) for i in range(12)] + [(99, None)]
    rows = []
    for i in range(80):
        own = rng.choices(words, k=rng.randint(0, 40))
        given = (rng.choice(items)[1] or "").upper().split()
        rows.append((i, ", ".join(own[:10] + given[rng.randint(0, 3):] + own[10:])))
    rows.append((80, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (10, 10_000):
        found = decontaminate.benchmark_hits(docs, table, block_words=block_words).withColumn("n_hit", decontaminate.words_hit(F.col("hits")))
        for r in found.collect():
            own, hit, held = re.findall("[0-9a-z]+", (r["text"] or "").lower()), set(), set()
            for item, text in items:
                parts = (text or "").split()
                for s in range(max(1, len(parts) - 12) if parts else 0):
                    window = parts[s:s + 13]
                    for at in range(len(own) - len(window) + 1):
                        if own[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            held.add(str(item))
            assert (r["n_words"], r["n_hit"], {h["item"] for h in r["hits"]}) == (len(own), len(hit), held)


def test_copies_of_a_benchmark_item_are_collected_once(spark, monkeypatch):
    collected = []
    windows = decontaminate.Windows
    monkeypatch.setattr(decontaminate, "Windows", lambda items, *rest: collected.extend(items) or windows(items, *rest))
    items = spark.createDataFrame([(1, "a b c")] * 500 + [(2, "d e f")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a b c y")], "doc_id long, text string")
    assert [h["item"] for h in decontaminate.benchmark_hits(docs, items).first()["hits"]] == ["1"]
    assert sorted(collected) == [("1", "a b c"), ("2", "d e f")]


def test_repeated_words_of_an_item_make_one_window():
    windows = decontaminate.Windows([("1", "a " * 1000), ("2", "a b " * 1000)], 13, {})
    assert sum(len(parts) for lengths in windows.by_word.values() for parts in lengths.values()) == 3
    assert windows.hits([b"x", *[b"a"] * 50_000, b"b", *[b"a", b"b"] * 6, b"a"]) == [(1, 50_001, "1"), (50_000, 50_015, "2")]


def test_token_totals_for_every_limit(spark):
    lengths = [0, 0, 3, 7, 7, 1500, 5000]
    table = spark.createDataFrame([(n,) for n in lengths], "n int")
    rows = token_counts.length_histogram(table, F.col("n")).collect()
    assert {r["context_limit"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["context_limit"]
        assert (r["n_docs"], r["n_longer"]) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert r["tokens_within"] == sum(n for n in lengths if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths) and r["tokens_total"] == sum(lengths)
    assert token_counts.length_histogram(empty(table), F.col("n")).count() == 0


def test_samples_are_the_rows_with_the_lowest_hashes(spark):
    table = spark.range(20_000).withColumnRenamed("id", "doc_id").repartition(7)
    for at_most in (100, 30_000):
        want = [r[0] for r in table.orderBy(F.xxhash64("doc_id")).limit(at_most).collect()]
        assert [r[0] for r in sampling.lowest_hashes(table, 20_000, at_most).collect()] == want
    assert sampling.lowest_hashes(empty(table), 0, 10).count() == 0
