"""Corpus operators against plain versions of themselves, on rows made up for the tests."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cropgap.llm import (licenses, mixing, personal_data, pieces, simhash, token_coder, token_files, toxicity, url_filter,
                         vector_search, winnowing)

LONG = " ".join(f"w{i % 977}" for i in range(20_000))
ODD = [(1, None), (2, ""), (3, "  two  spaces\n\tand　wide é 😀 "), (4, LONG), (5, "same text twice over here"),
       (6, "same text twice over here"), (6, "same text twice over here"), (None, "a row without an id")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, an empty and a very long text, repeated rows, and a column named like a result."""
    rows = [(i, t, "en", None if i == 2 else "s", 0, "x", 9) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string, slot int")


def test_licenses_use_up_their_sentences(spark):
    apache = ". ".join(licenses.SENTENCES[k] for k in ("apache-notice", "apache-use", "apache-copy"))
    docs = spark.createDataFrame([(1, f"Words.\n*** {apache}. ***\nReleased under the MIT License."), (2, "licensed under nothing"), (3, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert found[1].licenses == ["Apache-2.0", "MIT"] and len(found[1].sentences) == 4
    assert found[2].licenses == found[3].licenses == []


APACHE = """/*
 * Copyright 2020 Some Author
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 */"""
MIT = """Copyright (c) 2020 Some Author
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """# Tool is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAME = """3. Neither the name of Some Company nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""


def test_wrapped_license_texts_are_found(spark):
    texts = {APACHE: "Apache-2.0", MIT: "MIT", GPL: "GPL-3.0", BSD: "BSD-2-Clause", BSD + BSD_NAME: "BSD-3-Clause",
             MIT.replace("\n", "\r\n"): "MIT", "A title\nReleased under the MIT License\nand more words": "MIT"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [found[i].licenses for i in range(len(texts))] == [[name] for name in texts.values()]
    assert found[0].sentences == ["apache-notice", "apache-use", "apache-copy"]


def test_every_license_sentence_has_an_anchor():
    plain = [licenses.plain_words(s) for s in licenses.SENTENCES.values()]
    assert all(any(a in s for a in licenses.anchors(plain)) for s in plain)


def test_own_sentences_wrapped_and_decorated_at_will_are_found(spark):
    # The sentences and licences are made up.
    own = {"want": "Do what you want", "ok": "Go on", "long": " ".join(f"word{i}" for i in range(90))}
    rules = [("FREE", ["want"]), ("GO", ["ok"]), ("LONG", ["long"])]
    texts = {"Do what you want.": ["FREE"], "First. do *what*\n// you\n// want!": ["FREE"], "#" * 5000 + " Go " + "=" * 5000 + " on": ["GO"],
             "\n * ".join(own["long"].split()) + ".": ["LONG"], "Do what you": [], "": [], "x " * 200_000 + ". Go on": ["GO"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("licenses", F.lit("clash"))
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, own, rules).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_licenses_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    known = {licenses.plain_words(v): k for k, v in licenses.SENTENCES.items()}
    pool = [*licenses.SENTENCES.values(), "Some other words about a license", "Nothing"]
    picks = [rng.integers(0, len(pool), 12).tolist() for _ in range(60)]
    docs = spark.createDataFrame([(i, ".\n".join(pool[p] for p in pick) + ".") for i, pick in enumerate(picks)], "doc_id long, text string")
    for r in licenses.find_licenses(docs).collect():
        ids = [known[w] for w in map(licenses.plain_words, (pool[p] for p in picks[r.doc_id])) if w in known]
        assert r.sentences == ids
        names = set()
        for name, run in licenses.RULES:
            i = 0
            while i <= len(ids) - len(run):
                if ids[i:i + len(run)] == run:
                    names.add(name)
                    ids[i:i + len(run)] = [None]
                i += 1
        assert r.licenses == sorted(names)


def test_urls_take_the_longest_fitting_rule(spark):
    rules = [("block", "net/"), ("allow", "a.net/en/"), ("block", "b.a.net/"), ("block", "x-a.net/en/"), ("allow", "c.net/")]
    urls = ["http://a.net/en/1", "HTTP://B.A.NET/en/2?q", "http://x-a.net/en/", "http://ba.net/en/", "http://net/", "http://c.net#x/",
            "http://c.net/", "http://z.org/en/", "no url", None, "http://a.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))

    def judge(host, path):
        fits = [(len(r), r, a) for a, r in rules for h, p in [(r.split("/")[0], r[r.index("/"):])]
                if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    rows = url_filter.filter_urls(pages, url_filter.rule_table(spark, rules)).collect()
    assert len(rows) == len(urls)
    assert all((r.rule, r.verdict) == judge(r.host, r.path) for r in rows)
    assert url_filter.filter_urls(pages.limit(0), url_filter.rule_table(spark, rules)).count() == 0


def test_strict_spans_equal_the_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Addresses and numbers are made up.
    texts = ["a@b.c_d@e.f x@y.z", "😀 +1 (743) 555-3824 or 0.0.0.1 1.2.3.4.5", "a" * 3000 + "@b.c" + ".d" * 3000, "9" * 9000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = personal_data.SpanModel([], {})
    for r in personal_data.find_personal_data(docs, none).collect():
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, r.text or "")]
        assert [(s.kind, s.start, s.end) for s in r.base if s.kind != "card"] == want
    masked = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_personal_data(docs, none)).collect()}
    assert masked[1] == "😀 <PHONE> or <IP> <IP>.5" and masked[5] is None


def test_personal_data_examples_come_from_all_documents(spark):
    # Made-up addresses.
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("write to jo"), F.col("id") % 7, F.lit("@mail.example.org")).alias("text"))
    counted = personal_data.counted_examples(docs)
    rows, n = counted.where("kind = 'email' AND label = 1").agg(F.count("*"), F.sum("n")).first()
    assert n >= 4 * 20_500 and rows < 100


def test_personal_data_in_other_formats_is_masked(spark):
    # All texts, addresses and numbers are made up.
    filler = [(i, f"Some words {i} and mail to a{i}@host{i % 7}.org or +1 ({200 + i}) 555-{1000 + i} from 10.{i % 250}.3.{i % 99} there.")
              for i in range(400)]
    model = personal_data.fit_span_model(spark.createDataFrame(filler, "doc_id long, text string"))
    assert set(model.thresholds) == set(personal_data.KINDS)
    texts = {"ring (743) 555-3824 today": "ring <PHONE> today", "ring 743-555-3824 today": "ring <PHONE> today",
             "ask jo.doe [at] example.org now": "ask <EMAIL> now", "host 192[.]0[.]2[.]17 fell": "host <IP> fell",
             "paid by 4111.1111.1111.1111 then": "paid by <CARD> then"}
    same = ["order 2024-1234-5678 came", "in 1990 1991 2003 it", "we meet (at) noon here", "rows 10, 20, 30, 40 of it", "part 4111.1111.1111.1112 of it"]
    texts |= {s: s for s in same}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_personal_data(docs, model)).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())


def test_cards_need_their_check_digit(spark):
    docs = spark.createDataFrame([(1, "4111 1111-11111111 4111111111111112")], "doc_id long, text string")
    docs = docs.unionByName(spark.createDataFrame([(2, "x 4111 1111-11111111, 4111111111111112")], docs.schema))
    found = {r.doc_id: [s.value for s in r.base] for r in personal_data.strict_spans(docs).collect()}
    assert found == {1: [], 2: ["4111 1111-11111111"]}


def _mixed(spark, rows, weights=None):
    """Sources in mixed order of made-up documents, ``rows`` of each source."""
    docs = spark.createDataFrame([(s, n) for s, n in rows.items()], "source string, n int")
    docs = docs.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select(F.xxhash64("source", "i").alias("doc_id"), "source")
    return np.array([r.source for r in mixing.in_mixed_order(mixing.mix_sources(docs, weights)).collect()])


def test_mix_stays_within_a_block_of_its_weights(spark):
    weights = {"a": 32.0} | {f"s{i}": 1.0 for i in range(64)}
    order = _mixed(spark, {s: int(1000 * w) for s, w in weights.items()}, weights)
    assert len(order) == 96_000
    for s in ("a", "s0", "s63"):
        off = np.cumsum(order == s) - np.arange(1, len(order) + 1) * weights[s] / 96
        assert np.abs(off).max() < 100


def test_mix_goes_on_with_the_weights_of_what_is_left(spark):
    order = _mixed(spark, {"a": 5000, "b": 300, "c": 20_000}, {"a": 1, "b": 1, "c": 2})
    assert len(order) == 25_300
    for start, stop, shares in [(0, 1200, (1 / 4, 1 / 4, 1 / 2)), (1200, 15_300, (1 / 3, 0, 2 / 3)), (15_300, 25_300, (0, 0, 1))]:
        assert all(abs((order[start:stop] == s).sum() - w * (stop - start)) < 100 for s, w in zip("abc", shares))


def test_every_source_of_a_mix_keeps_its_weight(spark):
    rows = {"large": 40_000} | {f"s{i}": 100 for i in range(200)}
    order = _mixed(spark, rows, {"s7": 100.0})
    # Speeds: 200 for the large source, 10 for each small one, and 100 for s7, which runs out at time 1.
    assert (order[:2290] == "s7").sum() > 90
    assert abs((order[:22_000] == "large").sum() - 2000) < 150


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mix_sources(odd_docs, block_rows=2).count() == len(ODD)
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_smallest_hash():
    text = "abcabcabcabcxyz" * 4
    single = [int(winnowing.winnow(text[i:i + 5], 5)[0][0]) for i in range(len(text) - 4)]
    want = sorted({max(range(lo, lo + 7), key=lambda i: (-single[i], i)) for lo in range(len(single) - 6)})
    hashes, places = winnowing.winnow(text, 5, 7)
    assert places.tolist() == want and hashes.tolist() == [single[i] for i in want]


def test_each_document_meets_the_next(odd_docs):
    rows = winnowing.compare_with_next(odd_docs.where("doc_id < 6")).orderBy("doc_id").collect()
    texts = [t or "" for i, t in ODD if i and i < 6]
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        edited = winnowing.edited_text(text, after)
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert winnowing.compare_with_next(odd_docs).count() == len(ODD)
    assert winnowing.compare_with_next(odd_docs.limit(0)).count() == 0


def test_encoded_documents_keep_the_written_order(spark, tmp_path):
    # The later files are the larger ones, which are read first.
    rows = spark.range(6000, numPartitions=1).selectExpr("id AS doc_id", "'s' AS source", "repeat('some words ', int(id / 50)) AS text")
    rows.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 1000).parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert [r.doc_id for r in docs.select("doc_id").collect()] != list(range(6000))
    found = corpus_pipeline.encode_documents(spark, docs, "").select("doc_id", "position").collect()
    assert [r.doc_id for r in found] == list(range(6000))
    assert all(a.position < b.position for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("block", [4096, 70])
def test_simhash_links_connect_what_is_near(spark, block):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [int(s) ^ sum(1 << int(b) for b in rng.choice(63, n, False)) for s in seeds for n in (0, 1, 3, 4, 5, 8)]
    near += [int(seeds[0]) ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    prints = np.unique(np.array(near, np.uint64))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    want = simhash._roots(len(prints), a, b)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in simhash.connected_roots(simhash.fingerprint_links(table, 4, block)).collect()}
    got = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(zip(got, want.tolist()))) == len(set(got)) == len(set(want.tolist()))


def test_near_duplicates_of_odd_rows(odd_docs):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups[1].fingerprint == groups[2].fingerprint == 0 and groups[2].component_id == 1
    assert groups[6].component_id == 5 and len(groups) == 7
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_toxicity_learns_from_held_out_rows(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bcdfghklm" for b in ("ala", "emi", "oru", "usto")]
    rows = [(i, " ".join(rng.choice(words, 30)) + (" vilest" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in scored]) > 0.95


def test_toxicity_of_odd_rows_without_labels(spark, odd_docs):
    model = toxicity.fit_toxicity(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score_toxicity(odd_docs, model).collect()} == {0.5}


@pytest.mark.parametrize("ids", [[], [5], [7] * 5000, [0, 2**31 - 2] * 3, np.random.default_rng(1).zipf(1.3, 9000).clip(max=49_000)])
def test_coded_ids_come_back(ids):
    assert token_coder.decode_ids(token_coder.encode_ids(ids)).tolist() == list(ids)


def test_a_damaged_block_is_noticed():
    shard = bytearray(token_coder.encode_ids(np.arange(9000) % 511))
    shard[-400] ^= 4
    with pytest.raises(ValueError, match="damaged"):
        token_coder.decode_ids(bytes(shard))


def test_token_files_hold_the_tokenizers_ids(spark, odd_docs, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(odd_docs.where("doc_id < 6"), str(tmp_path / "files"), f.read())
    rows = token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "files"))).orderBy("doc_id").collect()
    model, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, [t or "" for i, t in ODD if i and i < 6], strict=True):
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_are_the_librarys_and_decode_exactly(odd_docs):
    import sentencepiece

    model = pieces.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_pieces(pieces.encode_pieces(odd_docs, model), model).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 6)]
    table = vector_search.integer_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    rows = {r.vec_id: np.array(r.v) for r in table.collect()}
    assert set(rows) == set(range(301))
    found = vector_search.top_inner_products(table, table.where("vec_id % 100 = 0"), 7).collect()
    for q in (0, 100, 200, 300):
        want = sorted((-int(v @ rows[q]), i) for i, v in rows.items() if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_word_terms_are_shared_by_compounds():
    rows, terms = toxicity.document_terms(pa.array(["grimmest", "grimmer", None]), 18)
    assert set(terms[rows == 0]) & set(terms[rows == 1]) and not (rows == 2).any()


def test_checked_pieces_equal_the_plain_ones(spark, odd_docs):
    """The one-pass check agrees with decoding the ids in a second step."""
    model = pieces.piece_model()
    checked = sorted((str(r.doc_id), r.ids, r.restored) for r in pieces.encode_checked(odd_docs, model).collect())
    plain = pieces.decode_pieces(pieces.encode_pieces(odd_docs, model), model).collect()
    assert checked == sorted((str(r.doc_id), r.ids, r.decoded == (r.text or "")) for r in plain)
    assert pieces.encode_checked(odd_docs.where("false"), model).count() == 0
