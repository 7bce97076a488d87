"""The text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from loomkit.llm import (arrays, bpe, contamination, language, licenses, link_trust, perplexity,
                         personal_data, quality, repeats, similarity)

SCHEMA = "doc_id long, text string, lang string, starts string"
PROSE = " ".join(f"word{i * i % 97} and{i % 11}" for i in range(120))
# Invented rows: nulls, empty and white texts, copies, a near copy, a repeated row, one very long text.
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", None), (3, PROSE.replace("word4 ", "other ", 1), None, "b"),
    (4, None, "en", "c"), (5, "", "fr", "d"), (6, " \n\t ", None, "e"), (7, "é 中文 \U0001f600!", "fr", "f"),
    (None, "no id here", "en", "g"), (8, "one two three", "en", "h"), (8, "one two three", "en", "h"),
    (9, "ab" * 3000, None, "i"), (10, "la vie est belle et la nuit est claire " * 3, "fr", "j"),
    (11, "\n".join(["same line of words"] * 40), "en", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = []
    for _, text, *_ in ROWS:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i)
             for i, a in enumerate(sets)]
    found = similarity.near_duplicates(docs).collect()
    assert Counter((r.id, r.n_links) for r in found) == Counter((r[0], n) for r, n in zip(ROWS, links, strict=True))
    classes = {r.id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[5] == 5
    assert similarity.near_duplicates(nothing).count() == 0


def test_links_count_once_when_a_part_is_empty(spark, monkeypatch):
    # Each pair of near copies is a block of two parts; both texts of some pairs fall into one of them.
    monkeypatch.setattr(similarity, "PART_WORDS", 150)
    rows = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(100 + k))) for i in range(12) for k in (0, 1)]
    found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.id, r.n_links, r.class_id) for r in found} == {(i, 1, i // 2 * 2) for i in range(24)}


def test_prefixes_shorten_until_the_recall_is_met():
    length = similarity.prefix_length(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** length) ** similarity.TREES >= 0.9999
    assert 1 - (1 - 0.8 ** (length + 1)) ** similarity.TREES < 0.9999


def test_licences_follow_ordered_rules(spark):
    texts = ["This program is licensed under the GNU General Public License, version 3.", "Released under the MIT License.",
             "Licensed under the Apache License, Version 2.0.\nAll rights reserved.", "no notice", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licence.names for r in licenses.find_licences(df).collect()}
    assert found == {0: ["GPL-3.0"], 1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


def test_original_headers_name_their_licence(spark):
    headers = {
        "MIT": """Copyright (c) 2015 X

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
        "BSD-3-Clause": """Copyright (c) 2015, X. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES""",
        "GPL-3.0": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
        "LGPL-2.1": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one.""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice appears.""",
        "GPL-2.0": "It is distributed under the GNU General Public License, version 2.0.",
        "proprietary": "Copyright 2015 X.\nAll rights reserved.",
    }
    headers["BSD-2-Clause"] = headers["BSD-3-Clause"].split("3. Neither")[0]
    df = spark.createDataFrame(list(headers.items()), "wanted string, text string")
    found = {r.wanted: r.licence for r in licenses.find_licences(df).collect()}
    assert {wanted: licence.names for wanted, licence in found.items()} == {wanted: [wanted] for wanted in headers}
    assert "no-warranty" in found["MIT"].sentences and "no-warranty" in found["BSD-3-Clause"].sentences


def test_titles_tags_and_short_notices_name_their_licence(spark):
    notices = {
        "MIT License": ["MIT"], "# The MIT License (MIT)\n\nCopyright (c) 2015 X. All rights reserved.": ["MIT"], "This code is MIT licensed.": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"], "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH x-exception OR MIT) */": ["GPL-2.0", "MIT"],
        "        Apache License\n   Version 2.0, January 2004\n": ["Apache-2.0"], "Apache License Version 2.0, January 2004": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["GPL-3.0"], "GNU GENERAL PUBLIC LICENSE Version 3": ["GPL-3.0"],
        "GPLv2 only": ["GPL-2.0"], "CC0 1.0 Universal": ["CC0-1.0"], "Released under the GPLv3.": ["GPL-3.0"],
        "We compared the MIT License with others.": [], "It is not MIT licensed.": [], "a driving licence": []}
    df = spark.createDataFrame(list(notices.items()), "text string, wanted array<string>").withColumn("licence", F.lit("replaced"))
    found = {r.text: r.licence.names for r in licenses.find_licences(df).collect()}
    assert found == notices
    assert licenses.find_licences(df.limit(0)).count() == 0
    ruled = spark.range(1).select(F.concat(F.repeat(F.lit("-"), 1_000_000), F.repeat(F.lit("\n* "), 100_000), F.lit("\nMIT License")).alias("text"))
    assert licenses.find_licences(ruled).first().licence.names == ["MIT"]


def test_repetition_counts(docs, nothing):
    found = {r.doc_id: r.quality for r in quality.repetition_quality(docs).collect()}
    assert found[1].n_words == len(words(PROSE)) and found[1].kept
    assert found[11].n_dup_lines == 39 and found[11].base_failed and found[11].longest_repeat == 39 * 4
    assert found[4].n_words == 0 and not found[4].kept
    assert quality.repetition_quality(nothing).count() == 0


def test_suffix_order_is_sorted():
    symbols = np.frombuffer(b"banana bandana banana", np.uint8)
    order, levels = arrays.suffix_order(symbols, len(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: bytes(symbols[i:]))
    shared = arrays.common_prefixes(levels, np.array([0]), np.array([15]))
    assert shared.tolist() == [6]


def test_contexts_find_unseen_identifiers(spark):
    # Invented customers: most have an address, six have a number of no known form.
    rows = [(i, f"write to customer: x{i}@mail.example, thanks" if i < 60 else f"write to customer: QX-{i:06d} thanks")
            for i in range(66)] + [(99, None), (100, "call +1 (124) 555-4766 from 10.0.0.1")]
    found = {r.id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [s.value for s in found[62].spans] == ["QX-000062"] and not found[62].base
    assert [(s.kind, s.start, s.end) for s in found[100].base] == [(3, 5, 22), (1, 28, 36)]
    assert found[99].spans == []


def test_redaction_replaces_spans(spark):
    df = spark.createDataFrame([("mail a@b.cd or 10.0.0.1!",)], "text string")
    cleaned = personal_data.redact(F.col("text"), personal_data.known_forms(F.col("text")))
    assert df.select(cleaned.alias("x")).first().x == "mail [email] or [ip]!"


def test_urls_are_judged_by_rules_then_trust(spark):
    # Invented pages: one host links to a blocked one.
    pages = [(1, "http://Good.org/a?x", "<p>"), (2, "http://bad.example.com/de/1", ""), (3, None, None), (4, "no host", ""),
             (5, "https://fan.example.net/x", "see bad.example.com"), (6, "http://www.example.org/es/9", "")]
    found = {r.id: r for r in link_trust.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("good.org", "/a", "org/", "allow")
    assert found[2].verdict == "block" and found[6].rule == "example.org/es/"
    assert found[3].host == "" and found[4].verdict == "allow" and found[5].verdict == "block"


def test_hosts_are_tied_to_named_and_owning_hosts(spark):
    # Invented pages.
    pages = [("fan.example.net", "see bad.example.com. Or a@mail.example.org, v1.2 and x.example.org"), ("www.spam.net", ""),
             ("shop.co.uk", None), ("10.0.0.1", "")]
    edges = {(r.src, r.dst) for r in link_trust.host_edges(spark.createDataFrame(pages, "host string, html string")).collect()}
    assert ("fan.example.net", "bad.example.com") in edges and ("fan.example.net", "x.example.org") in edges
    assert {("www.spam.net", "spam.net"), ("spam.net", "www.spam.net")} <= edges
    hosts = {host for edge in edges for host in edge}
    assert not hosts & {"co.uk", "mail.example.org", "v1.2", "0.0.1", "net"}


def test_phrases_are_found_exactly_and_nearby(spark, docs, nothing, tmp_path):
    item = " ".join(words(PROSE)[20:40])
    items = spark.createDataFrame([(1, item), (2, "one, TWO three!"), (3, None), (4, "absent")], "item_id int, text string")
    index = contamination.build_index(docs, str(tmp_path / "index"))
    found = {r.id: r for r in contamination.contamination(index, items).collect()}
    assert found[1]["items"] == ["1"] and found[1].n_hit >= 20 and found[1].contaminated
    assert found[8]["items"] == ["2"] and found[8].n_hit == 3 and found[4].n_words == 0
    empty = contamination.build_index(nothing, str(tmp_path / "none"))
    assert contamination.contamination(empty, items).count() == 0


def test_nearby_words_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abcde"), rng.integers(0, 12))) for _ in range(60)]
    phrases = {"x": "a b c", "y": "d a", "z": "e", "none": "", "long": "a b c d e a b"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    index = contamination.build_index(df, str(tmp_path / "index"))
    for slop in (0, 1, 2):
        near = lambda w, i, p, slop=slop: i in w[max(0, p - slop):max(0, p + slop + 1)]
        expected = [(k, item, p) for k, text in enumerate(texts) for item, phrase in phrases.items() if phrase
                    for p in range(-slop, len(text.split()) + slop)
                    if all(near(text.split(), word, p + i) for i, word in enumerate(phrase.split()))]
        assert sorted(map(tuple, contamination.search(index, phrases, slop).collect())) == sorted(expected)


def test_benchmark_text_removes_only_its_own_rows(spark, tables):
    # Invented rows: ids are missing or repeated, and two of the texts stand in the benchmark.
    rows = [(None, PROSE), (None, "clean and without id"), (7, PROSE + " more"), (7, "clean under a repeated id"), (8, None)]
    folder = tables(benchmark=([(1, PROSE)], "item_id int, text string"))
    left = corpus_pipeline.no_benchmark_text(spark, spark.createDataFrame(rows, "doc_id int, text string"), folder)
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[3], rows[4]}


def test_tokens_equal_the_reference_encoder(spark, docs, nothing):
    import base64
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = docs.withColumn("c", bpe.encode(spark, F.col("text"), spans=True))
    rows = coded.withColumn("d", bpe.decode(spark, F.col("c.ids"))).collect()
    for r in rows:
        assert r.c.ids == own.encode_ordinary(r.text or "")
        assert bytes(r.d) == (r.text or "").encode()
        assert not r.c.ids or (r.c.starts[0], r.c.ends[-1]) == (0, len(r.text))
    assert bpe.round_trip(spark, nothing).count() == 0


def test_repeated_passages_match_brute_force(docs, nothing):
    texts = [(i, (t or "").encode()) for i, t, *_ in ROWS]
    seen = Counter(b[i:i + 400] for _, b in texts for i in range(len(b) - 399))
    expected = Counter()
    for i, b in texts:
        gone = set()
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone.update(range(k, k + 400))
        expected[i, bytes(c for k, c in enumerate(b) if k not in gone)] += 1
    assert Counter((r.id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_passages_among_common_sentences(spark):
    rng = np.random.default_rng(3)
    sentences = ["".join(rng.choice(list("abcdef gh"), 45)) + ". " for _ in range(12)]
    texts = ["".join(rng.choice(sentences, 30)) for _ in range(40)]
    # Sentences recur everywhere, but few windows need more than their block to tell whether they are repeated.
    blocks = repeats.Blocks(arrays.texts(pa.array(texts)), 400)
    states = np.where(blocks.again, repeats.VARIES, repeats.ONCE)
    assert len(blocks.windows(states)) < 0.02 * sum(len(t) - 399 for t in texts)
    texts += ["x" * 90, "ab" * 50, "yx" + "x" * 45, texts[0][:200] + "é" * 30, "é" * 21, "short", ""]
    length = 40
    seen = Counter(t.encode()[i:i + length] for t in texts for i in range(len(t.encode()) - length + 1))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for r in repeats.remove_repeats(rows, length=length).collect():
        whole = texts[r.id].encode()
        gone = {k + j for k in range(len(whole) - length + 1) if seen[whole[k:k + length]] > 1 for j in range(length)}
        assert bytes(r.kept) == bytes(c for k, c in enumerate(whole) if k not in gone)


def test_passages_shared_by_texts_are_counted_in_words(spark):
    rng = np.random.default_rng(5)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    passage, short, twice = text(51), text(49), text(60)
    texts = [f"{text(80)} {passage} {text(9)}", f"{text(3)}\n{passage}", f"{text(70)} {short}", f"{short} {text(70)}",
             f"{twice} {text(5)} {twice}", passage[:-1], text(200), "", None]
    assert len(passage) < 400
    for parts in (1, 6):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
        found = {r.id: r for r in repeats.remove_repeats(rows).collect()}
        # Too short in bytes to be removed; what only one text holds is not shared.
        assert [found[i].n_shared for i in range(len(texts))] == [51, 51, 0, 0, 0, 50, 0, 0, 0]
        assert all(bytes(found[i].kept) == (texts[i] or "").encode() for i in range(len(texts)))


def test_languages(spark, docs, nothing, data_root):
    found = {r.doc_id: r.language for r in language.identify(docs, language.train_profiles(docs)).collect()}
    assert found[10].lang_pred == "fr" and found[4].lang_pred == "und" and found[6].score == 0
    assert language.identify(docs, language.train_profiles(nothing)).where("language.lang_pred != 'und'").count() == 0
    real = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = real.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_model_scores(docs, nothing):
    found = perplexity.score(docs, docs).collect()
    tokens = [w for _, t, *_ in ROWS for w in [*words(t), None]]
    counts, n, v = Counter(tokens), len(tokens), len(set(tokens))
    expected = {i: sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*words(t), None]) for i, t, *_ in ROWS}
    for r in found:
        assert r.base_score == pytest.approx(expected[r.id]) and r.train_tokens == n and r.score < 0
    assert perplexity.score(docs, nothing).agg(F.max("n_known")).first()[0] == 0


def test_bit_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    taught = rng.integers(0, 256, 5000) | 0x61626300 | rng.integers(0, 3, 5000) << 32
    orders = [perplexity.counted(taught, rng.integers(1, 9, 5000), k) for k in range(perplexity.ORDERS)]
    packed = np.arange(256) | 0x61626300
    assert (10 ** perplexity.log10_probability(packed, orders, np.full((48, 5), 0.3))).sum() == pytest.approx(1)


def test_every_context_keeps_its_own_counts(spark):
    # Random letters: far more different contexts than any table of fixed size would hold apart.
    letters = np.random.default_rng(2).integers(97, 123, (40, 20_000)).astype(np.uint8)
    df = spark.createDataFrame([(i, bytes(row).decode()) for i, row in enumerate(letters)], "doc_id int, text string")
    found = perplexity.context_scores(df, df)
    values = np.concatenate([perplexity.byte_contexts(arrays.texts(pa.array([bytes(row).decode()])))[0] for row in letters])
    assert found.count() == len(np.unique(values)) > 1 << 19
    assert found.agg(F.sum("asked")).first()[0] == len(values)


def test_rare_contexts_score_as_frequent_ones(docs, monkeypatch):
    scores = lambda: sorted((r.id or 0, round(r.score, 6)) for r in perplexity.score(docs, docs).collect())
    expected = scores()
    monkeypatch.setattr(perplexity, "FREQUENT_CONTEXTS", 20)
    assert scores() == expected


def test_slices_are_bounded():
    column = pa.array(["x" * 10, None, "y" * 25, "z"])
    assert list(arrays.slices(column, 12)) == [(0, 2), (2, 3), (3, 4)]
    assert hashlib.sha256(arrays.texts(column).data).hexdigest() == hashlib.sha256(b"x" * 10 + b"y" * 25 + b"z").hexdigest()
