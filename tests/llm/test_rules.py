"""Sharding, URL rules, licences, quality, language, decontamination, archives and scores on small made-up rows."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.llm import class_model, decontamination, language, licenses, quality, sharding, url_rules, warc


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumn("_place", F.lit("extra")).select("id")
    old = {r.id: r for r in sharding.assign_shards(rows, "id", [1, 1, 2]).collect()}
    new = {r.id: r.shard for r in sharding.assign_shards(rows, "id", [1, 1, 2, 1]).collect()}
    assert all(new[i] in (old[i].shard, 3) for i in old)
    sizes = Counter(r.shard for r in old.values())
    assert 1800 < sizes[2] < 2200
    for shard, n in sizes.items():
        assert sorted(r.slot for r in old.values() if r.shard == shard) == list(range(n))


def test_url_verdicts(spark):
    cases = {
        "https://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://x.org": ("x.org", "", None, "allow"),
        "http://casino-win.net/a?b": ("casino-win.net", "/a", None, "block"), "http://casinowin.net/": ("casinowin.net", "/", None, "allow"),
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://xxx.com/fr/1": ("xxx.com", "/fr/1", "com/fr/", "allow"),
    }
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "no"), ("a/b/c/COPYING.md", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/y", None), ("a/z", "Hi\nLicensed under the Apache License, Version 2.0.\n"), ("q/r", ""), (None, "x")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.found_in) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.txt": ("MIT", "a/LICENSE"), "a/b/c/COPYING.md": ("CC-BY-NC-4.0", "a/b/c/COPYING.md"),
        "a/b/c/d/y": ("CC-BY-NC-4.0", "a/b/c/COPYING.md"), "a/z": ("Apache-2.0", "a/z"), "q/r": (None, None),
    }


def test_licence_files_headers_and_spdx_lines(spark):
    texts = licenses.full_texts()
    mit = ("MIT License\n\nCopyright (c) 2020 A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\n"
           "furnished to do so, subject to the following conditions:\n\nThe above copyright notice shall be included in all copies.\n")
    gpl = ("/*\n * A tool.\n *\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint main;\n")
    cases = {f"{name}/LICENSE": (text, name) for name, text in texts.items()} | {
        "m/LICENSE": (mit, "MIT"), "m/a.c": ("int x;", "MIT"), "m/b.c": (gpl, "GPL-2.0"), "m/c.py": ("# SPDX-License-Identifier: MIT OR Apache-2.0\nx = 1", "MIT OR Apache-2.0"),
        "m/d.c": ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"), "t/COPYING": ("MIT License", "MIT"),
        "n/LICENSE": ("You need a licence to drive the car, and the state gives it to those who pass. " * 20, None),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in cases.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(files).collect()} == {path: name for path, (_, name) in cases.items()}


TEXTS = [None, "", " \n\t", "a b c a b c", "x\ny\nx\n\n \nx ", "One # two\x0bthree $|<> a a a a a", "é ü ö " * 30, "w " * 500, "p q r s p q r t\np q r"]


def test_quality_measures_equal_a_plain_count(documents):
    rows = list(enumerate(TEXTS))
    for r in quality.measure_text(documents(rows)).collect():
        text = r.text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        hit = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(hit)), text
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))), text


def test_quality_limits_equal_quartiles_and_do_not_depend_on_order(spark):
    shares = [(i * 7919 % 400) / 1000 for i in range(400)]
    rows = [("en", "a" if i % 4 else "b", (100, 100, 0, int(x * 1000), 0, 1, 0)) for i, x in enumerate(shares)]
    kind = ("lang string, source string, measures struct<n_words: long, word_chars: long, n_symbols: long, n_repeat_words: long, n_dup_lines: long, "
            "n_lines: long, n_shouts: long>")
    found = [
        {r.source: r.repeat_share for r in quality.adaptive_limits(spark.createDataFrame(order, kind).repartition(n)).collect()}
        for order, n in ((rows, 1), (rows[::-1], 7))
    ]
    assert found[0] == found[1]

    def limit(values):
        low, high = (sorted(values)[int(len(values) * q) - 1] for q in (0.25, 0.75))
        return high + max(quality.FENCE * (high - low), quality.RULES["repeat_share"])

    whole = limit([r[2][3] / 100 for r in rows])
    for source, limit_found in found[0].items():
        own = [r[2][3] / 100 for r in rows if r[1] == source]
        weight = len(own) / (len(own) + quality.EVEN_ROWS)
        assert limit_found == pytest.approx(weight * limit(own) + (1 - weight) * whole, rel=0.05)


def test_scores_equal_a_plain_count(documents):
    texts = {i: " ".join(f"w{(i * k * k) % (7 + i)}" for k in range(i % 9)) for i in range(60)} | {60: None, 61: " \n", 62: "W1 w1"}
    rows = documents(list(texts.items())).withColumn("trained", F.col("doc_id") % 5 != 0)
    vocabulary = class_model.count_vocabulary(rows.where("trained"), "text")
    found = class_model.score_texts(rows, "doc_id", "text", "trained", class_model.fit_classes(rows.where("trained"), "text", vocabulary)).collect()
    tokens = {k: [*(x or "").lower().split(), None] for k, x in texts.items()}
    counts = Counter(t for k, x in tokens.items() if k % 5 for t in x)
    base = sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / base) for t in own))


def test_benchmark_passages(documents, spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([("1", item), ("2", "Short, ITEM"), ("3", None), ("4", item), (None, "x")], "item_id string, text string")
    rows = [(0, "a " + item.upper() + " b"), (1, "a short item, short item"), (2, " ".join(item.split()[:12])), (3, None), (4, "x " * 50 + " ".join(item.split()[3:16]))]
    found = {r.doc_id: r.found for r in decontamination.mark_passages(documents(rows), items).collect()}
    spans = {k: [(s.start, s.end) for s in f.spans] for k, f in found.items()}
    assert spans == {0: [(1, 21)], 1: [(1, 5)], 2: [], 3: [], 4: [(50, 63)]}
    assert [found[k].items for k in range(5)] == [["1", "4"], ["2"], [], [], ["1", "4"]]


def test_languages_of_held_out_documents(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    right = found.join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_archives_give_pages_back(spark, tmp_path):
    html = [None, "", "<p>é</p>" * 9000, "x\r\n\r\nWARC/1.1\r\n", "same", "same", "<p>é</p>" * 9000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive", segment_bytes=1000)
    found = {int(r.key): r for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    assert all(r.whole for r in found.values()) and len(found) == len(html)
    assert {k: r.refers_to for k, r in found.items() if r.kind == "revisit"} == {1: "0", 5: "4", 6: "2"}
    assert all(bytes(found[k].payload).decode() == (html[k] or "") for k in (0, 2, 3, 4))


@pytest.mark.parametrize("body", [b"5\r\nabc", b"zz\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b""])
def test_broken_chunks_have_no_payload(body):
    # Deliberately damaged messages.
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body) is None


def test_class_model_beats_single_word_counts_on_held_out_documents(spark, data_dir):
    held = class_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
