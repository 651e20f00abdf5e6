"""The corpus operators against brute force on small tables made up for these tests."""

import collections
import gzip
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import exact_dedup, jaccard_join, license_scan, lm_scoring, mixing, packing, quality_rules, token_counts, url_filter, warc
from clickpulse.llm.storage import number_rows

SCHEMA = "doc_id long, text string, source string, row_id long, size long, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def _texts() -> list[tuple]:
    """Invented texts: near and exact copies, repeated rows, nulls, blanks, a very long one."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:12]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        texts += [" ".join(changed), text.replace(" ", "\n\t", 3), text + " more"]
    texts += [None, "", " \n ", "One", "one", "é x  y", "long " * 30_000 + "end", "ABC abc ABC abc"]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, 1, 2, "b") for k, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[5], "s1", 1, 2, "b"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_equal_texts(docs, none):
    groups = collections.defaultdict(list)
    for row in _texts():
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", row[1] or "")].append(row[0])
    expected = collections.Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids)) for i in ids)
    found = exact_dedup.group_equal_texts(number_rows(docs)).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.without_copies(none).count() == 0


def test_similar_groups(docs, none):
    rows = [(r[0], _lower(r[1])) for r in _texts()]
    sets = [frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else []) for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    expected = collections.Counter((doc, len(s), least.get(g)) for (doc, _), s, g in zip(rows, sets, group))
    assert collections.Counter(map(tuple, jaccard_join.similar_groups(docs).collect())) == expected
    assert jaccard_join.similar_groups(none).count() == 0


def test_scores_count_every_token(docs):
    fold = F.coalesce(F.col("doc_id") % 4, F.lit(1))
    fold = F.when(fold == 0, lm_scoring.HELD_OUT).when(fold == 3, lm_scoring.WEIGHING).otherwise(lm_scoring.COUNTED)
    train = collections.Counter()
    for row in _texts():
        if (1 if row[0] is None else row[0] % 4) != 0:
            train.update([*_lower(row[1]), None])
    total = sum(train.values())
    expected = collections.Counter()
    for row in _texts():
        tokens = [*_lower(row[1]), None]
        base = sum(np.log10((train[t] + 1) / (total + len(train) + 1)) for t in tokens)
        expected[row[0], len(tokens), sum(train[t] > 0 for t in tokens), total, round(base, 4)] += 1
    scores = []
    # Everything in the tables of tasks; pairs through shuffles; rare words through joins.
    for table_words, frequent_pairs in ((1 << 23, 1 << 20), (1 << 23, 50), (60, 50)):
        found = lm_scoring.score_texts(docs, fold, table_words=table_words, frequent_pairs=frequent_pairs).collect()
        assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
        scores.append(sorted(r.score for r in found))
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])
    held_out = [r for r in found if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def _interpolated_scores(fold_of) -> list[float]:
    """Scores by counting every pair and fitting a weight for each power of two of the context's count."""
    folds = {lm_scoring.COUNTED: [], lm_scoring.WEIGHING: []}
    pairs_of = lambda text: list(zip([None, *_lower(text)], [*_lower(text), None]))
    for row in _texts():
        if fold_of(row[0]) in folds:
            folds[fold_of(row[0])].append(pairs_of(row[1]))

    def counts(texts):
        pairs = collections.Counter(p for text in texts for p in text)
        words = collections.Counter(w for text in texts for _, w in text)
        return pairs, words, lambda w: (words[w] + 1) / (sum(words.values()) + len(words) + 1)

    pairs, words, share = counts(folds[lm_scoring.COUNTED])
    ratios = collections.defaultdict(list)
    for before, word in (p for text in folds[lm_scoring.WEIGHING] for p in text):
        ratios[int(np.log2(words[before] + 1))].append(pairs[before, word] / max(words[before], 1) / share(word))
    weights = {}
    for bucket, found in ratios.items():
        weight, found = 0.5, np.array(found)
        for _ in range(200):
            weight = min(max((weight * found / (weight * found + 1 - weight)).mean(), 1e-6), 1 - 1e-6)
        weights[bucket] = weight
    pairs, words, share = counts(sum(folds.values(), []))

    def chance(before, word):
        if not words[before]:
            return share(word)
        bucket = int(np.log2(words[before] + 1))
        weight = weights[max((b for b in weights if b <= bucket), default=min(weights))]
        return weight * pairs[before, word] / words[before] + (1 - weight) * share(word)

    return sorted(sum(np.log10(chance(*p)) for p in pairs_of(row[1])) for row in _texts())


def test_scores_match_counted_pairs(docs):
    fold = F.coalesce(F.col("doc_id") % 4, F.lit(1))
    fold = F.when(fold == 0, lm_scoring.HELD_OUT).when(fold == 3, lm_scoring.WEIGHING).otherwise(lm_scoring.COUNTED)
    expected = _interpolated_scores(lambda i: (lm_scoring.HELD_OUT, lm_scoring.COUNTED, lm_scoring.COUNTED, lm_scoring.WEIGHING)[1 if i is None else i % 4])
    found = sorted(r.score for r in lm_scoring.score_texts(docs, fold).collect())
    assert found == pytest.approx(expected, rel=2e-3)


def test_weights_prefer_what_predicts():
    weights = lm_scoring.learn_weights([(3, 100, 90.0), (3, -10_000, 10.0), (5, -10_000, 50.0)])
    assert weights[3] > 0.8 and weights[5] < 0.01 and weights[4] == weights[3]
    assert not lm_scoring.learn_weights([]).any()


def test_pieces_match_greedy_search(docs):
    pieces = token_counts.word_piece_vocabulary(["w", "w1", "w12", "one", "##1", "##2", "##23", "##234", "##3", "ch", "##ang", "##ed"])

    def greedy(word):
        rest, count = b" " + word.encode(), 0
        while rest:
            best = max((p for p in pieces if rest.startswith(p)), key=len, default=None)
            if best is None:
                return 1
            rest, count = rest[len(best):], count + 1
        return count

    expected = collections.Counter(
        (r[0], len(WORD.findall(r[1] or "")), sum(map(greedy, WORD.findall(r[1] or "")))) for r in _texts())
    assert collections.Counter(map(tuple, token_counts.count_pieces(docs, pieces).collect())) == expected


def test_pieces_of_very_long_words():
    pieces = [b" ", b" ab", b"abc", b"ab", b"a", b"b", b"c", b"cab", b"aaaa", b"bca"]
    counter = token_counts.PieceCounter(pieces)

    def greedy(word):
        rest, at, count = b" " + word, 0, 0
        while at < len(rest):
            size = max((len(p) for p in pieces if rest.startswith(p, at)), default=0)
            if not size:
                return 1
            at, count = at + size, count + 1
        return count

    rng = random.Random(2)
    words = [bytes(rng.choices(b"abc", k=size)) for size in (1, 255, 256, 257, 5000)] + [b"a" * 3001, b"ab" * 900 + b"x", b"x" * 600, b"abc"]
    assert counter.count(pa.array(words, pa.binary())).tolist() == [greedy(word) for word in words]
    started = time.monotonic()
    counter.count(pa.array([bytes(rng.choices(b"abc", k=1 << 20)), b"a" * (1 << 20)], pa.binary()))
    assert time.monotonic() - started < 4


def test_packing_keeps_every_token(spark, docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = packing.read_special_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    marked = ["a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "it<|endoftext|>'s <|endoftext| > x"]
    marked = [(1000 + k, text, "s1", 1, 2, "b") for k, text in enumerate(marked)]
    docs = docs.union(spark.createDataFrame(marked, SCHEMA))
    expected = collections.Counter()
    for doc, text, *_ in [*_texts(), *marked]:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            part = ids[start:first if piece == 0 else start + 64]
            expected[doc, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(docs, ranks, special, length=64).collect()
    assert collections.Counter(tuple(r)[:5] for r in rows) == expected
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for sequence in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(sequence)])]
        assert [o for o, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 64
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(none, ranks, special).count() == 0


def test_best_fit_closes_the_fullest():
    packer = packing.BestFit(10, 2)
    assert [packer.add(n) for n in (7, 6, 5, 3, 4)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5)]


def test_mix_meets_weights_and_keeps_documents(docs, none):
    rows = mixing.mix_sources(docs, max_passes=1.5).collect()
    assert collections.Counter(tuple(r.doc) for r in rows if r["pass"] == 0) == collections.Counter(_texts())
    assert max(r["pass"] for r in rows) <= 1
    assert mixing.mix_sources(none).count() == 0


def test_exponent_meets_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    assert mixing.find_exponent(totals, max_passes=1e9, entropy=0.8).entropy == pytest.approx(0.8, abs=1e-4)
    assert mixing.find_exponent(totals, max_passes=1e9).exponent == 0
    mix = mixing.find_exponent(totals, max_passes=3.0)
    assert (900 / 10) ** (1 - mix.exponent) == pytest.approx(3.0, rel=1e-4)


def test_licences_by_rule(spark):
    mit = " ".join(license_scan.SENTENCES[name][0] for name in ("mit-grant", "mit-notice", "as-is"))
    texts = ["x\nReleased under the MIT License.\ny", mit, "a license\nof no kind", None, "", "Licensed under\nCC BY-NC 4.0. Licensed under CC BY 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in license_scan.scan_licences(rows).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["CC-BY-NC-4.0", "CC-BY-4.0"]}
    assert all(re.search(license_scan.CUES, s) for name, ss in license_scan.SENTENCES.items() for s in ss if name.endswith("-named"))


BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
GNU = """    This {what} is free software{a} you can redistribute it and/or modify
    it under the terms of the GNU {name}General Public License as published by
    the Free Software Foundation{b} either version {version} of the License, or
    (at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
NOTICES = [
    (BSD_2, ["BSD-2-Clause"]),
    (BSD_2 + """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
""", ["BSD-3-Clause"]),
    (BSD_2 + """3. Neither the name of Google Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
""", ["BSD-3-Clause"]),
    (BSD_2 + """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
""", ["BSD-4-Clause"]),
    (GNU.format(what="program", name="", a=";", b=";", version="2"), ["GPL-2.0-or-later"]),
    (GNU.format(what="program", name="", a=":", b=",", version="3"), ["GPL-3.0-or-later"]),
    (GNU.format(what="library", name="Lesser ", a=";", b=";", version="2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format(what="library", name="Library ", a=";", b=";", version="2"), ["LGPL-2.0-or-later"]),
    (GNU.format(what="program", name="Affero ", a=":", b=",", version="3"), ["AGPL-3.0-or-later"]),
    ("""This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License version 2 as published by the Free Software Foundation.""", ["GPL-2.0-only"]),
    ("This program is free software; see its manual.", []),
    ("""This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""", ["MPL-2.0"]),
    (ISC + ", provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    (ISC + ".", ["0BSD"]),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", ["CC0-1.0"]),
    ("""To the extent possible under law, the authors have waived all
copyright and related or neighboring rights to this code.""", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("/* SPDX-License-Identifier: EPL-2.0 */", ["EPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License; terms apply.", ["CC-BY-SA-4.0"]),
    ("""                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS""", ["Apache-2.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0"]),
    ("MIT License\n\nCopyright (c) 2020 Jane Doe\n", ["MIT"]),
    ("My tool is licensed under MIT. Have fun.", ["MIT"]),
    ("Released under MIT supervision.", []),
    ("## License\nLicensed under the GPLv3\n", ["GPL-3.0"]),
    ("It is distributed under the GNU GPL version 2 or later.", ["GPL-2.0-or-later"]),
    ("""Permission is granted to anyone to use this software for any purpose,
  including commercial applications, and to alter it and redistribute it
  freely, subject to the following restrictions:""", ["Zlib"]),
    ("""//          Copyright Joe Coder 2004 - 2006.
// Distributed under the Boost Software License, Version 1.0.
//    (See accompanying file LICENSE_1_0.txt or copy at
//          https://www.boost.org/LICENSE_1_0.txt)""", ["BSL-1.0"]),
    (""" * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License v. 2.0 which is available at
 * http://www.eclipse.org/legal/epl-2.0.""", ["EPL-2.0"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nimport os", ["GPL-2.0-only WITH Linux-syscall-note", "MIT"]),
]


def test_licences_of_real_notices(spark):
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in license_scan.scan_licences(rows).collect()}
    assert found == {k: licences for k, (_, licences) in enumerate(NOTICES)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("holder", [
    "Copyright (c) 2020 Jane Doe\n\n", "Copyright (c) 2020 Jane Doe\n", "Copyright The Authors\n", "Copyright (c) 2020 Doe, Inc. and others\n",
    "Copyright (c) 2020 Jane Doe. "])
def test_licences_in_comments(mark, holder):
    header = "".join(f"{mark}{line}".rstrip() + "\n" for line in (holder + MIT).split("\n"))
    assert license_scan.sentence_ids(f"/*\n{header}*/\nimport os\n") == ["mit-grant", "mit-notice"]


def test_wrapped_copyright_notice_is_no_copyright_line():
    text = "Redistributions of source code must retain the above\n * copyright notice, this list of conditions and the following disclaimer."
    assert license_scan.sentence_ids(text) == ["bsd-source"]


def test_urls_by_rule_and_by_classifier(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/")]
    urls = ["http://A.Example.org/es/1?q", "http://example.org", "https://x.org/a#b", None, "no scheme", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    made_up = [(f"http://h{k}.net/{'casino' if k % 2 else 'garden'}/{k}", k % 2) for k in range(200)]
    labelled = spark.createDataFrame(made_up[:150], "url string, blocked int")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert found == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "", None), 2: ("x.org", "/a", "org/"),
                     3: ("", "", None), 4: ("", "", None), 5: ("notexample.org", "/es/", "org/")}
    held_out = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(made_up)][150:], "page_id long, url string")
    verdicts = url_filter.judge_urls(held_out, [], labelled).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in verdicts)
    assert {r.verdict for r in url_filter.judge_urls(held_out, [], labelled.limit(0)).collect()} == {"allow"}


def test_rules_find_made_up_junk():
    rng = np.random.default_rng(1)
    table = {"symbols_per_word": rng.random(600), "n_words": rng.random(600) * 500}
    bad = (table["symbols_per_word"] > 0.8) & (table["n_words"] < 300)
    rules = quality_rules.learn_rules({k: v[:400] for k, v in table.items()}, bad[:400])
    hit = np.zeros(600, bool)
    for tests in rules:
        hit |= np.logical_and.reduce([t.holds(table) for t in tests])
    assert (hit == bad)[400:].mean() > 0.95
    assert quality_rules.learn_rules(table, np.zeros(600, bool)) == []


def test_quality_without_labels_keeps_good_texts(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.without_rejected(docs, labels)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count() and quality_rules.without_rejected(none, labels).count() == 0


def test_rules_learn_from_all_id_ranges(spark):
    # Made-up counts: only the later half of the ids has junk, texts full of symbols.
    rows = [(k, 100, 500, 90 if k >= 300 and k % 2 else k % 5, 0, 0, 600, 10, 80) for k in range(600)]
    statistics = spark.createDataFrame(rows, ["doc_id", *quality_rules.COUNTS])
    labels = spark.createDataFrame([(r[0], int(r[3] < 90)) for r in rows], "doc_id long, quality int")
    judged = quality_rules.judge(statistics, labels, labelled_rows=300).collect()
    assert {r.doc_id for r in judged if not r.kept} == {r[0] for r in rows if r[3] == 90}


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/\r\nX: 1", long), (1, "http://b/", long), (2, None, None), (4, "http://c/", "short"), (5, "http://d/", "short"), (6, "u", long + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index, folder = warc.write_archives(pages)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[page].payload == (None if page == 3 else data)
    assert (found[3].record_type, found[3].refers_to) == ("revisit", 1)
    assert warc.read_records(index.where("page_id = 6"), folder).count() == 1
    assert warc.read_records(index.limit(0), folder).count() == 0


def test_digests_are_of_the_stored_payload(spark, scratch_dir):
    # A record damaged on purpose: its header has the digest of another payload.
    page = {"url": "http://a/", "payload": b"whole", "digest": hashlib.sha256(b"whole").hexdigest(), "refers_to": None}
    record = gzip.compress(gzip.decompress(warc._record(page, "1970-01-01T00:00:00Z")).replace(b"whole", b"w\0ole"))
    with open(os.path.join(scratch_dir, "a.warc.gz"), "wb") as out:
        out.write(record)
    index = spark.createDataFrame([(1, "a.warc.gz", 0, len(record))], "page_id long, archive string, offset long, length long")
    found = warc.read_records(index, scratch_dir).first()
    assert (found.payload_bytes, found.payload_digest) == (5, hashlib.sha256(b"w\0ole").hexdigest())
