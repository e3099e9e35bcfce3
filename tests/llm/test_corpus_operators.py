"""Text-corpus operators on small made-up texts, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from spikewatch.llm import (decontamination, html_text, jaccard_join, language_id, license_notices, license_scan, packing,
                            quality_rules, sharding, token_counts, url_rules)

SCHEMA = "doc_id long, text string, lang string, score double, row string"  # the last two clash with outputs
RANDOM = random.Random(5)
WORDS = [f"w{k}" for k in range(400)]


def prose(n: int) -> list[str]:
    return [RANDOM.choice(WORDS) for _ in range(n)]


def texts() -> list[str | None]:
    base = prose(200)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150)]
    far = " ".join(w if k % 9 else "other" for k, w in enumerate(base))
    return [None, "", "  \n", "One", "one", "a b c", "A  b\tc", "See <|ENDOFTEXT|> and <|endoftext|> HERE", " ".join(base), " ".join(base).upper(), *near, far,
            " ".join(prose(30_000)), "x " * 300, *(" ".join(prose(60)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None, 0.5, "r") for k, t in enumerate(texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def source(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs, source, none):
    sets = {k: shingle_set(t) for k, t in source.items()}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(docs).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k in root if root[k] == k}
    assert jaccard_join.near_copy_groups(none).count() == 0


def test_similar_sets_share_an_index_row_even_with_few_segments():
    rng = np.random.default_rng(1)
    price = np.zeros(1 << jaccard_join.TABLE_BITS, np.uint8)
    used = 0
    for _ in range(400):
        size = int(rng.integers(16, 64))
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        b = np.sort(rng.permutation(a)[:max(1, -(-len(a) * 3 // 4))])
        levels = [dict(jaccard_join.bands_of(len(x), 75)) for x in (a, b)]
        for k in levels[0].keys() & levels[1].keys():
            count = 14
            needs = [jaccard_join.deletions_needed(x, count, level[k]) for x, level in zip((a, b), levels)]
            if max(needs) > count:
                continue
            used += max(needs) > 0
            rows = [set(jaccard_join.index_rows(x, k, level[k], count, max(needs), price).tolist())
                    for x, level in zip((a, b), levels)]
            assert rows[0] & rows[1]
    assert used  # some pairs needed the one-deletion neighbourhoods


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, none):
    many = docs.unionByName(spark.createDataFrame([(100 + k, "same", None, 0.0, "") for k in range(30)], SCHEMA))
    rows = sharding.balanced_shards(many, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == many.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    assert max(Counter(r.shard for r in rows if r.doc_id >= 100).values()) >= min(sizes.values()) - 1
    assert sharding.balanced_shards(none, 4).count() == 0


@pytest.mark.parametrize("groups, single, most", [([400], 800, 14), ([15] * 48, 480, 1), ([2] * 600, 0, 1), ([45] * 8, 840, 2)])
def test_groups_of_equal_texts_lie_in_as_few_shards_as_hold_them(spark, groups, single, most):
    rows = [f"group {k}" for k, n in enumerate(groups) for _ in range(n)] + [f"single {k}" for k in range(single)]
    got = sharding.balanced_shards(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 40).collect()
    assert set(Counter(r.shard for r in got).values()) == {30}
    held = {text: {r.shard for r in got if rows[r.doc_id] == text} for text in set(rows)}
    assert max(map(len, held.values())) == most


def test_languages_of_held_out_texts(spark, docs, none):
    # Made-up sentences from a few words of each language.
    words = {"en": "the and that with this from have which".split(), "de": "der und nicht mit auch eine werden über".split()}
    rows = [(k, " ".join(RANDOM.choices(words[lang], k=12)), lang, 0.0, "") for k in range(60) for lang in words]
    model = language_id.learn(spark.createDataFrame(rows[:80], SCHEMA))
    got = language_id.identify(spark.createDataFrame(rows[80:], SCHEMA), model, keep=("lang",)).collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and len(odd) == docs.count()
    empty = language_id.learn(none)
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_language_stage_drops_other_languages_and_corrects_labels(spark):
    # Made-up sentences from a few words of each language, one wrong label, and texts in no learned language.
    words = {"en": "the and that with this from have which".split(), "de": "der und nicht mit auch eine werden über".split()}
    rows = [(2 * k + n, " ".join(RANDOM.choices(words[lang], k=12)), lang) for k in range(40) for n, lang in enumerate(words)]
    odd = [(100, " ".join(words["de"]), "en"), (101, "Все люди рождаются свободными и равными", None), (102, "zqxj kvqz xxjq wqzk", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.name_language(spark, docs, "").collect()}
    assert got == {k: lang for k, _, lang in rows} | {100: "de"}


def test_packing_round_trip(docs, source, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    inner = packing.tokenizer(path).inner
    pieces = packing.pack(docs, path, length=64).collect()
    for doc, text in source.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == inner.encode(text or "", add_special_tokens=False).ids + [1]
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert [s * 64 + o for s, o, _ in places] == np.cumsum([0] + [n for *_, n in places])[:-1].tolist()
    assert packing.pack(none, path).count() == 0


def test_benchmark_phrases(spark, docs, source, none):
    item = "Zero one, two three four five six seven eight nine ten."
    bench = spark.createDataFrame([("a", item), ("b", "tiny phrase"), ("c", None), ("d", "")], "item_id string, text string")
    rows = [(1, "x ZERO one two three four five six seven eight nine y"), (2, "one zero two three four five six seven eight nine"),
            (3, "a tiny-phrase, tiny phrase"), (4, None)]
    planted = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_matches(planted, bench).collect()}
    assert got == {1: (12, 10, ["a"]), 2: (10, 0, []), 3: (5, 4, ["b"]), 4: (0, 0, [])}
    loose = {r.doc_id: r["items"] for r in decontamination.benchmark_matches(planted, bench, slack=1).collect()}
    assert loose[2] == ["a"]
    assert decontamination.without_benchmarks(planted, bench).count() == 2
    assert decontamination.without_benchmarks(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.benchmark_matches(none, bench).count() == 0


def test_quality_measures_equal_brute_force(docs, source, none):
    for r in quality_rules.judge(docs).collect():
        text = source[r.row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.clean(docs).columns == docs.columns and quality_rules.clean(none).count() == 0


def test_failing_lines_are_removed(spark):
    good = " ".join(f"word{k}" for k in range(80)) + "."
    rows = [(1, f"{good}\nHome | News | Sport | About\nWe use cookies.\nRead this.\nRead this."), (2, " | ".join(WORDS[:90]))]
    got = quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in got] == [(1, f"{good}\nRead this.")]


def test_licences(spark, docs):
    rows = [(1, "Text. Licensed under the Apache License, Version 2.0. More."), (2, "released UNDER the MIT license"), (3, "under the license")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in got} == {1: ["Apache-2.0"], 2: ["MIT"], 3: []}
    assert license_scan.scan_licenses(docs).count() == docs.count()


def licences_of(spark, texts):
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[x.license for x in r.licenses] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_neighbouring_licences_are_told_apart(spark):
    wrong = {"Released under the BSD License": "MIT", "Licensed under CC BY 4.0": "CC-BY-NC-4.0",
             "Licensed under the Mozilla Public License, Version 2.0": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 2": "GPL-3.0",
             "This work is licensed under the GNU Lesser General Public License, version 3": "GPL-3.0"}
    assert not [text for (text, other), got in zip(wrong.items(), licences_of(spark, wrong)) if other in got]


def test_common_licences_and_headers(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 2. Redistributions in binary form must reproduce the above copyright notice in the "
           "documentation and/or other materials provided with the distribution. {} THE COPYRIGHT HOLDERS")
    want = {gnu.format("General", 3): "GPL-3.0", gnu.format("General", 2): "GPL-2.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
            gnu.format("Affero General", 3): "AGPL-3.0", "Released under the BSD License": "BSD", "under the terms of the GNU GPL v2": "GPL-2.0",
            bsd.format("THIS SOFTWARE IS PROVIDED BY"): "BSD-2-Clause", bsd.format("3. Neither the name of"): "BSD-3-Clause",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
            "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Released under the ISC licence": "ISC",
            "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
            "Released under CC0 1.0": "CC0-1.0", "// SPDX-License-Identifier: MIT": "MIT", "covered under the MIT License": "MIT"}
    assert dict(zip(want, licences_of(spark, want))) == {text: [name] for text, name in want.items()}


def test_whole_licences_are_aligned(spark):
    for name, title in license_notices.TITLES.items():
        text = license_notices.whole_licence(name)[1].translate({ord("{"): None, ord("}"): None})
        before, _, after = text.partition(title)
        body = [w if k % 25 else "reworded" for k, w in enumerate(after.split())][license_notices.OPENING_WORDS:]
        reworded = " ".join([before, title, *body])
        quoted = " ".join(text.split()[:45])
        got = license_scan.scan_licenses(spark.createDataFrame([(1, reworded), (2, f"{reworded} {reworded}"), (3, quoted)], "doc_id long, text string"))
        assert [name in [x.license for x in r.licenses] for r in got.collect()] == [True] * 3, name


def test_notices_are_found_by_alignment(spark):
    twice = "Licensed under the MIT License. " * 3
    apart = "Licensed " + "word " * 40 + "under " + "word " * 40 + "MIT License"
    assert licences_of(spark, [twice, apart, "Licensed under the MIT permissive License"]) == [["MIT"], [], []]


def test_document_lengths_across_blocks(spark):
    ids = np.array([5, 5, 0, 0, 5, 5, 5, 5, 5, 5, 5, 0, 5, 0, 5, 5], "<u2")
    want = [2, 0, 7, 1, 2]
    for size in (1, 3, 4, 16):
        rows = [("f", k, ids[a:a + size].tobytes()) for k, a in enumerate(range(0, len(ids), size))]
        got = token_counts.document_lengths(spark.createDataFrame(rows, "file string, block long, ids binary"), 0)
        got = got.orderBy("document").collect()
        assert [r.n_tokens for r in got] == want and [r.closed for r in got] == [True] * 4 + [False]


def test_main_text():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><header><h1>Head&amp;line</h1></header>"
            "<p>First <b>bo</b>ld\n text.</p><div class=ad>Buy</div><p>Second.</p></article>"
            "<div id=comments><div>Nice</div> post</div><footer>&copy; me</footer></body></html>")
    assert html_text.main_text(page) == "Head&line First bold text. Second."
    assert html_text.main_text("") == "" and html_text.main_text("<p>just text") == "just text"


def test_short_parts_of_the_main_element_are_kept():
    long, box = "A long paragraph. " * 20, "<aside>Buy</aside>"
    page = f"<p>Site</p><main><h1>Title</h1><article><p>{long}</p>{box * 3}<p>The end.</p></article></main><p>Terms</p>"
    assert html_text.main_text(page) == f"Title {long}The end."


@pytest.mark.parametrize("page", [
    "<p class=notice>We use cookies<p>Article", "<div><p class=notice>We use <b>cookies</div>Article",
    "<ul><li class=share>Share<li>Article</ul>", "<dl><dt class=ad>Buy<dd>Article</dl>", "<ul><li class=ad>Buy<ul><li>Now</ul></ul>Article",
    "<table><tr class=menu><td>Menu<tr><td>Article</table>", "<table><tr><td class=sidebar>Side<td>Article</table>",
    "<head><title>Title</title><body>Article", "<div class=ad><div>Buy</div> now</div>Article"])
def test_furniture_without_an_end_tag_ends_where_html_closes_it(page):
    assert html_text.main_text(page) == "Article"


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'>Title Text</div>", "<div class='page has-header'><p>Title<p>Text</div>",
    "<div class=banner><article>Title Text</article></div>", "<form id=search><main>Title Text</main></form>",
    "<article><div class='entry-header'><h1>Title</h1></div>Text</article>", "<article><div class=header>Title</div>Text</article>",
    "<article>Title Text</article><div id=comments><article class=comment>Nice</article></div><div class=header>Site</div>"])
def test_marked_wrappers_of_the_article_are_kept(page):
    assert html_text.main_text(page) == "Title Text"


@pytest.mark.parametrize("page", [
    "<h2 id=related-work>Title</h2><p>Text</p>", "<article><h2 id='search'>Title</h2><section id=comments>Text</section></article>",
    "<section class='social-impact'>Title</section><section id=search-algorithms>Text</section>",
    "<p>Title</p><div class='ad-300x250'>Buy</div><aside>Buy</aside><div id=site_footer_2>Buy</div><p>Text</p>",
    "<div><a href=/1>One</a></div><div><a href=/2>Two</a></div><div><a href=/3>Three</a></div><p>Title <p>Text"
    "<div><a href=/4>Four</a></div><div><a href=/5>Five</a></div>",
    "<article>Title</article><div class=related-posts><article>Other</article></div><article>Text</article>",
    "<a href=/1>Title</a><p><a href=/2>Text</a>", "<p class=x<b>Title</b> Text<i ", "Title<!-- x > y --> Text<! never closed"])
def test_names_and_links_that_are_no_furniture(page):
    assert html_text.main_text(page) == "Title Text"


@pytest.mark.parametrize("piece", ["<a ", "<a \"", "<!", "<p class='", "<li><div>", "</script "])
def test_malformed_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(size: int) -> float:
        page, start = piece * (size // len(piece)), time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    assert seconds(1_000_000) < 10 * seconds(250_000) + 1


def test_pages_as_a_table(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "<p>Text", None), (3, "<p>Text", None), (4, "<p>" + "word " * 400_000, "c")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r.page_id, len(r.text)) for r in html_text.extract_text(pages, keep=("page_id", "text")).collect())
    assert got == [(1, 0), (2, 0), (3, 4), (3, 4), (4, 1_999_999)]
    assert html_text.extract_text(pages.limit(0), keep=()).count() == 0


def test_url_rules(spark):
    # Made-up addresses for the test.
    urls = [None, "nothing", "HTTP://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://notexample.org/es/", "http://x.com/de/a",
            "http://casino.test/win", "http://good.test/read"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame([(f"http://{h}.test/{k}", h == "casino") for h in ("casino", "good") for k in range(40)], "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, known).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   3: ("example.org", "/en/12", "example.org/en/1", "block"), 4: ("notexample.org", "/es/", "org/", "allow"),
                   5: ("x.com", "/de/a", "com/de/", "block"), 6: ("casino.test", "/win", None, "block"), 7: ("good.test", "/read", None, "allow")}


@pytest.mark.parametrize("good, bad", [(50_000, 0), (40, 160)])
def test_small_unwanted_hosts_are_found_at_any_size_and_share(spark, good, bad):
    # Made-up addresses: one host with few pages, all unwanted, among others whose labels do not depend on the host.
    rows = spark.range(good + bad).selectExpr("concat('http://site', id % 7, '.test/', id) url", f"id >= {good} bad")
    planted = spark.range(40 if bad else 20).selectExpr("concat('http://casino.test/', id) url", "true bad")
    pages = spark.createDataFrame([(0, "http://casino.test/win"), (1, "http://site1.test/read")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rows.unionByName(planted)).collect()}
    assert got == {0: "block", 1: "allow"}


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens").collect()
    whole = {r.doc_id: r.doc_tokens for r in pieces}
    held = Counter()
    for r in pieces:
        held[r.doc_id] += r.length
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert 0.3 * len(known) < len(whole) and set(whole) <= known and held == whole


def test_language_stage_keeps_a_corpus_without_labels(spark, docs):
    assert corpus_pipeline.name_language(spark, docs, "").count() == docs.count()
