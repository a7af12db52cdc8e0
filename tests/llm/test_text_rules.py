"""Repetition, license and URL rules against plain statements of what they compute."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from seismolake.llm.licenses import PHRASES, detect, license_rules, phrase_places, scan_licenses
from seismolake.llm.repetition import repetition_rules
from seismolake.llm.urls import PATTERNS, SITE_RULES, judge_urls


def plain_repetition(text, min_repeat):
    """Quadratic counts of repeated words, lines and passages."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(n - 4))
    in_windows = {i + k for i in range(n - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    in_repeats = {i + k for i in range(n) if longest[i] >= min_repeat for k in range(longest[i])}
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines,
            len(in_windows), len(in_repeats), max(longest, default=0))


def test_repetition_equals_the_quadratic_counts(spark):
    draw = random.Random(4)
    texts = ["", None, "   ", "a", "a " * 40, "\n\nx\nx\n x\nx", "x\0y é #* é", "one\n"]
    texts += [" ".join(draw.choice(["ab", "cé", "d\n", "#", "x"]) for _ in range(draw.randint(0, 50)))
              for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "kept by name") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]
    rows = repetition_rules(docs, min_repeat=7).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[n] for n in names) == plain_repetition(texts[row.doc_id], 7)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_empty_texts_may_fill_a_batch(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string").coalesce(1)
    assert [(r.n_words, r.n_dup_lines, r.kept) for r in repetition_rules(docs).collect()] == [(0, 0, False)] * 2


def test_lines_and_words_are_compared_by_all_their_bytes(spark):
    texts = ["a b\na\tb", "foo \nfoo\r", "a b\na b", "x\x00 1\nx\x01 1"]
    got = repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.n_dup_lines for r in got.collect()] == [0, 0, 1, 0]


def test_urls_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([("http://example.org/es/1", 1, 2, 3, 4)], "url string, _parts int, parts int, best int, tokens int")
    row = judge_urls(pages).first()
    assert (row.verdict, row._parts, row.parts, row.best, row.tokens) == ("block", 1, 2, 3, 4)


def test_a_long_repeat_is_rejected_in_a_long_text(spark):
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(words), " ".join(words + words[:60])]
    kept = {r.doc_id: r.kept for r in repetition_rules(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert kept == {0: True, 1: False}


def test_licenses_places_and_labels(spark):
    texts = ["Released under the MIT License.", "the mit\nlicense, MIT-License", "Apache License, Version 2.0",
             "GNU General Public License v3 and the MIT license", "Der Hund mit Lizenz", "", None,
             "SPDX-License-Identifier: BSD-3-Clause", "élicense mit licensex"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    found = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows.collect()]
    assert found == [
        (5, 1, 3, 3, "mit", "mit"), (5, 2, 1, 3, "mit", "mit"), (5, 1, 0, 0, "apache", "apache,apache-2.0"),
        (9, 2, 1, 7, "gpl,mit", "gpl,gpl-3.0,mit"), (4, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (6, 0, None, None, "", "bsd-3-clause"), (3, 0, None, None, "", "")]
    assert all(0 <= r.score <= 1 for r in rows.collect())


NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0", "CC-BY-SA 3.0": "cc-by-sa-3.0", "under CC BY": "cc-by",
    "This is GPLv3 code": "gpl-3.0", "GNU GPL v2 or later": "gpl-2.0", "LGPLv2.1": "lgpl-2.1", "Plain BSD license": "bsd",
    "Released under the 3-clause BSD license": "bsd-3-clause", "released under MIT": "mit", "Published under Expat": "mit",
    "published under Creative Commons Attribution 4.0": "cc-by-4.0", "the general committee, by cc": "",
    "Released under the GPL": "gpl", "licensed under the LGPL": "lgpl", "Mozilla Public License": "mpl", "see MPL 2.0": "mpl-2.0",
    "Mozilla Public License 2.0": "mpl-2.0", "Apache 2.0": "apache-2.0", "CC0": "cc0-1.0", "Eclipse Public License": "epl",
    "The code is in the public domain": "public-domain", "available under Apache": "apache",
    "The Apache helicopter flew over the public domain of Epl": "", "Licensed under Creative Commons": "cc"}


def test_short_names_have_labels(spark):
    rows = scan_licenses(spark.createDataFrame([(t,) for t in NOTICES], "text string")).collect()
    assert {r.text: r.labels for r in rows} == NOTICES


def test_a_detection_goes_only_if_a_stronger_one_holds_it():
    """Each match is compared with all others, over random words of license names."""
    rules, draw = license_rules(), random.Random(5)
    names = "mit license apache 2 0 gnu lesser general public under the terms of released gpl v3 bsd clause 3 cc by sa mozilla".split()
    for _ in range(60):
        words = f" {' '.join(draw.choices(names, k=60))} released under the mit license ".encode()
        all_found = [(r, m.start(), m.end(), -i) for i, r in enumerate(rules) for m in r.pattern.finditer(words)]
        want = {(r, s, e) for r, s, e, i in all_found if not any(
            s2 <= s and e <= e2 and r2.priority >= r.priority and (i2 > i or (s2, e2) != (s, e))
            for r2, s2, e2, i2 in all_found)}
        assert want == set(detect(words, rules))


def test_a_long_text_full_of_licenses_takes_no_longer_per_word():
    rules, words = license_rules(), b" " + b"mit license and " * 40000
    began = time.process_time()
    assert len(detect(words, rules)) == len(phrase_places(words)[0]) == 40000
    assert time.process_time() - began < 20


def test_keywords_hide_no_match():
    rules = license_rules()
    always = [r._replace(keyword=b" ") for r in rules]
    names = {re.sub(rb"\(\?[:!=].*", b"", r.pattern.pattern).strip() for r in rules}
    for text in [*(t.encode() for t in NOTICES), *names]:
        words = b" " + b" ".join(re.findall(rb"[a-z0-9]+", text.lower())) + b" "
        assert [(r.label, *at) for r, *at in detect(words, rules)] == [(r.label, *at) for r, *at in detect(words, always)]
    assert all(any(r.keyword in b" " + phrase + b" " for r in rules) for phrase in PHRASES)


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = ("", None)
    for verdict, where in SITE_RULES:
        site, _, start = where.partition("/")
        if (host == site or host.endswith(f".{site}")) and path.startswith(f"/{start}"):
            best = max(best, (where, verdict), key=lambda x: len(x[0]))
    return host, path, best[0] or None, best[1]


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://Example.org/es/a?b=/c", "http://example.org/en/1x", "http://a.example.org/en/2", "http://x.org",
            "http://x.org/", "https://a.com/fr/1#t", "https://a.com/fr", "http://notcom/de/", "http://www.b.com/de/",
            "no scheme", "", None, "http://cheap-pills.example.net/en", "http://org/es/", "a://b://c.org/x",
            "http://badexample.org/es/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = plain_verdict(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert row.verdict == (verdict or ("block" if "pills" in host else "allow"))


def test_patterns_run_through_the_index_as_if_all_were_tried(spark):
    """Every pattern on every URL gives the same verdicts as the patterns that the URL's tokens fetch."""
    sites = ["a.net", "xxx", "my-casino.net", "casinos.net", "ads2.b.net", "free-movies.net", "ads.c.net", "easy-loans.b.net"]
    paths = ["", "/", "/Login", "/login/x", "/logins", "/user/password", "/user/x/password", "/wp-login.php", "/wp-loginxphp",
             "/a/tag/b/page/2", "/tag/page/2", "/en/cart?x", "/a//checkout/"]
    urls = [f"https://{site}{path}" for site in sites for path in paths]
    got = {r.url: r.verdict for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    blocked = {u for u in urls if any(re.search(p.pattern, u.split("://")[1].split("?")[0]) for p in PATTERNS)}
    assert got == {u: "block" if u in blocked else "allow" for u in urls}
    assert {"https://a.net/Login", "https://xxx", "https://a.net/en/cart?x", "https://free-movies.net"} <= blocked
    assert not {"https://a.net", "https://casinos.net/", "https://a.net/logins", "https://a.net/wp-loginxphp"} & blocked


def test_url_filter_runs_no_python(spark):
    plan = judge_urls(spark.range(3).selectExpr("id as page_id", "'http://a.org/' as url"))\
        ._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize("run", [repetition_rules, scan_licenses])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
