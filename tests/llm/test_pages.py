from __future__ import annotations

import base64
import hashlib
import random

from forecourt.llm.url_filter import UrlRule, build_cascade, judge_urls
from forecourt.llm.warc import capture_history, merge_runs, write_archives


def test_archives_round_trip(spark, workers_find_package):
    html = ["<p>é</p>", "<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\n", "<p>é</p>"]
    pages = spark.createDataFrame(
        [(i, None if i == 2 else f"http://b{i % 2}.org/x y?{i}", h) for i, h in enumerate(html)],
        "page_id bigint, url string, html string",
    )
    rows = capture_history(spark, write_archives(pages, "2025-01-01T00:00:00Z")).collect()
    last = {(h or ""): i for i, h in enumerate(html)}
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        whole = last[payload.decode()]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if whole == r.page_id else ("revisit", whole))
    assert len(rows) == len(html)
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_merged_runs_are_in_order():
    pick = random.Random(3)
    runs = [sorted((pick.choice("abc"), "t", pick.randint(0, 9)) for _ in range(n)) for n in (5, 0, 1, 9, 3)]
    assert list(merge_runs(runs)) == sorted(e for r in runs for e in r)
    assert list(merge_runs([])) == [] and list(merge_runs(runs[:1])) == runs[0]


def test_cascade_is_exact(spark, workers_find_package):
    keys = spark.range(5000).selectExpr("cast(id as string) AS key", "id % 9 = 0 AS listed")
    cascade = build_cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains("key") != keys["listed"]).count() == 0
    assert not keys.where(build_cascade(keys.where("not listed")).contains("key")).count()


def test_longest_rule_decides(spark, workers_find_package):
    urls = {
        "http://A.Example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://casino.org#/a": ("casino.org", "", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("www.example.com", "/en/", "allow")]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    for max_bytes in (1 << 20, 1):  # by filters, and by a join as for very long lists
        judged = judge_urls(pages, rules, ("casino",), max_bytes=max_bytes)
        assert judged.columns == ["url", "host", "path", "rule", "verdict"] and judged.count() == len(urls)
        for r in judged.collect():
            assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]
