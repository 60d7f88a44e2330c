"""Revisit records and the responses they stand for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerscope.llm.revisits import canonical_url, resolve_revisits


def test_revisits_take_the_latest_earlier_body(spark):
    day = dt.datetime(2025, 1, 1)

    def at(hours):
        return day + dt.timedelta(hours=hours)

    rows = [
        (1, "http://A.com:80", at(0), 200, {"ETag": '"a"', "Content-Type": "text/html"}, "old"),
        (2, "http://a.com/#top", at(1), 304, {"etag": 'W/"a"', "Content-Type": "x", "Expires": "soon"}, None),
        (3, "http://a.com/", at(30), 200, {"ETag": '"b"'}, "new"),
        (4, "http://a.com/", at(80), 304, {"ETag": '"b"'}, None),
        (5, "http://a.com/", at(81), 304, {"ETag": '"a"'}, None),
        (6, "http://b.com/", at(2), 304, None, None),
        (7, "http://b.com/", at(2), 200, None, "b"),
        (8, "http://b.com/", at(2), 304, None, None),
        (9, None, at(2), 304, {}, None),
        (10, "http://a.com/", None, 404, {"A": "1", "a": "2"}, "gone"),
    ]
    records = spark.createDataFrame([(*r, "x") for r in rows], "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string, source_id string")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.source_id, r.body) for k, r in got.items()} == {
        1: ("full", 1, "old"), 2: ("resolved", 1, "old"), 3: ("full", 3, "new"), 4: ("resolved", 3, "new"), 5: ("changed", None, None),
        6: ("missing", None, None), 7: ("full", 7, "b"), 8: ("resolved", 7, "b"), 9: ("missing", None, None), 10: ("other", None, "gone"),
    }
    wide = records.selectExpr("*", "'kept' as extra", "1 as source", "2 as old").where("record_id < 4")
    assert {(r.extra, r.source, r.old) for r in resolve_revisits(wide).collect()} == {("kept", 1, 2)}
    assert got[2].headers == {"etag": 'W/"a"', "content-type": "text/html", "expires": "soon"} and got[10].headers == {"a": "1"}
    assert resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTPS://User@Example.com:443?a=B#c": "https://example.com/?a=B", "http://x.com:8080/Y": "http://x.com:8080/Y", "not a url#x": "not a url", "": ""}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("c")).collect()
    assert {r.url: r.c for r in got} == urls
