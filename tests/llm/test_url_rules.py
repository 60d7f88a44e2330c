"""URL verdicts against the rules applied one by one."""

from __future__ import annotations

import random
import re

from ledgerscope.llm import url_rules


def _site(url: str | None) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for verdict, rule in url_rules.SITE_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_site_rules(spark, medium_dir):
    odd = [None, "", "net/", "http://net", "http://NET/", "x://a.Example.NET/en/?q", "x://example.net/EN/", "http://notnet/", "http://a.com/?u=http://b.net/", "://b.org/fr/#x", "http://example.com/de", "http://b.net:80/", "a\n://c.net/\nd"]
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").select("page_id", "url").union(spark.createDataFrame([(-i, u) for i, u in enumerate(odd, 1)], "page_id long, url string"))
    urls = {r.page_id: r.url for r in pages.collect()}
    got = {r.page_id: r for r in url_rules.judge_urls(pages, url_rules.standard_rules(spark)).collect()}
    assert got.keys() == urls.keys()
    for page_id, row in got.items():
        host, path, rule, verdict = _site(urls[page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or row.verdict)


def test_pattern_rules_and_odd_tables(spark):
    rules = spark.createDataFrame(
        [("r1", "block", "^ads^", False), ("r2", "allow", "^ads^fair^", False), ("r3", "block", "/x*.exe", False), ("r4", "block", None, False), ("r5", "block", "ck.", False)], url_rules.RULE_FIELDS
    )
    urls = {"http://a.com/ads/1": "block", "http://a.com/ads/fair/": "allow", "http://a.com/roads/1": "allow", "http://a.com/x/y.exe": "block", "http://track.com/": "block", "http://ads.com": "block"}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, *urls]], "url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls) and all(r.verdict == urls[r.url] and r.rule is None for r in got)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_columns_named_like_inner_ones(spark):
    pages = spark.createDataFrame([("http://a.com/ads/1", "s", "g", "t")], "url string, site string, general string, token string")
    row = url_rules.judge_urls(pages, url_rules.standard_rules(spark)).first()
    assert (row.site, row.general, row.token, row.verdict) == ("s", "g", "t", "block")


def test_pattern_rules_one_by_one(spark):
    """Every standard pattern tried on every URL, made up from the words of the rules."""
    rng = random.Random(4)
    words = ["ads", "adult", "education", "casino", "login", "a", "roads", "ADS", "x1"]
    urls = sorted({f"http://{rng.choice(words)}.com" + "".join(rng.choice("/-_.?=") + rng.choice(words) for _ in range(rng.randint(0, 4))) for _ in range(400)})
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.standard_rules(spark)).collect()}
    for url in urls:
        host, rest = re.match(r"http(://[^/?#]*)(.*)", url).groups()
        fits = {verdict for verdict, pattern in url_rules.PATTERN_RULES if re.search(pattern.replace("^", "(?:[^A-Za-z0-9]|$)"), host.lower() + rest)}
        assert got[url] == (None, min(fits, default="allow"))
