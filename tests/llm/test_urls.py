"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import random
import re

from gavel.llm.urls import judge_urls


def plain(url, rules):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(-len(r), r, v) for r, v in rules
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_matches_trying_every_rule(spark):
    r = random.Random(6)
    labels, paths = ["net", "com", "org", "example", "a", "b-c", "b", "Example", ""], ["", "/", "/en/", "/en/x", "/de/", "/fr/a?b#c", "#/en/"]
    host = lambda: ".".join(r.choice(labels) for _ in range(r.randrange(1, 5)))
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("b.com/", "block"), ("a.b.com/", "allow"), ("a.b.com/en/", "block"), ("b-c.com/", "allow")]
    urls = [f"{r.choice(['http', 'x://y', ''])}://{host()}{r.choice(paths)}" for _ in range(3000)] + [None, "", "no scheme", "http://", "://net/", "a\n://net/\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {x["row"]["page_id"]: (x["host"], x["path"], x["rule"], x["verdict"]) for x in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, []).where("rule IS NOT NULL").count() == 0
