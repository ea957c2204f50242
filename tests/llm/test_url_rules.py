import random

from cabstat.llm.url_rules import judged_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("org", "/fr/", "allow"),
    ("example.com", "/de/", "block"), ("b.example.com", "/d", "allow"), ("example.com", "", "block"),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return host, path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]


def judge(url):
    host, path = parts(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_longest_rule_wins(spark):
    r = random.Random(4)
    hosts = ["example.net", "a.example.net", "badexample.net", "NET", "x.org", "b.example.com", "c.b.Example.com", "example.com.", "", "example.com:80", "É.net"]
    paths = ["", "/", "/en/", "/en/xy", "/en", "/fr/a", "/de/?q=/en/", "/d#/x", "?/en/", "#top", "/fr/\x01", "/en//en/"]
    urls = [f"{r.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme/en/", "http://a.net/://b.org/fr/", "http://example.net/en/\nx"] + ["http://hot.example.net/en/1"] * 200
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judged_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    assert {tuple(x) for x in found} == {(i, *judge(u)) for i, u in enumerate(urls)}
    assert judged_urls(pages.limit(0), rules).count() == 0
    assert {x.verdict for x in judged_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_rules_reach_across_shares(spark):
    """One rule covers nearly all URLs; shares after the first know it from those before."""
    urls = [(i, f"http://h{i % 50}.example.net/en/{i}" if i % 3 else "http://example.net/en/hot") for i in range(3000)]
    pages = spark.createDataFrame(urls, "page_id long, url string").repartition(8)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    size = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(size)
    spark.conf.set(size, "false")
    try:
        found = judged_urls(pages, rules).collect()
    finally:
        spark.conf.set(size, before)
    assert len(found) == 3000
    assert {tuple(x) for x in found} == {(i, *judge(u)) for i, u in urls}
