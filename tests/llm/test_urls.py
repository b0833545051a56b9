import itertools

from pickwise.llm.urls import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("same.org", "/", "allow"), ("same.org", "/", "block"),
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), action == "allow", h + p)
        for h, p, action in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best and best[2], "allow" if best is None or best[1] else "block"


def judged(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    links = spark.createDataFrame(list(links), "from_url string, to_url string")
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge_urls(pages, rules, links).collect())]


def test_longest_rule_decides(spark):
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "same.org", "", "x.net:80", "a..com"]
    paths = ["", "/", "/en/", "/en", "/en/a?b=/es/", "/es/#x", "?q=/en/", "#/en/", "/ES/", "/en/a\nb"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "", "x\n://"], hosts, paths)]
    urls += [None, "", "://", "a://b://c.com/en/", urls[0], None]
    assert judged(spark, urls) == [expected(u) for u in urls]


def test_aliases_share_a_block_but_not_over_an_allow(spark):
    urls = ["http://x.net/es/1", "http://short.org/a", "http://other.org/b", "http://www.example.com/en/1", "http://free.org/", "http://y.org/"]
    links = [(urls[1], "http://hop.org/"), ("http://hop.org/", urls[0]), (urls[2], urls[1]), (urls[3], urls[0]), (urls[4], urls[5]), (None, urls[5])]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "block", "block", "allow", "allow", "allow"]


def test_no_pages(spark):
    assert judged(spark, []) == []
