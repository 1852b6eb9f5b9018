from farelake.llm.url_filter import Rule, judge_urls, split_url

RULES = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("allow", "b.a.com", "/x/"), Rule("block", "a.com", "/x/y"), Rule("block", "org", "")]


def by_scan(url):
    """Tries every rule: the longest host that fits, then the longest path."""
    host, path = split_url(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
    return (best.host + best.path, best.action) if best else (None, "allow")


def test_matches_a_scan_of_all_rules(spark):
    urls = [f"{s}{h}{p}" for s in ("http://", "x://", "") for h in ("A.com", "b.a.com", "c.b.a.com", "xa.com", "com", "n.org", "") for p in ("", "/", "/x", "/x/", "/x/yz?q=/x/", "/x/y/z#a", "?/x/", "//x/")]
    rows = spark.createDataFrame([*((i, u, "old") for i, u in enumerate(urls)), (-1, None, "old")], "page_id long, url string, verdict string")
    found = judge_urls(rows, RULES).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        assert (row["rule"], row["verdict"]) == by_scan(row["url"])
    assert judge_urls(rows.limit(0), RULES).count() == 0


def test_splits_addresses():
    assert split_url("HTTP://WWW.É.com:80/A?b") == ("www.É.com:80", "/A")
    assert split_url("no address") == split_url(None) == ("", "")
