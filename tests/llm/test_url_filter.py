import re

from touchline.llm.url_filter import declared_links, judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = ["http://a.example.net/en/1", "https://A.Example.NET/de/1?x=/y#z", "http://example.com/de/", "http://example.com/de",
        "http://badexample.com/de/x", "ftp://m.example.com/de/x?q", "http://example.org/fr/1", "http://x.org/en/1",
        "http://x.net", "http://net/", "no scheme", None, "", "http://x.com?u=http://b.net/", "http://y.com/1",
        "http://y.com/2", "http://y.com/3#frag", "http://y.com/3#frag", "http://ÜBER.com/Ä", "x://y://z/p"]
LINKS = [("http://y.com/1", "http://y.com/2"), ("https://y.com/2#a", "http://b.net/gone"), ("http://b.net/gone", None),
         ("http://example.org/fr/1", "http://y.com/2"), ("http://x.org/en/1", "http://y.com/3"), ("bad", "http://x.com/")]


def plain_rule(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for v, r in RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_blocked_aliases(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    links = spark.createDataFrame(LINKS, "from_url string, to_url string")
    found = {r.page_id: r for r in judge_urls(pages, RULES, links).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        blocked_alias = url in ("http://y.com/1", "http://y.com/2")
        assert found[i].verdict == (verdict or ("block" if blocked_alias else "allow"))


def test_links_declared_in_pages(spark):
    pages = [("http://h.com/a/b", '<head><LINK href="/c" rel="canonical">'),
             ("http://h.com/a/b?q", "<meta http-equiv=refresh content='0; url=next.html'>"),
             ("http://h.com/", "<link rel='canonical' href='https://o.org/x'><meta http-equiv=\"refresh\" content=\"1;URL=//p.org/\">"),
             ("http://h.com/", None), (None, '<link rel="canonical" href="/c">'), ("http://h.com/", "<link rel=icon href=/i>")]
    found = declared_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {
        ("http://h.com/a/b", "http://h.com/c"), ("http://h.com/a/b?q", "http://h.com/a/next.html"),
        ("http://h.com/", "https://o.org/x"), ("http://h.com/", "http://p.org/")}


def test_no_links_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://b.net/")], "page_id int, url string")
    links = spark.createDataFrame([], "from_url string, to_url string")
    assert [r.verdict for r in judge_urls(pages, RULES, links).collect()] == ["block"]
    assert judge_urls(pages.where("false"), RULES, links).count() == 0
