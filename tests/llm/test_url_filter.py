from chatlens.llm.url_filter import judge_pages, page_links


def judged(spark, urls, links=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    edges = spark.createDataFrame(list(links), "source string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, edges).collect()}


def test_the_longest_rule_that_fits_decides(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "http://example.net/fr/", "http://xexample.com/de/", "http://example.com/de",
            "https://m.example.com/de/a", "x://notexample.org/fr/", None, "no address", "http://", "http://a.net?x/"]
    assert judged(spark, urls) == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("example.net", "/fr/", "net/", "block"),
        2: ("xexample.com", "/de/", None, "allow"), 3: ("example.com", "/de", None, "allow"),
        4: ("m.example.com", "/de/a", "example.com/de/", "block"), 5: ("notexample.org", "/fr/", "org/fr/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        # Without a path no rule fits, but it is the same page as a.net/.
        9: ("a.net", "", None, "block")}


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://short.io/1", "http://mirror.io/a", "http://short.io/2", "http://other.io/"]
    links = [("http://short.io/1", "http://mirror.io/a"), ("http://www.mirror.io/a/", "http://bad.net/x"),
             ("http://short.io/2", "http://bad.net/y"), ("http://bad.net/y", "http://example.net/en/y"), (None, "http://bad.net/")]
    assert [v[3] for _, v in sorted(judged(spark, urls, links).items())] == ["block", "block", "allow", "allow"]


def test_pages_name_their_own_aliases(spark):
    rows = [(1, "http://a.org/x", '<LINK href="/y" rel=canonical><meta http-equiv="Refresh" content="0; url=http://b.org/">'),
            (2, "http://a.org/z", None), (3, None, "<link rel='canonical' href='http://c.org'>")]
    links = page_links(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {tuple(r) for r in links.collect()} == {
        ("http://a.org/x", "http://a.org/y"), ("http://a.org/x", "http://b.org/"), (None, "http://c.org")}


def test_link_targets_are_judged_as_written(spark):
    urls = ["http://short.io/1", "http://example.com/de", "http://short.io/2"]
    links = [("http://short.io/1", "https://example.com/de/"), ("http://short.io/2", "http://example.com/fr/")]
    assert [v[3] for _, v in sorted(judged(spark, urls, links).items())] == ["block", "block", "allow"]


def test_links_are_resolved_against_their_page(spark):
    cases = {"//b.org/x": "https://b.org/x", "y.html": "https://a.org/d/y.html", "../z?q=../r": "https://a.org/z?q=../r",
             "/../w/./v/..": "https://a.org/w/", "?p=2": "https://a.org/d/e?p=2", "HTTP://c.org/": "HTTP://c.org/"}
    rows = [(k, "https://a.org/d/e?u=/f/#g", f"<link rel=canonical href='{href}'>") for k, href in enumerate(cases)]
    rows.append((9, "http://a.org", "<link rel=canonical href=x>"))
    links = page_links(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.target for r in links.collect()) == sorted([*cases.values(), "http://a.org/x"])


def test_an_empty_table(spark):
    assert judged(spark, []) == {}
