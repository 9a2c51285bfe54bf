import pytest

from chatlens.llm.html_text import extract_texts, proposal, read_page, text_under

# Made-up pages.
FRAME = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap-%d"><div class="post post-%d">%s</div><aside>More</aside></div>
<section id="comments"><p>First!</p></section><form><p>Join</p></form><footer>&copy; Us</footer></body></html>"""
ARTICLE = "<h1>On &amp; off</h1><p>One<br>two <b>th</b>ree,\n\t four</p><script>var x='</p>'</script><!-- no --><ul><li>five</ul>"


def texts(spark, pages):
    frame = spark.createDataFrame([(k, u, h, "x") for k, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, path string")
    return {r.page_id: r.text for r in extract_texts(frame).collect()}


def test_pages_of_a_host_agree_on_the_article(spark):
    short = FRAME % (1, 2, "<p>Hi</p>") + ""
    got = texts(spark, [("http://A.org/1", FRAME % (7, 8, ARTICLE)), ("http://a.org/2", short), ("http://a.org/3", None),
                        ("http://b.org/", ""), (None, "plain  text &lt;b&gt;"), ("http://a.org/4", "<p>no frame")])
    assert got == {0: "On & off One two three, four five", 1: "Hi", 2: "", 3: "", 4: "plain text <b>", 5: "no frame"}


@pytest.mark.parametrize("html, text", [
    ("<article><p>a<p>b</article><footer>x</footer>", "a b"),
    ("<article><p><b>a<br><p>b", "a b"),
    ("<article>a</article></div></nav><nav>m", "a"),
    ("<article>a &amp b &am</article>", "a & b &am"),
    ("<article>1 < 2 <p class='x", "1 < 2"),
    ("<main><header><h1>t</h1></header>x</main><header>y</header>", "t x"),
    ("<script>never closed <p>a", ""),
])
def test_broken_markup_is_read_as_far_as_it_goes(html, text):
    page = read_page(html)
    assert text_under(page, proposal(page)[0]) == text


@pytest.mark.parametrize("html", [
    '<div class="site has-sidebar"><p>long text</p></div>',
    '<article class="post category-social comments-open"><p>long text</p></article>',
    '<main id="menu"><p>long text</p></main>',
    '<div class="widget"><h1>long</h1><p>text</p><div class="site-footer">us</div></div>',
    '<form id="form1"><div><p>long text</p></div></form>',
])
def test_names_of_containers_around_the_article_lose_nothing(html):
    page = read_page(html)
    assert text_under(page, proposal(page)[0]) == "long text"


@pytest.mark.parametrize("aside", [
    "post-comments", "user-comments", "article-sidebar", "ad-slot", "adsbygoogle", "site-header", "share-buttons",
    "left_nav", "related-posts", "comment-list"])
def test_asides_are_known_by_the_last_word_of_their_name(aside):
    for frame in ("<article>%s</article>", "<div class='main-wrapper'>%s</div>"):
        page = read_page(frame % f"<p>long text</p><div class='{aside}'>x</div>")
        assert text_under(page, proposal(page)[0]) == "long text"


@pytest.mark.parametrize("html, text", [
    ("<article><div class='header'><h1>Title</h1></div><p>long text</p></article>", "Title long text"),
    ("<article><header class='header'><h2>Title</h2></header><p>long text</p></article>", "Title long text"),
    ("<div class='main-wrapper'><header>Site</header><div><p>long text</p></div></div>", "long text"),
    ("<article>so <math><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></math> holds</article>", "so a=b2 holds"),
    ("<div><div class='post-header'><h1>Title</h1></div><p>long text</p></div>", "Title long text"),
])
def test_headers_of_articles_and_formulas_are_text(html, text):
    page = read_page(html)
    assert text_under(page, proposal(page)[0]) == text


def test_pages_have_one_vote_each_and_keep_most_of_their_text(spark):
    table = "<article><p>lead</p><table><tr><td>%s</table></article>"
    listed = "<section><table><tr><td>%s</table></section>"
    got = texts(spark, [("http://a.org/1", listed % ("cell " * 900)), ("http://a.org/2", table % "x"),
                        ("http://a.org/3", "<article>three</article>"), ("http://a.org/4", "<article>four</article>"),
                        ("http://a.org/5", "<article>five</article><section><table><tr><td>5</table></section>")])
    assert got == {0: ("cell " * 900).strip(), 1: "lead x", 2: "three", 3: "four", 4: "five"}
    page = read_page("<article><p>A long running text</p><table><tr><td>1</table></article>")
    assert text_under(page, "/article/table") == "A long running text 1"


@pytest.mark.parametrize("html", [
    "<article><h1>Title</h1><p>lead</p><div class='body'>%s</div></article>",
    "<body><div class='page'><div class='post'><h1>Title</h1><p>lead</p><div>%s</div></div><div><a>Home</a></div></div>",
])
def test_heading_and_lead_outside_the_body_container_are_kept(html):
    page = read_page(html % ("long text " * 50))
    assert text_under(page, proposal(page)[0]) == "Title lead " + ("long text " * 50).strip()


def test_an_empty_table(spark):
    assert extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
