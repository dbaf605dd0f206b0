from quiosque.llm.html_text import count_parts, extract_text

# made-up pages
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a></li><li><a>Two</a></li></ul></nav><div class="ad">Buy this now today.</div>
<article><h1>A &amp; B</h1><p><b>First&nbsp;text %d<br>goes
 on.<p>Second <i>par</i>t &lt;p&gt;.</p><aside>Side note here</aside><form>Name <input></form>
<div class="comments"><p>A reader says</p></div></article><footer>&copy; someone &middot; all rights and more words</footer>"""


def test_region_without_chrome(spark):
    rows = [(i, "u", PAGE % i) for i in range(20)]
    rows += [(30, None, None), (31, "u", ""), (32, "u", "<p>only"), (3, "u", PAGE % 3), (None, "u", "<"),
             (33, "u", (PAGE % 33).replace("article>", "div>"))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(docs).collect()}
    want = "A & B\nFirst text %d goes on.\nSecond part <p>."
    assert all(got[i] == want % i for i in [*range(20), 33])
    assert got[30] == got[31] == "" and got[32] == "only"
    assert extract_text(docs).count() == len(rows) and extract_text(docs.limit(0)).count() == 0


def texts(spark, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").selectExpr("*", "'u' url")
    return [r.text for r in extract_text(rows).orderBy("page_id").collect()]


def test_nested_labels(spark):
    paragraphs = [f"Paragraph {k} of this made-up page" for k in range(5)]
    page = f"<body><p>Sign in</p><main><article><p>{'</p><p>'.join(paragraphs)}</p></article></main><p>Bye</p></body>"
    assert texts(spark, [page] * 3) == ["\n".join(paragraphs)] * 3


def test_a_long_comment_elsewhere_costs_nothing(spark):
    # made-up pages, one with a very long reader comment outside the article
    paragraphs = [f"Paragraph {k} has a few made-up words" for k in range(8)]
    article = f"<article><p>{'</p><p>'.join(paragraphs)}</p></article>"
    comment = "<section>" + f"<p>{'word ' * 2000}</p>" + "<p>Me too</p>" * 9 + "</section>"
    pages = [article] * 20 + [article + comment] + [article.replace("article>", "div>")]
    assert texts(spark, pages) == ["\n".join(paragraphs)] * len(pages)


def test_a_teaser_is_not_the_text(spark):
    # a made-up page whose only labelled part points to another one
    page = f"<div><p>{'word ' * 300}</p><p>{'more ' * 300}</p></div><article><h3>Read this too</h3></article>"
    article = f"<article><p>{'text ' * 300}</p><p>{'text ' * 300}</p></article>"
    text = texts(spark, [page, *[article] * 5])[0]
    assert text.split()[:600] == ["word"] * 300 + ["more"] * 300


def test_kinds_do_not_grow_with_the_pages():
    page = '<article id="post-%d" class="x%d"><p id="p%d">A made-up text</p><my-%d>B</my-%d><x%d>C</article>'
    kinds = [{key[1] for key in count_parts(page.replace("%d", str(i)))} for i in range(50)]
    assert set.union(*kinds) == kinds[0]


def test_omitted_end_tags(spark):
    # made-up pages that leave out end tags
    pages = ["<head><title>T</title><meta name=a><body><article><p>One<p class=ad>Buy<p>Two</article>",
             "<title>T</title><head><link rel=a><article><p>One<ul><li class=menu>Go<li>Two</ul></article>",
             "<article><ul><li>One<li class=menu>Go</ul><table><tr><td class=ad>Buy<td>Two</table></article>",
             "<article><div><span class=share>Share</div>One<svg/><div class='ad'/><p>Two</article>",
             "<article><p>One<svg><path/><text>Fig</text></p><p>Two<svg><g><svg></svg></g>Fig</svg></article>",
             "<article>One<iframe src=a /><br/><script>'</p>'</script><p>Two<form><table><td>Go</form></table></article>",
             "<article>One<svg><foreignObject><p>Fig</p></foreignObject></svg><dl><dt class=nav>Go<dd>Two</dl></article>"]
    assert texts(spark, pages) == ["One\nTwo"] * len(pages)


def test_a_short_article_above_long_comments(spark):
    # a made-up page whose reader comments are not marked as such
    news = "<article><h1>Bridge closed</h1><p>The old bridge is closed until Monday</p></article>"
    page = f"<body>{news}<section>{'<p>' + 'I never liked that bridge ' * 80 + '</p>'}</section></body>"
    assert texts(spark, [page] * 3) == ["Bridge closed\nThe old bridge is closed until Monday"] * 3


def test_quoted_attributes_and_comments_leave_nothing_behind(spark):
    pages = ['<article><p>See <a title="a > b" href=x>this</a> and <img alt=\'1>0\'>that</p></article>',
             "<article><p>foo<!-- c -->, ba<!--x-->r<script a='>'>1</script>s</p></article>",
             "<article><p>It's <b class=\"x>5 o'clock</b> = noon</p></article>"]
    assert texts(spark, pages) == ["See this and that", "foo, bars", "It's 5 o'clock = noon"]


def test_a_very_long_page(spark):
    # a made-up table of single words, and a million characters in one paragraph
    cells = "".join(f"<tr><td>c{i}</td></tr>" for i in range(3000))
    page = f"<nav><a>Home</a></nav><article><table>{cells}</table><p>{'long ' * 200_000}</p></article>"
    text = texts(spark, [page])[0].split("\n")
    assert text[:3000] == [f"c{i}" for i in range(3000)] and len(text[3000]) == 999_999 and len(text) == 3001
