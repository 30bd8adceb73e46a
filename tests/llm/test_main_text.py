"""Main texts of small pages that the tests build."""

from tillroll.llm.main_text import Page, extract_main_text, site_templates

SCHEMA = "page_id long, url string, html string"


def text(source):
    return Page(source).main_text()


def test_marked_article():
    assert text("""<html><head><title>T</title></head><body><nav><a>x</a></nav><article><header><h1>A &amp; B&copy;</h1></header>
        <p>One<br>two <b>three</b><p>four&nbsp;five<div class="share-buttons">Share</div><section id="comments">
        <article class="comment">me too</article></section></article><footer>end</footer>""") == "A & B©\nOne two three\nfour five"


def test_page_without_article_mark():
    assert text("""<body class="has-sidebar"><header><h1>Site</h1></header><div><ul><li><a>x</a><li><a>y</a><li><a>z</a></ul></div>
        <div class="post"><h1>Title</h1>text 1 &lt; 2<table><tr><td>a<td>b<tr><td>c</table></div><form>mail</form>
        <div class="cookieNotice">ok?</div><script>if (a < b) "</p>"</script>""") == "Title\ntext 1 < 2\na b\nc"


def test_broken_markup():
    assert text("") == text("<!-- never ends <p>x") == text("<script>x") == ""
    assert text("5 < 6 <p class='a>b'>c</i></p></p>d<p") == "5 < 6\nc\nd"
    assert text("<div><b><p>x</b>y</div>z") == "xy\nz"
    assert text("<p>" + "deep <div>" * 5000) == "\n".join(["deep"] * 5000)


def site(n, host="a.example"):
    """Pages with an unnamed box that is the same on all of them."""
    return [f"<div><div>Call us any time</div><div><h2>Story</h2><p>Story number {i} of {host}</p></div></div>" for i in range(n)]


def test_site_template_goes(spark):
    pages = [(i, f"https://a.example/{i}", h) for i, h in enumerate(site(8))]
    pages += [(100 + i, f"http://u@B.example:80/{i}", h) for i, h in enumerate(site(3, "b.example"))]
    # Copies of one page are no template.
    pages += [(200 + i, f"//c.example/{i}", "<p>Printed often</p>") for i in range(9)]
    pages += [(300, None, site(1)[0]), (301, "no host", None), (302, "https://a.example/x", ""), (303, "https://a.example/", None)]
    df = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "1 AS host", "2 AS template", "3 AS text")
    templates = {r.host: r.template for r in site_templates(df).collect()}
    assert templates.keys() == {"a.example"} and len(templates["a.example"]) == 1
    rows = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert len(rows) == len(pages)
    assert all(rows[i] == f"Story\nStory number {i} of a.example" for i in range(8))
    assert all(rows[100 + i] == f"Call us any time\nStory\nStory number {i} of b.example" for i in range(3))
    assert all(rows[200 + i] == "Printed often" for i in range(9))
    assert rows[300].startswith("Call us") and rows[301] == rows[302] == rows[303] == ""
    assert extract_main_text(df.limit(0)).count() == 0
