import pytest

from voltline.llm import html_text
from voltline.llm.html_text import extract_text, main_text

BODY = "<p>A long sentence, with commas, and more. Another one follows it here.</p>"


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain  text", "plain text"), ("<p>a<p>b<br>c&amp;&#233;", "a\nb c&é"),
    (f"<nav><a>Home</a></nav><div class='ad big'>Buy, now. Buy, now.</div><div><h1>T</h1>{BODY}"
     "<ul><li>one<li>two</ul></div><div id=comments>Nice, text. Nice.</div><footer>(c)</footer>",
     "T\nA long sentence, with commas, and more. Another one follows it here.\none\ntwo"),
    ("<article><h1>As.</h1><p><b>As.<br></article><div class=ad>Much, much, much longer.</div>",
     "As.\nAs."),
    ("<body><script>var t='</p>';</script><!-- <p>x</p> --><p title='a>b'>ok</p><style>p{}", "ok"),
    (f"<body><div><p>Menu</p></div><section>{BODY * 3}</section></body>",
     "\n".join(["A long sentence, with commas, and more. Another one follows it here."] * 3)),
    ("<h1>Title<div>inside, of it</div></h1>", "Title\ninside, of it"),
])
def test_main_text(page, text):
    assert main_text(page) == text


PARAGRAPH = "One sentence of plain words that fill the line. Then a second one of them."
QUOTE = "A quotation, long, full of marks; it goes on, and on, and on. " * 9 + "End."
MENU = "<div><ul>" + "<li><a href=/>An entry of the menu</a>" * 20 + "</ul></div>"


@pytest.mark.parametrize("article", ["article", "main", "section"])
@pytest.mark.parametrize("inner", ["blockquote", "div", "ul><li", "table><tr><td", "section"])
def test_articles_keep_what_stands_beside_their_longest_part(article, inner):
    page = (f"<body>{MENU}<{article}><h1>Title</h1>" + f"<p>{PARAGRAPH}</p>" * 10
            + f"<{inner}><p>{QUOTE}</p></{inner.split('>')[0]}></{article}></body>")
    assert main_text(page) == "\n".join(["Title", *[PARAGRAPH] * 10, QUOTE])


@pytest.mark.parametrize("article", ["article", "div"])
def test_titles_stay_when_an_inner_element_holds_the_text(article):
    page = f"<body>{MENU}<{article}><h1>Title</h1><div><p>{QUOTE}</p></div></{article}></body>"
    assert main_text(page) == f"Title\n{QUOTE}"


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>x</title><body>{}</body></html>",
    "<html><head><title>x</title>{}</html>",
    "<body><div class='has-sidebar'>{}</div></body>",
    "<body><div class='page no-sidebar'>{}</div></body>",
    "<body><div class='sidebar'><article>{}</article></div><div>Menu</div></body>",
    "<body><form id=page class=search><main><header>{}</header></main></form></body>",
])
def test_wrappers_of_the_article_are_no_asides(page):
    text = f"<h1>Title</h1><h2 id='social-history'>Past</h2><h2 id=comments>Now</h2>{BODY}"
    assert main_text(page.format(text)) == (
        "Title\nPast\nNow\nA long sentence, with commas, and more. Another one follows it here.")


@pytest.mark.parametrize("aside", [
    "class='site-footer'", "class='box cookie-banner'", "id=related-posts", "id='comments'"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_asides_and_the_articles_in_them_are_left_out(aside, article):
    page = (f"<{article}><h1>Title</h1>{BODY * 2}</{article}>"
            f"<div {aside}><p>Short.</p><article>{BODY}</article><article>{BODY}</article></div>")
    assert main_text(page) == "\n".join(
        ["Title", *["A long sentence, with commas, and more. Another one follows it here."] * 2])


def test_long_and_broken_pages_end(spark):
    broken = ["<p a='" * 20_000, "<" * 100_000, "<div>" * 3_000 + "x", "<!--" * 50_000, None]
    rows = [(i, page, None, "clash") for i, page in enumerate(broken)]
    df = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert got.keys() == set(range(5)) and got[4] == "" and got[2] == "x"
    assert extract_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("article", ["article", "section"])
def test_path_scores_choose_the_article(monkeypatch, article):
    entries = "<div>" + "<div>Short entry</div>" * 12 + "</div>"
    page = f"<body>{entries}<{article}><h1>Title</h1>{BODY * 3}</{article}>{entries}</body>"
    text = "\n".join(["Title", *["A long sentence, with commas, and more. Another one follows it here."] * 3])
    assert main_text(page) == text
    monkeypatch.setattr(html_text, "path_scores", lambda found: {b.path: 1.0 for b in found})
    assert main_text(page) != text


def test_path_scores_by_hand():
    found = html_text.blocks("<div><p>Two words.<p>Four more words, here.</div><ul><li><a>Link</a></ul>")
    paragraph, entry = ("div", "p"), ("ul", "li")
    scores = html_text.path_scores(found)
    length, marks = (10 + 22) / 2, (1 + 2) / 2
    assert scores == pytest.approx({paragraph: (0.875 * length) ** 0.5 * (1 + min(0.875 * marks, 1)),
                                    entry: (0.125 * length) ** 0.5 * (1 + 0.125 * marks)})
    assert html_text.content_paths(found, 0.5) == {paragraph}
