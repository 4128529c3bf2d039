"""Article extraction from made-up pages."""

import pytest

from starling.llm.html_text import article_texts, extract_article

PROSE = "A first sentence, long enough to count, with commas."

PAGES = {
    "marked": (
        f"<html><head><title>Not this</title><style>p{{}}</style><script>x='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        f"<div class='ad'>Buy, buy, buy, now, it's cheap, very cheap</div><article><h1>Title</h1><p><b>{PROSE}<br>Next&nbsp;line &amp; more\n here.<p>Short.</article>"
        "<footer>&copy; us</footer></body></html>",
        f"Title\n{PROSE} Next line & more here.\nShort.",
    ),
    "unmarked": (
        "<body><div id=top-menu><a href=a>One</a> <a href=b>Two</a></div><div class=page><ul><li><a href=c>Three, four</a></ul>"
        f"<h2>Heading</h2><p>{PROSE}</p><p>Then some.</p><div>{PROSE}</div></div><div class='site-comments'><p>Great, great, great, thanks, so much, really.</div>",
        f"Heading\n{PROSE}\nThen some.\n{PROSE}",
    ),
    "comments as articles": (
        f"<main><article class=post><header><h1>T</h1><span>by a writer</span></header><p>{PROSE}</p><aside>Aside</aside></article>"
        f"<section id=comments><article class='comment odd'><p>{PROSE}{PROSE}{PROSE}</p></article></section></main>",
        f"T\n{PROSE}",
    ),
    "one form around everything": (f"<form><h1>T</h1><div><p>{PROSE}</p></div><div class=search-box><input> find</div></form>", f"T\n{PROSE}"),
    "sections": (f"<article><section><p>{PROSE * 5}</p></section><section><p>Two.</p></section></article>", f"{PROSE * 5}\nTwo."),
    "table": ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b\nc"),
    "inline button": ("<p>Press <button>here</button>now &lt;tag&gt; a < b</p>", "Press now <tag> a < b"),
    "hidden": (f"<article><p hidden>No</p><p style='display:none'>No</p><p title='hidden, not'>{PROSE}</p></article>", PROSE),
    "cut off in a tag": (f"<article><p>{PROSE}</p><p>More</p><a href=", f"{PROSE}\nMore"),
    "cut off in a comment": (f"<article><p>{PROSE}</p><!-- no end <p>x", PROSE),
    "plain text": ("only text", "only text"),
    "long number": ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";</p>", "A �"),
    "empty": ("", ""),
    "blank": (" \n <p> </p>", ""),
    "only a menu": ("<nav>Home</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_the_article(name):
    page, text = PAGES[name]
    assert extract_article(page) == text


def test_malformed_pages_take_linear_time():
    for part in ("<", "<!--", '<a href="', "<div>", "<p>x", "</div>", "<b><p>"):
        extract_article(part * 50_000)


def test_every_row_stays_and_null_is_empty(spark):
    rows = [(1, None, "old"), (1, None, "old"), (None, PAGES["marked"][0], None), (2, "", "t"), (3, "<p>" + "word " * 200_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [(r.page_id, r.text) for r in article_texts(pages).collect()]
    assert found == [(1, ""), (1, ""), (None, PAGES["marked"][1]), (2, ""), (3, ("word " * 200_000).strip())]
    assert article_texts(pages.limit(0)).count() == 0
