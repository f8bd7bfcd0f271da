"""Main text of small pages made up for these tests."""

import time

from tonal.llm.main_text import extract_main_text, main_text

ARTICLE = [
    "A short title",
    "The first paragraph is long, has commas, and says & means a lot. It goes on for a while.",
    "Thanks.",
    "Another paragraph follows here; it has a link in it, and it ends with a stop.",
]
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
<body><header class="site"><h1>Site name</h1><p>A slogan, with words, and more words.</p></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">More, and more</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as every site does, to know you better. Accept.</p></div>
{open}<h1>A short title</h1>
<p>The <b>first</b> paragraph is long,\n has&nbsp;commas, and says &amp; means a lot. It goes on<br>for a while.
<p>Thanks.</p><div class="ad">Buy this, buy that, buy it all now!</div>
<p title="a > b">Another paragraph follows here; it has a <a href="x">link</a> in it, and it ends with a stop.</p>{close}
<aside><p>A sidebar, with a long text, that has stops, commas, and words.</p></aside>
<form><label>Your mail</label><input><button>Send</button></form>
<section id="comments"><p>I am a reader, and I think this is wrong, all of it. Really.</p></section>
<footer>&copy; 2020, the site. All rights reserved, of course.</footer></body></html>"""


def test_article_without_the_rest_of_the_page():
    for tag in ("article", "div", "main", 'div class="post-content"'):
        page = PAGE.format(open=f"<{tag}>", close=f"</{tag.split()[0]}>")
        assert main_text(page).split("\n") == ARTICLE


def test_text_around_the_densest_part_belongs_to_the_article():
    line = "This is a long entry, with commas, and with a stop at its end; it goes on for a while."
    parts = [
        "<ul>" + f"<li>{line}</li>" * 30 + "</ul>",
        "<table>" + f"<tr><td>{line}</td></tr>" * 30 + "</table>",
        "<blockquote>" + f"<p>{line}</p>" * 30 + "</blockquote>",
        '<div class="entry-content">' + f"<p>{line}</p>" * 30 + "</div>",
    ]
    menu = '<div class="top"><a href="/">Home</a> <a href="/news">All the news</a></div>'
    for part in parts:
        inner = f'<h1><a href="/this">Title</a></h1><p>Intro</p>{part}<p>End</p>'
        expected = ["Title", "Intro", *[line] * 30, "End"]
        for open_tag, close_tag in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post">', "</div>")):
            assert main_text(f"<body>{menu}{open_tag}{inner}{close_tag}</body>").split("\n") == expected
    page = f"<body>{menu}<main><h1>Title</h1><article>{parts[0]}</article></main></body>"
    assert main_text(page).split("\n") == ["Title", *[line] * 30]


def test_names_of_elements_are_only_a_hint():
    lines = [f"This is paragraph {n} of the article, with commas, and with a stop at its end." for n in range(6)]
    body = "<h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    rest = '<div class="sidebar"><p>Another story, which is not this one, and more.</p></div><footer>The site, 2020. All rights reserved.</footer>'
    for page in (
        f'<div class="elementor-widget text">{body}</div>{rest}',
        f'<div id="page" class="site no-sidebar"><div class="post">{body}</div>{rest}</div>',
        f'<div class="layout sidebar-right"><article>{body}</article></div>{rest}',
        f'<article><div class="search-result-body">{body}</div></article>{rest}',
        f'<div class="post">{body}</div><div class="legal"><p>The site, 2020. All rights reserved.</p></div>',
        f'<div class="top">Dear reader, we need your help, so please give.</div><div class="post">{body}</div>',
        f'<div class="top">Dear reader, we need your help, so please give.</div><article>{body}</article>{rest}',
        f'<div class="post comments-open">{body}</div><div class="comments">{"<p>I, a reader, think that this is wrong, all of it.</p>" * 40}</div>',
        f'<div class="head-line"><h1>Title</h1></div><div class="entry">{body[14:]}</div>{rest}',
    ):
        assert main_text(f"<html><body>{page}</body></html>").split("\n") == ["Title", *lines], page


def test_only_attributes_that_hide_an_element_hide_it():
    text, rest = "A shown text, with commas, and a stop.", "<p>Something else, which is shown, too.</p>"
    for attributes in ('class="page overflow-hidden"', 'id="hidden-gems"', 'title="hidden costs"', "aria-hidden=false", 'data-hidden="x"', 'title="display: none"'):
        assert text in main_text(f"<div {attributes}><p>{text}</p></div>{rest}")
    for attributes in ("hidden", 'class="x" hidden=""', 'aria-hidden="true"', "ARIA-HIDDEN=true", 'style="color:red; display : none"', "style=display:none"):
        assert text not in main_text(f"<div {attributes}><p>{text}</p></div>{rest}")


def test_odd_pages():
    assert main_text("just text &lt; here\n and there") == "just text < here and there"
    assert main_text("<p>1 < 2 and 3 > 2</p>") == "1 < 2 and 3 > 2"
    assert main_text("<nav>a</nav><script>x") == ""
    assert main_text('<div class="ad"><p>Only this.</p></div>') == "Only this."
    assert main_text("<article><p>cut off in a ta<b class='x") == "cut off in a ta<b class='x"


def test_malformed_markup_takes_linear_time():
    started = time.process_time()
    for odd in ("<a '", "<p>", "<!-", "</p>", "<script", '<b x="', "&amp", "<div>", "<b>", "<b></i>", "<div><p>"):
        main_text(odd * 20_000)
    assert time.process_time() - started < 60


def test_every_row_has_a_result(spark):
    rows = [(1, "u", "<p>One.</p>"), (1, "u", "<p>One.</p>"), (2, None, None), (3, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in extract_main_text(pages).collect())
    assert found == [(1, "One.", 4), (1, "One.", 4), (2, "", 0), (3, "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
