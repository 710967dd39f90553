from __future__ import annotations

from pomona.llm.html import extract_main_text, main_text

#: A made-up page with everything around the article that such pages have.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="no-sidebar"><header class="site"><h2>Site</h2></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><div>We use cookies</div> Accept</div><!-- <p>hidden</p> -->
<main><article><header><h1>Fish &amp; chips</h1></header><p>Short.</p><aside>Read also</aside>
<p>a &lt; b <i>it</i>alic<br>next   line</p><form><p>Your mail</p></form><div class="ad">Buy</div><p><b>Unclosed<p>end</article></main>
<section class="comments"><article class="comment"><p>Great post, thank you very much for writing it!</p></article></section>
<footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Fish & chips\n\nShort.\n\na < b italic next line\n\nUnclosed\n\nend"


def test_page_without_article_element():
    page = (
        "<div class=top><a href=/>Home</a> <a href=/b>Blog</a></div><div class=content><h1>Title</h1>"
        "<p>The first paragraph has some words.</p><p>Ok.</p><p>And a last one.</p></div>"
        "<div class=sidebar><p>Links</p></div><div id=footer>Imprint"
    )
    assert main_text(page) == "Title\n\nThe first paragraph has some words.\n\nOk.\n\nAnd a last one."


def test_removed_elements_do_not_part_the_article():
    long = "A sentence of the made-up article that goes on for a while. " * 20
    page = (
        f"<div class=wrap><h1>Title</h1><div class=share>Share</div><div class=text><p>{long}</p><div class=ad>Buy</div>"
        "<p>The end.</p></div></div><div class=sidebar><p>Links</p></div>"
    )
    assert main_text(page).split("\n\n") == ["Title", long.strip(), "The end."]


def test_short_text_beside_a_list_of_links():
    long = "A sentence of the made-up article that goes on for a while. " * 20
    links = "<ul>" + "<li><a href=/>A link</a></li>" * 5 + "</ul>"
    page = f"<div>Site</div>{links}<div><h1>Title</h1>{links}<p>{long}</p><p>{long}</p>{links}<p>The end.</p></div>{links}<div>Imprint</div>"
    assert main_text(page).split("\n\n") == ["Title", long.strip(), long.strip(), "The end."]


def test_long_and_unclosed_attribute_values():
    data = '{"html": "<p class=ad> Not text </p>"} ' * 1000
    assert main_text(f"<div data-page='{data}'><p>Text</p><img alt=\"a > b\" src='{data}'>more</div>") == "Text\n\nmore"
    assert main_text("<p title=\"a>It's <b class='x'>here</b>") == "It's here"
    assert main_text("<p it's>Don't go") == "Don't go"
    assert main_text("<b a=\">\" " * 100_000 + "c='").count(">") == 0  # no tag of it ends outside quotes


def test_labels_that_name_a_topic_keep_the_text():
    """Class names and ids as blogs write them."""
    for attributes in (
        "class='post-12 post type-post category-social tag-banner comments-open'", "class='has-sidebar no-comments'",
        "id='social-policy'", "class='tag-cookies category-ad-tech'",
    ):
        for name in ("article", "div"):
            page = f"<div class=site-nav>Menu</div><{name} {attributes}><h1 id=social class=banner>Title</h1><p>Text of it.</p></{name}><footer>Imprint</footer>"
            assert main_text(page) == "Title\n\nText of it.", page
    for label in ("share-buttons", "comment-list", "related posts", "cookie_notice", "site-footer", "widget", "ad-slot-top"):
        assert main_text(f"<article><p>Text.</p><div class='{label}'>Other</div><p>More.</p></article>") == "Text.\n\nMore."


def test_removed_elements_without_an_end_tag():
    cases = {
        "<p class=ad>Buy<p>One.</p><p>Two.": "One.\n\nTwo.",
        "<p class=ad>Buy <b>now</b><h2>One.</h2>Two.": "One.\n\nTwo.",
        "<div><p class=ad>Buy</div>One.": "One.",
        "<ul><li>One.<li class=share>Share<ul><li>this<li>that</ul><li>Two.</ul>Three.": "One.\n\nTwo.\n\nThree.",
        "<ul><li>One.<li class=share><div><p>Share</div></ul>Two.": "One.\n\nTwo.",
        "<dl><dt>One.<dd class=ad>Buy<dt>Two.</dl>": "One.\n\nTwo.",
        "<table><tr class=ad><td>Buy</td><td>now</td><tr><td>One.<td class=ad>Buy<td>Two.</table>Three.": "One. Two.\n\nThree.",
        "<ul><li class=comment><article class=post><p>Great!</article></ul><p>One.": "One.",
    }
    for page, text in cases.items():
        assert main_text(f"<article>{page}</article>") == text, page


def test_broken_and_empty_pages():
    assert [main_text(x) for x in ("", "<", "<p", "<script>x", "plain < text", "<!-- x", "<p>a</p")] == [
        "", "<", "", "", "plain < text", "", "a",
    ]
    assert main_text("<p>" + "word " * 200_000).count("word") == 200_000


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, n_chars string")
    rows = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    text = main_text(PAGE)
    assert rows == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert extract_main_text(pages.limit(0)).count() == 0
