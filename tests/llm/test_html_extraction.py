"""Main texts of small made-up pages."""

from __future__ import annotations

import time

from rollstats.llm.html_extraction import extract_pages, main_text

AROUND = (
    '<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">'
    "<header>Site name</header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
    '<div class="cookie-notice">We use cookies on this page to make it work for you and for everybody else.</div>'
    '{}<div id="comments"><p>First! What a long and thoughtful reader comment this is, with many words in it.</p></div>'
    "<aside><p>Read more of our other stories</p></aside><form><label>Mail</label><button>Send</button></form>"
    "<footer>&copy; someone</footer>"
)
STORY = (
    "<h1>A &amp; B</h1><p><b>Bold</b>ly said:<br>the first\n paragraph &#233; has quite a few words, so it is clearly text.</p>"
    '<p>Short.<div class="ad">Buy</div><ul><li>one<li>two</ul><p>The last paragraph also has more than enough words to be found.'
)
TEXT = (
    "A & B Boldly said: the first paragraph é has quite a few words, so it is clearly text. Short. one two "
    "The last paragraph also has more than enough words to be found."
)


def test_articles_without_their_surroundings():
    for box in ("article", "main", "div"):
        assert main_text(AROUND.format(f"<{box}>{STORY}</{box}>")) == TEXT, box


def test_one_short_article():
    assert main_text(AROUND.format("<article><p>Is.</p></article>")) == "Is."


def test_sections_with_ids_made_from_headings():
    sections = (
        '<section id="related-work"><h2>Related work</h2><p>Others have looked at this before and found much the same.</p></section>'
        '<div id="social-history"><h2 id="search-methods">Search methods</h2><p>We read all that the library had on it.</p></div>'
        '<section id="copyright"><p>The law on copyright has changed a good deal since then.</p></section>'
    )
    text = (
        " Related work Others have looked at this before and found much the same. Search methods We read all that the library had on it. "
        "The law on copyright has changed a good deal since then."
    )
    extras = '<div id="sidebar">Links</div><section id="comments"><p>I liked it.</p></section><div id="ad_2">Buy</div>'
    for box in ("article", "main"):
        assert main_text(AROUND.format(f"<{box}>{STORY}</p>{sections}{extras}</{box}>")) == TEXT + text, box


def test_wrappers_with_names_of_surroundings():
    for name in ("sidebar-right", "header-fixed", "nav-open", "search-results"):
        for box in ("article", "main", "div"):
            page = AROUND.format(f'<{box}>{STORY}</{box}>').replace('<body class="has-sidebar">', f'<body><div class="{name}">')
            assert main_text(page) == TEXT, (name, box)


def test_sections_with_classes_like_surroundings():
    text = "Others have looked at this before and found much the same."
    for name in ("related-work", "social-history", "copyright-law", "share-price"):
        for box in ("article", "main"):
            page = AROUND.format(f'<{box}>{STORY}</p><section class="{name}">{text}</section><div class="{name}">{text}</div></{box}>')
            assert main_text(page) == f"{TEXT} {text} {text}", (name, box)


def test_comments_and_teasers_in_article_elements():
    comment = '<article class="comment-body"><p>' + "A very long and thoughtful comment. " * 90 + "</p></article>"
    teasers = "<aside><article><p>" + "Another story that you might like to read. " * 90 + "</p></article></aside>"
    for page in (f"<div>{STORY}</div>", f"<article>{STORY}</article>", f"<main>{STORY}{teasers}</main>"):
        assert main_text(AROUND.format(f'{page}<div id="comments">{comment}</div>{teasers}' if "main" in page or "article" in page else f'{page}<div id="comments">{comment}</div>')) == TEXT


def test_time_grows_with_the_page():
    for tag, end in (("<div>", ""), ("<b>", "</i>"), ("<article>", "</p>")):
        start = time.process_time()
        assert main_text("<p>text" + f"{tag}{end}" * 100_000) == "text" or tag == "<article>"
        assert time.process_time() - start < 5


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<nav>only menus</nav>", "x"), (3, "u", "plain  text", "x"),
            (4, "u", "<p>" + "<div>long " * 20_000, "x"), (None, "u", "<p>cut <b", "x")]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [r.text for r in got[:4]] == ["", "", "", "plain text"]
    assert got[4].text == " ".join(["long"] * 20_000) and got[5].text.startswith("cut")
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
