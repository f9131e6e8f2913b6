import re
from html import unescape

import pytest

from tests.llm.corpus import sorted_rows, pages, random_text, stored_rows
from thermotrail.llm import queries
from thermotrail.llm.markup import Page
from thermotrail.llm.slots import Template, get_main_text
from thermotrail.llm.templates import extract_main_text

LABELLED_PAGE = """<!doctype html><html><head><title>Site</title><style>p {}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookieNotice">We use cookies.</div><nav><a href=/>Home</a></nav>
<main><article><header><h1>The  headline</h1></header><p>First <b>bold</b>, <a href="x>y">linked</a>.
<div class="ad-slot">Buy now</div><p>Second<span class="ad">!!!</span> one<script>w("</p>")</script><!-- <p>no -->
<ul><li>one<li>two</ul><form><input name=q><p>Search</p></form><footer>Filed under</footer></article>
<section id="comments"><article><p>A reader writes at far greater length than the author of the piece ever did.
</article></section></main><aside><p>Elsewhere</p></aside><footer>&copy; Site</footer>"""


def alone(html):
    return get_main_text(Page(html), Template([]))


def unlabelled_page(page_number, paragraphs):
    """Build a synthetic page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><p>{random_text('fixed', 400)}</p></div><div><h2>Title {page_number}</h2>{body}<p>Please support us.</p></div>"
        f"<div><p>{random_text(f'teaser {page_number}', 15)}</p></div><div>Served in {page_number} ms</div>"
    )


def test_extracts_article_from_semantic_markup_without_template():
    assert (
        alone(LABELLED_PAGE)
        == "The headline\nFirst bold, linked.\nSecond one\none\ntwo"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("bare\n text", "bare text"),
        (
            "<p>a &amp;lt; &#233;&#x1F600; &nosuch; 1 < 2 &amp",
            "a &lt; é😀 &nosuch; 1 < 2 &",
        ),
        ("<P>one<BR/>two</p></div></p>three<p>&nbsp;</p>", "one\ntwo\nthree"),
        (
            "<p>seen<p hidden>unseen<p style='display: none'>unseen<p>cut off <a href='x",
            "seen\ncut off",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (
            "<form><div id=menu>Menu</div><div><h1>Title</h1><p>Text inside a page-wide form</div></form>",
            None,
        ),
        (
            "<div class=post><h1>Title</h1><p>Text inside a page-wide form</div><ul><li><a>a<li><a>b<li><a>c</ul>",
            None,
        ),
        (
            "<div><p>Intro.</p><div><p>A much longer part.</div></div>",
            "Intro.\nA much longer part.",
        ),
        pytest.param("<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep", id="deep"),
        pytest.param("ok" + "<a " * 100_000, "ok", id="unclosed"),
        pytest.param("&#" + "9" * 10_000 + ";", "�", id="long reference"),
    ],
)
def test_handles_malformed_html(html, text):
    assert alone(html) == (text or "Title\nText inside a page-wide form")


def test_template_classes_must_be_ordered_and_nested():
    def get_matched_tokens(tags, *classes):
        page = Page("")
        page.tags = tags
        class_records = [
            {
                "pages": 9 - i,
                "tags": [{"token": token, "chars": 0} for token in tokens],
                "texts": [],
            }
            for i, tokens in enumerate(classes)
        ]
        return set(Template(class_records).match(page)[0])

    assert get_matched_tokens([1, 4, 5, 4, 5, 2, 3], [1, 2, 3], [4, 5]) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert get_matched_tokens([1, 4, 2, 5, 3], [1, 2, 3], [4, 5]) == {1, 2, 3}
    assert get_matched_tokens([1, 4, 4, 5, 5, 2, 3], [1, 2, 3], [4, 5]) == {1, 2, 3}
    assert get_matched_tokens([1, 4, 5, 3, 2], [1, 2, 3], [4, 5]) == {4, 5}


def test_template_extracts_text_where_single_page_heuristics_fail(spark):
    articles = [[random_text(f"{n} {k}", 60) for k in range(n % 5)] for n in range(20)]
    rows = [
        (n, f"https://Plain.example.org:8080/{n}", unlabelled_page(n, articles[n]))
        for n in range(20)
    ]
    expected = [
        (n, rows[n][1], "\n".join([f"Title {n}", *article]))
        for n, article in enumerate(articles)
    ]
    assert all(
        alone(row[2]) != text for row, (_, _, text) in zip(rows, expected, strict=True)
    )

    long_text = random_text(1, 300_000)
    edge_cases = [
        (None, None, None, ""),
        (30, "", "", ""),
        *[(31, "not a url", "<p>twice", "twice")] * 2,
    ]
    edge_cases.append((32, None, long_text, long_text))
    for n in range(40, 50):
        mirror_html = f"<nav>Menu</nav><article><h1>Copied</h1><p>{random_text(2, 50)}<p>Edition {n}</article>"
        edge_cases.append(
            (
                n,
                f"http://mirror.example.org/{n}",
                mirror_html,
                f"Copied\n{random_text(2, 50)}\nEdition {n}",
            )
        )
    result_df = extract_main_text(pages(spark, rows + [row[:3] for row in edge_cases]))
    assert sorted_rows(result_df.collect()) == sorted_rows(
        expected + [(*row[:2], row[3]) for row in edge_cases]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(queries.page_texts(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
