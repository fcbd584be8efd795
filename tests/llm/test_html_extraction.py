"""Tests for HTML main-text extraction. All pages are synthetic."""

import random

import pytest

from takerate.llm.html_extraction import Page, extract_main_text
from tests.llm.corpora import random_text

PAGES_SCHEMA = "page_id long, url string, html string"
MAIN_TEXT = "A story that is long enough to be the main text of its page."
MENU_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">About</a></ul>'


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "plain &amp; simple &#x263A; 1 < 2",
            "plain & simple \N{WHITE SMILING FACE} 1 < 2",
        ),
        (
            "<p>one\n  <b>tw</b>o<p>three<br>four</P><!-- <p>no -->",
            "one two\nthree\nfour",
        ),
        (
            '<title>T</title><script>a="</p>"</script><style>p{}</style><p title="a>b">x',
            "x",
        ),
        (
            f"<nav>N</nav><div class='top-ad'>Buy</div><p>{MAIN_TEXT}</p><footer>F",
            MAIN_TEXT,
        ),
        (
            f"<div>{MENU_HTML}</div><div><p>{MAIN_TEXT}</p>{MENU_HTML}<p><a href=x>Src</a></div>",
            f"{MAIN_TEXT}\nSrc",
        ),
        (
            f"<article><header><h1>T</h1><p>By A</header><p>{MAIN_TEXT}<aside>S</aside>",
            f"T\n{MAIN_TEXT}",
        ),
        (
            f"<div><h1>T</h1><div class=body><p>{MAIN_TEXT}</div></div><div>Other</div>",
            f"T\n{MAIN_TEXT}",
        ),
        (
            f"<form><div class=has-sidebar><h1>T</h1><p>{MAIN_TEXT}</div></form>",
            f"T\n{MAIN_TEXT}",
        ),
        (
            f"<main><p>Short</p><div id=comments><article>{MAIN_TEXT}</article></div></main>",
            "Short",
        ),
        ("<p>a <span hidden>b <span>c</span></span>d <button>Go</button>e", "a d e"),
        ("<p>a<svg/><span class=ad>b<p>c<div style='display: none'>d</div>", "a\nc"),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ol><li>d<li>e",
            "a\nb\nc\nd\ne",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<nav>only a menu</nav>", ""),
        (
            f"<form><nav>N</nav><div><h2>T</h2><p>{MAIN_TEXT}</div></form>",
            f"T\n{MAIN_TEXT}",
        ),
        (
            f"<div class=sidebar-right><div><p>{MAIN_TEXT}</div><aside>S</aside></div><footer>F",
            MAIN_TEXT,
        ),
        (f"<nav>N</nav><form><p>{MAIN_TEXT}</form>", ""),
        (f"<nav>N</nav><div class=sidebar-right><p>{MAIN_TEXT}</div>", ""),
        (f"<div id=comments><p>{MAIN_TEXT}</p><form>Reply</form></div>", ""),
        (
            f"<article><p>{MAIN_TEXT}<h2 class=section-header>Next</h2>",
            f"{MAIN_TEXT}\nNext",
        ),
        ("<pre>x = 1 <span class=code-comment># why</span></pre>", "x = 1 # why"),
        (
            f"<article><p>{MAIN_TEXT}<ol class=commentlist><li>C</ol><div class=cookiebar>K",
            MAIN_TEXT,
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).article(())["text"] == text


@pytest.mark.parametrize("opening", ["<div>", "<a b='", "<script "])
def test_pathological_markup_parses_in_linear_time(opening):
    assert Page("<p>text</p>" + opening * 50_000).article(())["text"] == "text"


def test_host_consensus_overrides_wrong_container_choice(make_docs):
    rng = random.Random(13)

    def make_page(page_id, n_article_words, n_comment_words):
        paragraphs = [random_text(rng, n_article_words) for _ in range(2)]
        html = (
            f'<div class="c1"><div class="item-{page_id} t{page_id}"><p>{paragraphs[0]}</p>'
            f'<div class="x">Join our club</div><p>{paragraphs[1]}</p></div></div>'
            f'<div class="c2"><p>{random_text(rng, n_comment_words)}</p></div>'
        )
        return html, "\n".join(paragraphs)

    typical_pages = [make_page(n, 80, 10) for n in range(6)]
    outlier_page = make_page(6, 5, 300)
    # Duplicates of the outlier page outnumber the other pages but count as a single vote.
    pages = [*typical_pages, *[outlier_page] * 9]
    rows = [
        (n, f"https://News.example:8/{n}", html) for n, (html, _) in enumerate(pages)
    ]
    rows += [
        (20, None, outlier_page[0]),
        (21, "http://news.example", None),
        (22, "junk", ""),
    ]

    results = {
        row.page_id: row
        for row in extract_main_text(make_docs(rows, PAGES_SCHEMA)).collect()
    }

    assert [results[n].text for n in range(len(pages))] == [text for _, text in pages]
    assert results[6].by_consensus and results[6].path == "body>div.c1>div.item-*"
    assert not results[20].by_consensus and results[20].path == "body>div.c2"
    assert [results[n][2:4] for n in (21, 22)] == [("", 0), ("", 0)]


def test_long_and_duplicate_pages_are_extracted_in_full(make_docs):
    text = "\n".join(f"line {n} \N{GRINNING FACE}" for n in range(100_000))
    row = (None, "http://a.example/", "<p>" + text.replace("\n", "<p>"))
    results = extract_main_text(make_docs([row, row], PAGES_SCHEMA)).collect()
    assert [(row.text, row.n_chars) for row in results] == [(text, len(text))] * 2
