"""Main text of pages whose class and id names mislead; the pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tidemark.llm.html import extract_pages, main_text

STORY = "<p>The court heard the case on Monday and will rule next week.</p>"
TEXT = "The court heard the case on Monday and will rule next week."


@pytest.mark.parametrize("page, text", [
    (f'<article>{STORY}<h2 id="related-work">Before</h2><p>a</p></article>', f"{TEXT}\n\nBefore\n\na"),
    (f'<article>{STORY}<h2 id="share-price">Shares</h2><p>a</p></article>', f"{TEXT}\n\nShares\n\na"),
    (f'<article>{STORY}<section id="notice-of-appeal"><p>b</p></section></article>', f"{TEXT}\n\nb"),
    (f'<div id="page" class="sidebar-left">{STORY}<p>a</p></div>', f"{TEXT}\n\na"),
    (f'<div class="sidebar-left"><div class="menu">x</div><h1>T</h1>{STORY}</div>', f"T\n\n{TEXT}"),
    (f'<main class="menu-open">{STORY}</main>', TEXT),
    (f'<article><p>Read this too</p></article><main>{STORY}</main>', TEXT),
    (f'<main><article>{STORY}</article><p>more</p></main>', TEXT),
    (f'<main>{STORY}{STORY}<article>teaser</article></main>', f"{TEXT}\n\n{TEXT}\n\nteaser"),
    # Parts that do have to go, also where they are longer than the article.
    (f'<div class="ad">{STORY}{STORY}</div><article>Short.</article>', "Short."),
    (f'{STORY}<div id="cookie-banner">We use cookies</div><div class="ad-slot-3">Buy</div>', TEXT),
    (f'{STORY}<div class="related-reading"><a href="/x">one</a> <a href="/y">two</a></div>', TEXT),
    (f'<article>{STORY}</article><div class="comments"><article class="comment">No!</article></div>', TEXT),
    (f'<article>{STORY}<p>one <span class="ad">buy <b>now</b></span>two</p></article>', f"{TEXT}\n\none two"),
])
def test_names_alone_do_not_decide(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("before, after", [
    ("", ""), ("<p><button>", ""), ("<li><b>", ""), ("", "</b></i></p>"), ("<div class='x-menu'>", "")])
def test_deep_nesting_takes_linear_time(before, after):
    start = time.process_time()
    assert main_text(before + f"<div><b>{after}" * 16_000 + "deep") == ("" if "button" in before else "deep")
    assert time.process_time() - start < 5


def test_extract_pages(spark):
    rows = [(1, "u", f"<main>{STORY}</main>", "x"), (1, "u", f"<main>{STORY}</main>", "x"), (2, None, None, "x"),
            (None, "v", "", "x"), (3, "w", "<nav>menu</nav>", "x"), (4, "z", "<p>\U0001d4b3 &amp; " + "y" * 300_000, "x")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [(1, "u", TEXT, len(TEXT)), (1, "u", TEXT, len(TEXT)), (2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0),
         (4, "z", "\U0001d4b3 & " + "y" * 300_000, 300_004)], key=str)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(none).count() == 0
