"""Page text where names mislead and markup is broken. All pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from ticksmith.llm import html_text


def text_of(page: str) -> str:
    return html_text.main_text(html_text.page_lines(page), None)


def test_names_inside_an_article_lose_no_text():
    page = (
        '<div class="notices"><article><h2 id="related-work">Related work</h2><section id="social-impact"><p>Impact</p></section>'
        '<p class="share-price">Prices</p><div class="ad">Buy</div><aside>Side</aside><section class="comments"><p>Nice</p></section></article></div>'
    )
    assert text_of(page) == "Related work\nImpact\nPrices"


def test_names_outside_an_article_mark_frames():
    page = '<h1 id="social">Title</h1><div id="cookie-consent">Accept</div><div class="main-nav">Menu</div><p>Text</p><div class="comments"><article>Nice</article></div>'
    lines = html_text.page_lines(page)
    assert [x.text for x in lines if not x.frame] == ["Title", "Text"]


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!", "<a '", '<a "x', "<!--", "<b>", "<b></i>", "</b ", "<a \"'<b '\"", "<style>", "&amp", "<p"])
def test_a_long_page_of_broken_markup_takes_no_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.page_lines(page)
    assert time.process_time() - start < 5
