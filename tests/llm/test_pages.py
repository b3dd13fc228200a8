"""Which parts of a page are its article; the pages are made up here."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pytest

from starloom.llm import html_extraction as H

LONG = "The harbour was quiet that morning, and the boats came in one by one. Nobody spoke of the storm. "


def test_decoding_finds_the_best_consistent_choice():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randrange(1, 10)
        parents = [-1, *(rng.randrange(i) for i in range(1, n))]
        odds = np.array([rng.uniform(-1, 1) for _ in range(n)])

        def allowed(code: int) -> bool:
            on = lambda i: code >> i & 1
            for i in range(1, n):
                up = parents[i]
                if on(i) and not on(up):
                    while up >= 0:
                        if on(up):
                            return False
                        up = parents[up]
            return True

        best = max(sum(odds[i] for i in range(n) if code >> i & 1) for code in range(2**n) if allowed(code))
        chosen = H.main_elements(SimpleNamespace(tags=["div"] * n, parents=parents), odds)
        assert allowed(sum(c << i for i, c in enumerate(chosen))) and odds[np.array(chosen)].sum() == pytest.approx(best)


@pytest.fixture(scope="module")
def trees(spark, sf_medium):
    return H.train(spark.read.parquet(f"{sf_medium}/pages.parquet"))


PARTS = {
    '<p class="legal">{}</p>': True,
    '<div class="side-by-side"><p>{}</p></div>': True,
    '<section class="social-history"><p>{}</p></section>': True,
    '<p><a href="/more">{}</a></p>': True,
    '<ul class="menu"><li><a href="/a">{}</a></li></ul>': False,
    '<div class="cookie-notice">{}</div>': False,
    '<section id="comments"><div class="comment-list"><p>{}</p></div></section>': False,
}


def test_only_what_is_no_article_goes(spark, trees):
    text = "Read the second part of this long story by the same writer, too."
    pages = []
    for part in PARTS:
        body = f"<p>{LONG}</p><p>{LONG * 2}</p>{part.format(text)}<p>{LONG * 3}</p>"
        pages.append(f'<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Boats</h1>{body}</article><footer>2024 A site</footer></body></html>')
    rows = spark.createDataFrame([(i, "u", html, "x") for i, html in enumerate([*pages, None, ""])], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in H.extract_text(rows, trees).collect()}
    for i, kept in enumerate(PARTS.values()):
        blocks = ["Boats", LONG.strip(), (LONG * 2).strip(), *[text] * kept, (LONG * 3).strip()]
        assert found[i].split("\n\n") == blocks, list(PARTS)[i]
    assert found[7] == found[8] == ""
