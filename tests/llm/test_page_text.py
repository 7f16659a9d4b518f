"""Text within articles stays, and headers go, however many pages a host has. All pages are made up."""

from __future__ import annotations

import pytest

from reelstats.llm import page_text


def texts(spark, pages: list[str], host: str = "a.example") -> list[str]:
    rows = [(i, f"https://{host}/{i}", page) for i, page in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_article_is_whole_and_headers_go_on_every_host(spark, n):
    head = "<header>Weather today: {0} degrees</header><div class=bar>Free delivery</div>"
    page = head + "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Egg {0}</p><h2>Method</h2><p>Stir.</p></article><footer>Imprint</footer>"
    found = texts(spark, [page.format(i) for i in range(n)])
    article = [f"Dish {i}\n\nIngredients\n\nEgg {i}\n\nMethod\n\nStir." for i in range(n)]
    assert [t.removeprefix("Free delivery\n\n") for t in found] == article
    if n >= page_text.MIN_PAGES:
        assert found == article  # what all pages repeat outside of the article is their template


def test_near_copies_of_an_article_stay_whole(spark):
    page = "<article><p>The report begins.</p><p>Edition {}</p><p>The report ends.</p></article>"
    assert texts(spark, [page.format(i) for i in range(5)]) == [f"The report begins.\n\nEdition {i}\n\nThe report ends." for i in range(5)]


def test_template_of_some_pages_nests_in_that_of_all(spark):
    shop = "<section><p>Add to basket</p></section>"
    pages = [f"<div><p>Our house</p></div>{shop if i % 2 else ''}<main><p>Own text {i}</p></main>" for i in range(12)]
    assert texts(spark, pages) == [f"Own text {i}" for i in range(12)]
