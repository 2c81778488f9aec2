"""Main text of pages that mark their boxes badly or not at all.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from weekpulse.llm.main_text import extract, extract_main_text

NOTHING: frozenset[int] = frozenset()


@pytest.mark.parametrize("name", ["single no-sidebar", "post comments-open", "has-banner-image", "menu", "sidebar"])
def test_names_of_the_whole_page_delete_nothing(name):
    assert extract(f'<body class="{name}"><p>All of it.</p></body>', NOTHING) == "All of it."


@pytest.mark.parametrize("name,gone", [("post comments-open", False), ("no-sidebar", False), ("comments", True), ("site-footer", True), ("big cookie-banner", True), ("sidebar_left", True)])
def test_names_of_boxes(name, gone):
    assert extract(f'<p>Before</p><div class="{name}"><p>box</p></div>', NOTHING) == ("Before" if gone else "Before box")


def test_repeated_parts_of_articles_stay(spark):
    """Recipes share headings and ingredients; the unmarked box around them repeats as well and goes."""
    box = "<div><p>Cook with us every day and tell your friends.</p></div>"
    dish = lambda n: f"Stir the {n} well, let it rest for {n} minutes, and serve it to {n} guests at the long table."
    page = lambda n: f"<body>{box}<div><h2>Ingredients</h2><ul><li>1 tsp salt</li><li>{n} eggs</li></ul><p>{dish(n)}</p></div></body>"
    pages = spark.createDataFrame([(n, f"http://cook.example/{n}", page(n)) for n in range(6)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {n: f"Ingredients 1 tsp salt {n} eggs {dish(n)}" for n in range(6)}


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
