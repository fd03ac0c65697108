"""Odd markup around and in articles; pages are made up for these tests."""

import time

import pytest

from edgecast.llm.main_text import extract_main_text, read_lines


@pytest.mark.parametrize(
    ("page", "lines", "marked"),
    [
        ("<article><p>One<button-group><p>Two<svg-icon></svg-icon><p>Three</article>", ["One", "Two", "Three"], True),
        ("<article><p>One <svg class='i'/> more<p>Two</article>", ["One more", "Two"], True),
        ("<article><p>One<select><p>Two</article>", ["One", "Two"], True),
        ("<article><p>One<select><option>No</select><p>Two<button>No</button></article>", ["One", "Two"], True),
        ("<body><form><p>A long text of the page<p>and its end</form><form>Find</form>", ["A long text of the page", "and its end"], False),
        ("<article><p>Text<section class='comment-thread'><p>Nice!</section></article>", ["Text"], True),
        ("<article><p>One<script>if (a < b) {}", ["One"], True),
    ],
)
def test_article_text_stays_whole(page, lines, marked):
    assert read_lines(page) == (lines, marked)


@pytest.mark.parametrize("part", ["<script", "<a '", "<select>", "<a b='", "<!", "<svg/>", "<button><p>", "<", "<!--", "</"])
def test_time_grows_with_the_length(part):
    started = time.monotonic()
    read_lines(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 20


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_template_lines_inside_marked_articles_go(spark):
    page = "<nav>Menu</nav><article><h2>Summary</h2><p>{}<p>Read it in our app<p>{}</article>"
    stories = {i: (f"Story {i}", f"End {i}") for i in range(10, 50)} | {30: ("Story 29", "End 29, corrected")}
    rows = [(i, f"http://a.org/{i}", page.format(*story)) for i, story in stories.items()]
    rows += [(60 + i, f"http://b.org/{i}", f"<article><p>One<p>Two<p>Three<p>Version {i}</article>") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    versions = {60 + i: f"One\n\nTwo\n\nThree\n\nVersion {i}" for i in range(12)}
    assert got == {i: "\n\n".join(("Summary", *story)) for i, story in stories.items()} | versions
