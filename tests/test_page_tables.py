"""Table grids of small pages made up for these tests."""

import time

import pytest

from edgecast.sources.page_tables import page_tables, parse_tables
from edgecast.sources.schedule_pages import schedule_table_rows


def grid(page):
    """Per table: rows of cell texts, None where no cell reaches."""
    return [
        [["".join(row[c].parts) if c in row else None for c in range(max(row, default=-1) + 1)] for row in table.rows]
        for table in parse_tables(page)
    ]


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<TABLE><tr><td>a<td>b<tr><th>c</table>", [[["a", "b"], ["c"]]]),
        ("<table><td>a</td> x <td>b</td></table>", [[["a", "b"]]]),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>", [[["a", "b"], ["a", "c"], ["d"]]]),
        ("<table><tr><td colspan='2'>a<td>b<tr><td>c</table>", [[["a", "a", "b"], ["c"]]]),
        ("<table><thead><tr><th rowspan=9>h<tbody><tr><td>a</table>", [[["h"], ["a"]]]),
        ("<table><tr><td>a<table><tr><td>in</td></tr></table>z<td>b</table>", [[["az", "b"]], [["in"]]]),
        ("<table><caption><table><tr><td>in</table></caption><tr><td>a</table>", [[["a"]], [["in"]]]),
        ("<table><tr><table><tr><td>b</table>", [[[]], [["b"]]]),
        ("<!-- <table><tr><td>no</table> --><script>'<table>'</script><table><tr><td>a<!-- b -->c</table>", [[["ac"]]]),
        ("<table><tr><td>x < y &amp;lt; &eacute; &nbsp5 <b title='>'>z</b></table>", [[["x < y &lt; é \xa05 z"]]]),
        # The long cell keeps the middle slot; below it the wide one takes over.
        ("<table><tr><td>a<td rowspan=2>b<tr><td colspan=3 rowspan=2>c<tr><td>d</table>", [[["a", "b"], ["c", "b", "c"], ["c", "c", "c", "d"]]]),
        ("<table><tr><td colspan=0>a<td colspan=-1>b<td colspan=1.5>c<td colspan=x>d<td colspan=>e</table>", [[["a", "b", "c", "d", "e"]]]),
        ("<table><tr><td>a<td ", [[["a", None][:1]]]),
        ("<table></table><table><tr></table>no table", [[], [[]]]),
    ],
)
def test_grid(page, want):
    assert grid(page) == want


def test_columns_of_one_cell_are_bounded():
    assert len(grid("<table><tr><td colspan=99999>a</table>")[0][0]) == 1000


@pytest.mark.parametrize("part", ["<a ", "<a '", '<td x="', "<!--", "<", "<script", "&", "<table><tr><td>", "</", "<table x=' "])
def test_time_grows_with_the_length_of_odd_pages(part):
    started = time.monotonic()
    parse_tables(f"<table><tr><td>{part * (1_000_000 // len(part))}")
    assert time.monotonic() - started < 10


def test_rows_of_all_pages(spark):
    pages = [
        (1, "<table id=a><tr><th>h<td></table><p><table ID='b&amp;c'><tr><td rowspan=2>x<tr></table>"),
        (2, None),
        (3, "no table"),
    ]
    rows = page_tables(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 0, "a", 0, 0, True, "h"),
        (1, 0, "a", 0, 1, False, ""),
        (1, 1, "b&c", 0, 0, False, "x"),
        (1, 1, "b&c", 1, 0, False, "x"),
    ]


def test_schedule_with_left_out_tags_and_spans(spark):
    page = (
        "<table id=schedule><thead><tr><th>Date</thead><tbody><tr><th>d<td>7:00p<td><table><tr><td>logo</table>Visitor<td>1<td>Home<td>2"
        "<tr><th colspan=6>break<tr><td>Date<tfoot><tr><td>note</table><table id=schedule><tr><td>second</table>"
    )
    rows = schedule_table_rows(spark.createDataFrame([(1, "u", page)], "page_id long, source_url string, html string")).collect()
    assert [tuple(row)[2:] for row in rows] == [
        (0, "d", "7:00p", "Visitor", "1", "Home", "2"),
        (1, *["break"] * 6),
        (2, "Date", *[None] * 5),
        (3, "note", *[None] * 5),
    ]
