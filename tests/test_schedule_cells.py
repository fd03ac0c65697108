"""Cells of schedule tables whose text holds odd markup, made up for these tests."""

from edgecast.sources.schedule_pages import schedule_table_rows


def test_cells_keep_their_places(spark):
    cells = ["x < y", "1", "<a\nhref='t'>Gar&ccedil;on</a>", "", "&amp;lt; &#233;", "3 > 2"]
    row = "".join(f"<td>{c}</td>" for c in cells)
    page = f"<table id='schedule'><tbody><tr>{row}</tr></tbody></table>"
    got = schedule_table_rows(spark.createDataFrame([(1, "u", page)], "page_id long, source_url string, html string")).first()
    assert list(got[3:9]) == ["x < y", "1", "Garçon", "", "&lt; é", "3 > 2"]
