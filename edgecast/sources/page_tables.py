"""Tables of stored web pages as grids of cells, the way a browser lays them out.

Pages are read in one pass, tag by tag, in Arrow batches. Rows, cells and
sections end where HTML lets their end tags be left out, tables may stand in
cells of other tables, and a cell fills all slots that it spans.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a tag with its attributes, or other markup. What never ends takes the rest of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?>[^>=]+|=\s*(?>"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|=)*+)(?P<close>>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]*)\s*")
_UNREAD = ("script", "style", "xmp", "iframe", "noembed", "noframes", "textarea", "title")  # their content holds no tags
_SECTIONS = ("thead", "tbody", "tfoot")
_MOST_COLUMNS = 1000  # that one cell spans


class _Cell:
    __slots__ = ("header", "parts")

    def __init__(self, header: bool):
        self.header, self.parts = header, []


class _Table:
    """One table while its tags come in: rows of column number to cell."""

    def __init__(self, table_id: str | None):
        self.table_id, self.rows, self.sections = table_id, [], []
        self.cell = self.row = self.section = None
        self.caption, self.column = False, 0
        self.reaching: dict[int, list[tuple[int, _Cell]]] = {}  # per column, cells from above and the row where each ends

    def start_section(self, name: str | None) -> None:
        self.cell = self.row = None
        self.section, self.reaching, self.caption = name, {}, False

    def start_row(self) -> None:
        if self.section is None:
            self.start_section("tbody")
        number = len(self.rows)
        self.reaching = {c: left for c, cells in self.reaching.items() if (left := [x for x in cells if x[0] > number])}
        self.cell, self.row, self.column = None, {c: cells[0][1] for c, cells in self.reaching.items()}, 0
        self.rows.append(self.row)
        self.sections.append(self.section)

    def start_cell(self, header: bool, columns: int, rows: int) -> None:
        if self.row is None:
            self.start_row()
        while self.column in self.row:
            self.column += 1
        self.cell = _Cell(header)
        for column in range(self.column, self.column + min(columns, _MOST_COLUMNS)):
            self.row.setdefault(column, self.cell)
            if rows > 1:
                self.reaching.setdefault(column, []).append((len(self.rows) - 1 + rows, self.cell))
        self.column += min(columns, _MOST_COLUMNS)

    def tag(self, name: str, attributes: str) -> None:
        """A start tag of a part of this table."""
        if name in ("td", "th"):
            found = _attributes(attributes)
            self.start_cell(name == "th", *(_span(found.get(key)) for key in ("colspan", "rowspan")))
        elif name == "tr":
            self.start_row()
        else:
            self.start_section(name if name in _SECTIONS else None)
        self.caption = name == "caption"

    def end_tag(self, name: str) -> None:
        if name in ("td", "th"):
            self.cell = None
        elif name == "tr":
            self.cell = self.row = None
        elif name == "caption":
            self.caption = False
        elif name == self.section:
            self.start_section(None)


_PARTS = {"td", "th", "tr", "caption", "colgroup", "col", *_SECTIONS}


def _attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _span(text: str | None) -> int:
    number = _SPAN.fullmatch(text or "")
    return int(number[1]) if number else 1


def parse_tables(page: str) -> list[_Table]:
    """All tables of a page by start tag."""
    tables, open_tables, at = [], [], 0
    while found := _MARKUP.search(page, at):
        if found.start() > at and open_tables and open_tables[-1].cell:
            open_tables[-1].cell.parts.append(html.unescape(page[at : found.start()]))
        at = found.end()
        if not found["name"]:
            continue
        if not found["close"]:
            break
        name, top = found["name"].lower(), open_tables[-1] if open_tables else None
        if found["end"]:
            if name == "table" and top:
                open_tables.pop()
            elif top and name in _PARTS:
                top.end_tag(name)
        elif name == "table":
            if top and not top.cell and not top.caption:  # only cells and captions hold tables
                open_tables.pop()
            tables.append(_Table(_attributes(found["attributes"]).get("id")))
            open_tables.append(tables[-1])
        elif top and name in _PARTS:
            top.tag(name, found["attributes"])
        elif name in _UNREAD:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            if name == "textarea" and top and top.cell:
                top.cell.parts.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = end.start() if end else len(page)
    if open_tables and open_tables[-1].cell:
        open_tables[-1].cell.parts.append(html.unescape(page[at:]))
    return tables


_CELL_TYPE = pa.struct([("is_header", pa.bool_()), ("cell_text", pa.string())])


def table_rows(pages: DataFrame, table_id: str | None = None, html_col: str = "html") -> DataFrame:
    """One row per table row of each page, beside the page's own columns.

    Adds ``table_pos``, ``table_id``, ``row_pos`` (in the table), ``body_pos``
    (not counting head rows, null in a head) and ``cells``, one struct
    (``is_header``, ``cell_text``) per column, null where no cell reaches. With
    ``table_id`` only the first table of that id is read from each page. A page
    without tables, or a null page, gives no rows.
    """
    own = [name for name in pages.columns if name != html_col]
    layout = "table_pos int, table_id string, row_pos int, body_pos int, cells array<struct<is_header: boolean, cell_text: string>>"

    def parsed(batches):
        for batch in batches:
            places, rows = [], []
            for place, page in enumerate(batch["__html"].to_pylist()):
                for number, table in enumerate(parse_tables(page or "")):
                    if table_id is not None and table.table_id != table_id:
                        continue
                    body = 0
                    for row_pos, (row, section) in enumerate(zip(table.rows, table.sections)):
                        cells = [row.get(column) for column in range(max(row, default=-1) + 1)]
                        cells = [cell and {"is_header": cell.header, "cell_text": "".join(cell.parts)} for cell in cells]
                        places.append(place)
                        rows.append((number, table.table_id, row_pos, None if section == "thead" else body, cells))
                        body += section != "thead"
                    if table_id is not None:
                        break
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.list_(_CELL_TYPE)]
            found = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            kept = batch.drop_columns(["__html"]).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *found], names=[*kept.schema.names, "table_pos", "table_id", "row_pos", "body_pos", "cells"]
            )

    selected = pages.select(*own, F.col(html_col).alias("__html"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in selected.dtypes if name != "__html")
    return selected.mapInArrow(parsed, f"{schema}, {layout}")


def page_tables(pages: DataFrame) -> DataFrame:
    """Every filled slot of every table: one row per page, table, row and column."""
    rows = table_rows(pages.select("page_id", "html"))
    slots = rows.select("page_id", "table_pos", "table_id", "row_pos", F.posexplode("cells").alias("col_pos", "cell"))
    return slots.where("cell is not null").select("page_id", "table_pos", "table_id", "row_pos", "col_pos", "cell.*")
