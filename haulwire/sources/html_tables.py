"""Extract table cells from HTML documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Span limits defined by the HTML standard.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534

_CELL_SPAN_TYPE = pa.struct(
    [
        ("table_no", pa.int32()),
        ("row_no", pa.int32()),
        ("last_row", pa.int32()),
        ("column_no", pa.int32()),
        ("is_header", pa.bool_()),
        ("cell_text", pa.string()),
    ]
)


def extract_table_cells(
    df: DataFrame, id_cols: Sequence[str], html_col: str
) -> DataFrame:
    """Return one row per grid position covered by a cell. Nested tables are treated as separate tables."""

    @F.arrow_udf(from_arrow_type(pa.list_(_CELL_SPAN_TYPE)))
    def parse_cell_spans(documents: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_cell_spans(document)) for document in documents.to_pylist()],
            pa.list_(_CELL_SPAN_TYPE),
        )

    candidates_df = df.where(F.lower(html_col).contains("<table"))
    spans_df = candidates_df.select(*id_cols, F.inline(parse_cell_spans(html_col)))
    return spans_df.withColumn(
        "row_no", F.explode(F.sequence("row_no", "last_row"))
    ).drop("last_row")


@dataclass
class _Cell:
    is_header: bool
    columns: int
    rows: int
    text: list[str] = field(default_factory=list)


@dataclass
class _Table:
    rows: list[list[_Cell]] = field(default_factory=list)
    row_is_open: bool = False
    open_cell: _Cell | None = None


class _TableParser(HTMLParser):
    """Collects tables, rows and cells in document order, implicitly closing cells and rows with omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.tables: list[_Table] = []
        self.open_tables: list[_Table] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self.tables.append(_Table())
            self.open_tables.append(self.tables[-1])
        elif tag in ("thead", "tbody", "tfoot", "caption"):
            self.handle_endtag("tr")
        elif tag in ("tr", "td", "th") and self.open_tables:
            table = self.open_tables[-1]
            attr_map = dict(reversed(attrs))
            if tag == "tr" or not table.row_is_open:
                table.rows.append([])
            table.row_is_open, table.open_cell = True, None
            if tag != "tr":
                colspan = _parse_span(attr_map.get("colspan"), MAX_COLSPAN)
                rowspan = _parse_span(attr_map.get("rowspan"), MAX_ROWSPAN)
                table.open_cell = _Cell(tag == "th", colspan, rowspan)
                table.rows[-1].append(table.open_cell)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tables:
            return
        table = self.open_tables[-1]
        if tag == "table":
            self.open_tables.pop()
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            table.row_is_open, table.open_cell = False, None
        elif tag in ("td", "th"):
            table.open_cell = None

    def handle_data(self, data: str) -> None:
        if self.open_tables and self.open_tables[-1].open_cell:
            self.open_tables[-1].open_cell.text.append(data)


def _parse_span(attribute: str | None, limit: int) -> int:
    digits = re.match(r"\s*\+?0*([0-9]{1,9})", attribute or "")
    return min(max(int(digits[1]), 1), limit) if digits else 1


def _iter_cell_spans(document: str) -> Iterator[tuple[int, int, int, int, bool, str]]:
    """Yield the inclusive row range for each column of each cell, excluding rows covered by earlier cells."""
    parser = _TableParser()
    parser.feed(document)
    parser.close()
    for table_no, table in enumerate(parser.tables):
        next_free_row = defaultdict(int)
        for row_no, cells in enumerate(table.rows):
            column_no = 0
            for cell in cells:
                while next_free_row[column_no] > row_no:
                    column_no += 1
                text = " ".join("".join(cell.text).split())
                end_row = row_no + cell.rows
                for column in range(column_no, column_no + cell.columns):
                    if next_free_row[column] < end_row:
                        yield table_no, max(
                            row_no, next_free_row[column]
                        ), end_row - 1, column, cell.is_header, text
                        next_free_row[column] = end_row
