"""XLSX sources. Workbooks are not splittable, so reads are parallelized across files."""

import io
import posixpath
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache, partial
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

from pyspark.sql import DataFrame

from martloom.feeds import SALES, FeedSpec
from martloom.functions.text import NULL_TOKENS
from martloom.sources.files import Record, RejectedFileError, scan_files
from martloom.sources.scans import MISSING_SHEET, ScanResult

SALES_SHEET = "Sales_Transactions"

_CHUNK_BYTES = 16 * 1024

# From ECMA-376: the built-in date and time format IDs, the literals and modifiers in a custom
# number format, and the escape sequence for characters that are invalid in XML.
_DATE_FORMAT_IDS = frozenset((*range(14, 23), *range(45, 48)))
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def scan_workbooks(
    files: DataFrame,
    feed: FeedSpec = SALES,
    sheet: str = SALES_SHEET,
    *,
    null_tokens: Collection[str] = NULL_TOKENS,
    keep: bool = False,
) -> ScanResult:
    """Read the named sheet of each workbook in `files` as strings. See `scan_files`.

    Row 1 is the header, and empty rows are skipped. Numbers are formatted as plain decimals and
    dates as `yyyy-MM-dd HH:mm:ss`. Formulas use their cached value, and error cells become null.
    """
    return scan_files(
        files, feed, partial(_read_sheet_records, sheet), null_tokens, keep
    )


@dataclass(frozen=True)
class _CellReader:
    """Converts cells to text using a workbook's shared strings, date styles and epoch."""

    shared_strings: list[str]
    date_styles: frozenset[str]
    epoch: datetime

    def text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            element = cell.find(f"{namespace}is")
            return "" if element is None else _parse_string(element, namespace)
        raw_value = cell.findtext(f"{namespace}v") or ""
        if cell_type == "e":
            return None
        if cell_type == "str" or not raw_value:
            return raw_value
        if cell_type == "s":
            return self.shared_strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell.get("s", "0") in self.date_styles:
            return self._date(float(raw_value))
        if raw_value.isdecimal():
            return str(int(raw_value))
        number = float(raw_value)
        if number.is_integer():
            return str(int(number))
        return (
            repr(number)
            if 1e-4 <= abs(number) < 1e16
            else format(Decimal(repr(number)), "f")
        )

    def _date(self, days: float) -> str | None:
        # Excel's 1900 date system includes a nonexistent 1900-02-29, so earlier dates are off by 1.
        if self.epoch.year == 1899 and 0 < days < 60:
            days += 1
        try:
            return (self.epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return None


def _read_sheet_records(sheet: str, content: bytes) -> Iterator[Record]:
    archive = ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    entry = next(
        (e for e in workbook.iterfind("{*}sheets/{*}sheet") if e.get("name") == sheet),
        None,
    )
    if entry is None:
        raise RejectedFileError(MISSING_SHEET, f"no sheet is named {sheet}")
    rel_id = next(value for key, value in entry.items() if key.endswith("}id"))

    rows = _iter_non_empty_rows(
        archive.open(rels[rel_id]), _build_cell_reader(archive, workbook, rels)
    )
    first_row = next(rows, (1, []))
    if first_row[0] != 1:
        yield 1, []
    yield first_row
    yield from rows


def _iter_non_empty_rows(sheet: io.IOBase, reader: _CellReader) -> Iterator[Record]:
    row_no = 0
    for row in _iter_row_elements(sheet):
        row_no, cells = int(row.get("r", row_no + 1)), []
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(f"{namespace}c"):
            num_skipped = (
                _column_number(cell.get("r", "").rstrip("0123456789")) - 1 - len(cells)
            )
            if num_skipped > 0:
                cells += [""] * num_skipped
            cells.append(reader.text(cell, namespace))
        if cells.count("") < len(cells):
            yield row_no, cells


def _iter_row_elements(sheet: io.IOBase) -> Iterator[Element]:
    """Yield and prune rows as the XML is parsed, avoiding a parser event per cell and value."""
    builder = TreeBuilder()
    root = builder.start("top", {})
    parser = XMLParser(target=builder)
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for sheet_data in root.iterfind("*/{*}sheetData"):
            yield from (row for row in sheet_data[:-1] if row.tag.endswith("}row"))
            del sheet_data[:-1]
    parser.close()
    yield from (row for row in root.iter() if row.tag.endswith("}row"))


@lru_cache(maxsize=2**14)
def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: 1 for `A`, 27 for `AA`, and 0 if empty."""
    number = 0
    for letter in letters[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    paths = {}
    for rel in (
        fromstring(archive.read(rels_path)) if rels_path in archive.namelist() else ()
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _build_cell_reader(
    archive: ZipFile, workbook: Element, rels: dict[str, str]
) -> _CellReader:
    strings, styles = (
        (
            fromstring(archive.read(rels[rel_type]))
            if rel_type in rels
            else Element(rel_type)
        )
        for rel_type in ("sharedStrings", "styles")
    )
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_DECORATION.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[int(custom_format.get("numFmtId"))] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    fmt_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    uses_1904 = any(
        e.get("date1904") in ("1", "true") for e in workbook.iterfind("{*}workbookPr")
    )
    return _CellReader(
        [
            _parse_string(item, item.tag.removesuffix("si"))
            for item in strings.iterfind("{*}si")
        ],
        frozenset(
            str(style_id)
            for style_id, fmt_id in enumerate(fmt_ids)
            if is_date.get(fmt_id)
        ),
        datetime(1904, 1, 1) if uses_1904 else datetime(1899, 12, 30),
    )


def _parse_string(element: Element, namespace: str) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    text = element.findtext(f"{namespace}t", "")
    for run in element.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
