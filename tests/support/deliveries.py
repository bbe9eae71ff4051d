"""Builders for synthetic workbooks, CSV files and service responses used in tests."""

import csv
import io
import json
from collections.abc import Mapping, Sequence
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from martloom.feeds import INVENTORY, SALES
from martloom.sources.rpc import PAGE_METHOD
from martloom.sources.workbooks import SALES_SHEET

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, style 2 a custom date, and style 3 a number with a quoted unit.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)


def make_sheet_row(row_no: int, cells: Sequence[str | None]) -> str:
    """Build the XML for a worksheet row of inline strings, omitting null cells."""
    cell_elements = (
        f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        for letter, text in zip(ascii_uppercase, cells)
        if text is not None
    )
    return f'<row r="{row_no}">{"".join(cell_elements)}</row>'


def workbook(
    rows: str, *, sheet: str = SALES_SHEET, shared: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose second sheet contains the given XML rows."""
    relationships = {
        "cover": ("worksheet", "worksheets/sheet9.xml"),
        "data": ("worksheet", "/xl/worksheets/sheet1.xml"),
        "strings": ("sharedStrings", "sharedStrings.xml"),
        "formats": ("styles", "styles.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>'
            f'<sheet name="Read me" r:id="cover"/><sheet name="{sheet}" r:id="data"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet9.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{_STYLES_XML}</styleSheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def make_sales_workbook(records: Sequence[Mapping]) -> bytes:
    rows = [
        SALES.columns,
        *([record.get(name) for name in SALES.columns] for record in records),
    ]
    return workbook(
        "".join(make_sheet_row(n, cells) for n, cells in enumerate(rows, start=1))
    )


def make_inventory_file(records: Sequence[Mapping]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, INVENTORY.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def make_file_row(
    file_id: int, content: bytes, day: date = date(2025, 7, 1), name: str = "a"
) -> dict:
    return {"file_id": file_id, "run_date": day, "file_name": name, "content": content}


def make_response_row(
    request_id: int, body: str | None, day: date = date(2025, 7, 1), **overrides
) -> dict:
    return {
        "request_id": request_id,
        "run_date": day,
        "method": PAGE_METHOD,
        "body": body,
    } | overrides


def make_rpc_page(records: Sequence[Mapping]) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": list(records)})


def make_rpc_error(message: str) -> str:
    return json.dumps(
        {"jsonrpc": "2.0", "id": 1, "error": {"code": -32603, "message": message}}
    )


def catalog_service(
    records: Sequence[Mapping], overrides: Mapping[int, str] | None = None
):
    """Return a fake transport that paginates `records`. `overrides` maps offsets to fixed bodies."""

    def handle_request(request: str) -> str:
        params = json.loads(request)["params"]
        page = records[params["offset"] : params["offset"] + params["limit"]]
        return (overrides or {}).get(params["offset"]) or json.dumps({"result": page})

    return handle_request
