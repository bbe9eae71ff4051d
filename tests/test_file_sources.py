"""Tests for the Excel workbook and CSV sources. The malformed files are synthetic."""

import io
import re
from datetime import datetime, timedelta
from html import unescape
from zipfile import ZipFile

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from martloom.feeds import INVENTORY, SALES, FeedSpec, InputError
from martloom.functions.text import NULL_TOKENS
from martloom.session import temporary_settings
from martloom.sources import queries
from martloom.sources.csv_files import scan_csv_files, scan_csv_folder
from martloom.sources.files import list_files
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.tables import VersionedTable
from tests.support.compare import assert_rows_equal
from tests.support.deliveries import make_file_row, make_sheet_row, workbook
from tests.support.tables import frame, read_rows

FEED = FeedSpec("pairs", ("b", "a", "note"), "a", optional=("note",))
HEADER = make_sheet_row(1, ["a", "b"])


def scan(spark, scanner, contents):
    """Return each file's `(row_no, a, b, note)` rows, or its rejection reason."""
    files_df = frame(
        spark, "sales_workbooks", [make_file_row(*file) for file in enumerate(contents)]
    )
    result = scanner(files_df, FEED, keep=True)
    outcomes = [
        (
            []
            if row.status == "ok"
            else f"{row.status} {row.missing_columns or ''}".strip()
        )
        for row in sorted(result.verdicts.collect())
    ]
    for row in result.rows.orderBy("src_order").collect():
        outcomes[row.file_id].append((row.row_no, row.a, row.b, row.note))
    return outcomes


def test_workbook_cells_are_read_as_strings(spark):
    shared_strings = (
        '<si><t xml:space="preserve"> a &amp; b </t></si>'
        "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    cases = {
        't="s"><v>0</v>': " a & b ",
        't="s"><v>1</v>': "rich",
        't="inlineStr"><is><r><t>x_x000D_</t></r><r><t>y</t></r></is>': "x\ry",
        't="inlineStr"><is><t>N/A</t></is>': None,
        "><v>5.0</v>": "5",
        "><v>-0.10000000000000001</v>": "-0.1",
        "><v>1E-7</v>": "0.0000001",
        "><v>1.5E+20</v>": "150000000000000000000",
        's="1"><v>45413</v>': "2024-05-01 00:00:00",
        's="2"><v>45413.557060185</v>': "2024-05-01 13:22:10",
        's="1"><v>1</v>': "1900-01-01 00:00:00",
        's="1"><v>1E+12</v>': None,
        's="3"><v>45413</v>': "45413",
        't="d"><v>2024-05-01T10:00:00Z</v>': "2024-05-01 10:00:00",
        't="b"><v>0</v>': "False",
        "><f>1+1</f><v>2</v>": "2",
        't="str"><f>A1</f><v>007</v>': "007",
        't="e"><v>#DIV/0!</v>': None,
    }
    rows_xml = "".join(f"<row><c {cell}</c></row>" for cell in cases)
    (parsed_rows,) = scan(
        spark, scan_workbooks, [workbook(HEADER + rows_xml, shared=shared_strings)]
    )
    assert dict(zip(cases, (a for _, a, _, _ in parsed_rows), strict=True)) == cases


def test_workbook_scan_handles_layout_variants_and_malformed_files(spark):
    reordered = make_sheet_row(1, ["b", "extra", None, "a", "b"]) + make_sheet_row(
        2, "12345"
    )
    sparse_rows = (
        make_sheet_row(3, [None, "x"])
        + '<row r="4"><c r="A4" s="3"/></row>'
        + make_sheet_row(9, ["y"])
    )
    serial_date_row = '<row><c s="1"><v>1</v></c></row>'
    epoch_1904 = '<workbookPr date1904="1"/>'
    valid_workbook = workbook(HEADER + sparse_rows)
    cases = {
        workbook(reordered): [(2, "4", "1", None)],
        valid_workbook: [(3, None, "x", None), (9, "y", None, None)],
        workbook(HEADER + serial_date_row, settings=epoch_1904): [
            (2, "1904-01-02 00:00:00", None, None)
        ],
        workbook(HEADER): [],
        workbook(HEADER, sheet="Export"): "missing_sheet",
        workbook(make_sheet_row(1, ["A", "b"]) + sparse_rows): "missing_column a",
        workbook(make_sheet_row(2, ["a", "b"])): "missing_column a|b",
        workbook(""): "missing_column a|b",
        workbook(HEADER + sparse_rows + "<row>"): "unreadable",
        valid_workbook[:-30]: "unreadable",
        b"": "unreadable",
    }
    assert scan(spark, scan_workbooks, cases) == list(cases.values())


def test_csv_scan_handles_layout_variants_and_malformed_files(spark):
    long_note = "x" * 200_000
    all_nulls = (None, None, None)
    cases = {
        b'\xef\xbb\xbf"b",a\r\n\r\n 1 ,"x,""y""\r\nz"\r\n': [
            (2, 'x,"y"\r\nz', " 1 ", None)
        ],
        b'\na,b,a\n1\n\n"NULL",NA,3\n,': [
            (2, "1", None, None),
            (3, *all_nulls),
            (4, *all_nulls),
        ],
        f'a,b,note\n5" nail,\\,{long_note}'.encode(): [(2, '5" nail', "\\", long_note)],
        b"a,b": [],
        b"note, a\n1,2\n": "missing_column a|b",
        b"a\n1,2\n": "unreadable",
        b"a,b\n1,2\n1,2,\n": "unreadable",
        b'a,b\n1,2\n1,"open\n': "unreadable",
        b'a,b\n"': "unreadable",
        b'a,b,"open': "unreadable",
        b"a,b\n1,\xff\n": "unreadable",
        b"\r\n\n": "unreadable",
        b"": "unreadable",
    }
    assert dict(zip(cases, scan(spark, scan_csv_files, cases))) == cases


def test_stored_csv_files_match_pandas(spark, medium_dir, folder):
    scanned_df = queries.scan_inventory_files(spark, medium_dir, folder.path)
    rejected = VersionedTable(folder / "rejected_stock_files").read().collect()
    assert 0 < len(rejected) < 5 and all(row.reason for row in rejected)
    expected = []
    for file in read_rows(medium_dir, "inventory_files"):
        if file["file_id"] not in {row.input_id for row in rejected}:
            pandas_df = pd.read_csv(io.BytesIO(file["content"]), dtype=str)
            for row_no, cells in enumerate(
                pandas_df.reindex(columns=INVENTORY.columns).values, 2
            ):
                values = (None if pd.isna(cell) else cell for cell in cells)
                expected.append((file["file_id"], row_no, file["run_date"], *values))
    assert_rows_equal(scanned_df.collect(), expected)


def parse_last_sheet_with_regex(content):
    """Parse the last sheet with regexes as a cross-check. Assumes the stored workbooks' layout."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in sorted(archive.namelist())}
    sheet = [xml for name, xml in parts.items() if "worksheets/" in name][-1]

    def extract_text(xml):
        return unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = {}
    for column, row, attrs, xml in re.findall(
        r'<c r="(\D+)(\d+)"([^/>]*)>(.*?)</c>', sheet, re.S
    ):
        text = extract_text(xml)
        if 't="s"' in attrs:
            text = extract_text(shared_strings[int(text)])
        elif 't="b"' in attrs:
            text = str(text == "1")
        elif attrs in (' s="1"', ' s="2"'):
            text = str(datetime(1899, 12, 30) + timedelta(float(text), 0.5))[:19]
        elif "t=" not in attrs:
            text = f"{float(text):.9f}".rstrip("0").rstrip(".")
        is_missing = 't="e"' in attrs or text in NULL_TOKENS
        rows.setdefault(int(row), {})[column] = None if is_missing else text
    return rows


def test_stored_workbooks_match_reference_parser(spark, medium_dir):
    validation_results = (
        queries.validate_sources(spark, medium_dir).where("source = 'sales'").collect()
    )
    valid_file_ids = {row.input_id for row in validation_results if row.status == "ok"}
    assert 0 < len(validation_results) - len(valid_file_ids) < 5
    expected = []
    for file in read_rows(medium_dir, "sales_workbooks"):
        if file["file_id"] in valid_file_ids:
            rows = parse_last_sheet_with_regex(file["content"])
            columns = {name: column for column, name in rows.pop(1).items()}
            for row_no, cells in rows.items():
                values = (cells.get(columns.get(name)) for name in SALES.columns)
                expected.append((file["file_id"], row_no, file["run_date"], *values))
    assert_rows_equal(
        queries.scan_sales_workbooks(spark, medium_dir).collect(), expected
    )


def collect_results_by_file(scan_result):
    """Map each file name to its rows (`a`, `b` and extra columns), or to its status if rejected."""
    outcomes = {
        row.input_name: [] if row.status == "ok" else row.status
        for row in scan_result.verdicts.collect()
    }
    for row in scan_result.rows.orderBy("src_order").collect():
        outcomes[row.file_name].append(
            (row.a, row.b, *sorted((row.sender_extras or {}).items()))
        )
    return outcomes


def test_every_workbook_in_folder_is_parsed_or_rejected(spark, tmp_path):
    valid_workbook = workbook(HEADER + make_sheet_row(2, "12"))
    (tmp_path / "north 1").mkdir()
    contents = {
        "north 1/a.xlsx": valid_workbook,
        "B.XLSX": valid_workbook,
        "_c.xlsx": valid_workbook,
        "empty.xlsx": b"",
    }
    for name, content in (
        contents | {"d.xlsx": workbook("", sheet="X"), "e.txt": b"x"}
    ).items():
        (tmp_path / name).write_bytes(content)
    assert collect_results_by_file(
        scan_workbooks(list_files(spark, str(tmp_path), ".xlsx"), FEED)
    ) == {
        "a.xlsx": [("1", "2")],
        "B.XLSX": [("1", "2")],
        "_c.xlsx": "unreadable",
        "empty.xlsx": "unreadable",
        "d.xlsx": "missing_sheet",
    }
    with pytest.raises(InputError, match="does not exist"):
        list_files(spark, str(tmp_path / "south"), ".xlsx")


@pytest.mark.parametrize("splittable", [False, True])
def test_csv_folder_scan_applies_consistent_parsing_rules(spark, tmp_path, splittable):
    cases = {
        b'\xef\xbb\xbf"a",b\r\n"x,",\r\n\r\n1\r\na,b': [
            ("x,", None),
            ("1", None),
            ("a", "b"),
        ],
        b'a,b\n007,"x ""y"","\n\nN/A, 1 \n  \n': [
            ("007", 'x "y",'),
            (None, " 1 "),
            ("  ", None),
        ],
        b"\nb,lot.no,a,x\n2,7,1,NULL\n": [("1", "2", ("lot.no", "7"), ("x", None))],
        b'a,b\n"x\r\ny",2\n': "unreadable" if splittable else [("x\r\ny", "2")],
        b'a,b\n1,"open\n2,3\n4,5\n6,7': "unreadable",
        b"a,b\n1,2\n1,200,3\n": "unreadable",
        b"a,b\n1,2,,LOST\n": "unreadable",
        b"a,b\n1,\xff\n": "unreadable",
        b"a,note\n1,2\n": "missing_column",
        b"a,b": [],
        b"\n": "unreadable",
        b"": "unreadable",
    }
    expected = {}
    for number, (content, outcome) in enumerate(cases.items()):
        (tmp_path / f"{number} + 1%.CSV").write_bytes(content)
        expected[f"{number} + 1%.CSV"] = outcome
    scan_result = scan_csv_folder(spark, str(tmp_path), FEED, splittable=splittable)
    assert collect_results_by_file(scan_result) == expected


def test_csv_without_multiline_fields_is_split_and_preserves_row_order(spark, tmp_path):
    for name, numbers in (("1.csv", range(300)), ("2.csv", range(300, 2000))):
        lines = (f'{n},5" nail,"closed, ""twice""",' for n in numbers)
        (tmp_path / name).write_text("\n".join(["a,b,note,empty", *lines]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = scan_csv_folder(spark, str(tmp_path), FEED, splittable=True).rows
        assert df.select(spark_partition_id()).distinct().count() > 4
        assert [int(row.a) for row in df.orderBy("src_order").collect()] == list(
            range(2000)
        )
    assert df.select("b", "note").distinct().collect() == [
        ('5" nail', 'closed, "twice"')
    ]


def test_single_partition_of_large_table_is_parsed_by_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("martloom.operators.sizing.estimated_bytes", lambda _: 2**40)
    files = [make_file_row(n, b"a,b\n1,2") for n in range(40)]
    df = scan_csv_files(frame(spark, "inventory_files", files).coalesce(1), FEED).rows
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_rows_do_not_leak_between_large_small_and_corrupt_workbooks(spark):
    sizes = [*range(30), 12_000]
    expected = [
        [(n + 2, f"{size}.{n}", "x", None) for n in range(size)] for size in sizes
    ]
    sheets = [
        HEADER + "".join(make_sheet_row(n, [a, b]) for n, a, b, _ in rows)
        for rows in expected
    ]
    contents = map(workbook, [*sheets, sheets[-1] + "<row>"])
    assert scan(spark, scan_workbooks, contents) == [*expected, "unreadable"]
