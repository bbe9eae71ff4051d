"""Test writing WARC archives and reading them by byte range. The corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest

from martloom.llm import queries
from martloom.llm.__main__ import main
from martloom.llm.warc import read_warc, write_warc
from martloom.llm.warc_records import (
    CorruptArchiveError,
    build_gzip_member,
    read_records_in_range,
)
from martloom.operators.literals import literal_table
from tests.llm.corpora import PAGE_SCHEMA, TextGenerator, write_corpus
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows

NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)


def expected_page_metadata(page_id, html, *extra_fields):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        *extra_fields,
    )


def read_blocks_by_split(archive, split_bytes):
    file = io.BytesIO(archive)
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in read_records_in_range(
            file, len(archive), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_round_trip_preserves_pages(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        expected_page_metadata(row["page_id"], row["html"])
        for row in read_rows(data_dir, "pages")
    ]
    records = queries.warc_round_trip(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in records], expected)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_payloads_become_revisit_records_of_smallest_id(spark, tmp_path):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = "x" * 2**24
    cases = [
        (3, warc_like_html, "response", None),
        (3, warc_like_html, "response", None),
        *((n, warc_like_html, "revisit", 3) for n in (None, *range(10, 40))),
        (-1, None, "response", None),
        (2, "", "revisit", -1),
        (None, "alone", "response", None),
        (5, large_html, "response", None),
    ]
    urls = [None, "https://example.com/ü b\r\nWARC-Type: forged"]
    pages = [
        (page_id, urls[n % 2], html) for n, (page_id, html, *_) in enumerate(cases)
    ]
    result = queries.warc_round_trip(spark, write_corpus(spark, tmp_path, pages=pages))
    assert_rows_equal(
        result.collect(), [expected_page_metadata(*case) for case in cases]
    )


def test_archives_are_valid_gzip_and_readable_in_small_splits(spark, folder):
    generator = TextGenerator(12)
    texts = [*(generator.letters(400) for _ in range(600)), "tiny", "tiny"]
    rows = [(n, "https://example.com", text) for n, text in enumerate(texts)]
    pages_df = literal_table(spark, rows, PAGE_SCHEMA)
    path = (folder / "crawl 1").path
    write_warc(pages_df.coalesce(1), path, NOON, min_revisit_bytes=5)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, path, NOON)

    (file,) = Path(path).glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).count(
        b"WARC/1.1\r\nWARC-Type: response"
    ) == len(rows)
    records_df = read_warc(spark, path, split_bytes=10_000).select(
        "page_id", "payload", "captured_at"
    )
    expected = [
        (n, text.encode(), "2025-07-01T12:00:00Z") for n, text in enumerate(texts)
    ]
    assert sorted(records_df.collect()) == expected


@pytest.mark.parametrize("split_bytes", [1, 7, 100, 10_000])
def test_embedded_gzip_magic_and_nested_archives_are_not_parsed_as_records(split_bytes):
    nested = b"".join(build_gzip_member({}, b"inner", 6) for _ in range(3))
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 9,
        nested,
        gzip.compress(b"not a record"),
        b"",
        nested,
    ]
    archive = b"".join(build_gzip_member({}, block, level=0) for block in blocks)
    assert read_blocks_by_split(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [1, 60, 10_000])
def test_corrupt_archive_raises_instead_of_skipping_data(split_bytes):
    member = build_gzip_member({}, b"sound", 6)
    for archive in (member + member[1:] + member, member + member[:-1], b"?" + member):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(archive, split_bytes)


def test_cli_persists_archives(spark, small_dir, folder):
    report_path = (folder / "report").path
    main(
        [
            "warc_round_trip",
            "--input",
            small_dir,
            "--output",
            report_path,
            "--files",
            folder.path,
        ]
    )
    records_df = read_warc(spark, (folder / "warc").path)
    assert records_df.count() == spark.read.parquet(report_path).count() > 0
