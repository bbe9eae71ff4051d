"""Tests for stored and live catalog service responses. The malformed bodies are synthetic."""

import io
import json

import pyarrow as pa
import pytest

from martloom.feeds import CATALOG, InputError
from martloom.sources import queries, service
from martloom.sources.rpc import explode_records, scan_pages
from tests.support.compare import assert_rows_equal
from tests.support.deliveries import (
    catalog_service,
    make_rpc_error,
    make_rpc_page,
    make_response_row,
)
from tests.support.tables import frame, read_rows

BODIES_BY_OUTCOME = {
    "page": ['{"result": []}', ' {"error": null, "result": [{}]}\n'],
    "record": ['{"result": {"x": [1, {"y": -2e5}]}}', '{"\\u0072esult": {}}'],
    "not_found": ['{"result": null}', "{}", '{"Result": []}'],
    "error": ['{"error": {}, "result": []}', '{"error": "down"}', '{"error": false}'],
    "malformed": [
        None,
        "",
        "null",
        '"{}"',
        '[{"result": []}]',
        '{"result": [{"product_code": "A"}',
        '{"result": []} and more',
        '{"result": []}}',
        '{"result": []}, {"result": []}',
        "{'result': []}",
        '{"result": "[]"}',
        '{"result": 5}',
        '{"result": [{}, null]}',
        '{"result": [1]}',
        '{"result": [{"unit_cost": 01}]}',
        '{"result": [], 5: 6}',
    ],
}


def parse_response_bodies(spark, bodies):
    responses_df = frame(
        spark,
        "catalog_responses",
        [make_response_row(*args) for args in enumerate(bodies)],
    )
    return sorted(explode_records(responses_df).collect())


def products(count):
    return [{"product_code": f"P{n % 200}", "unit_cost": None} for n in range(count)]


def test_classifies_response_outcomes(spark):
    expected = {
        body: outcome
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    }
    outcomes = [row.outcome for row in parse_response_bodies(spark, expected)]
    assert dict(zip(expected, outcomes, strict=True)) == expected


def test_field_values_preserve_source_formatting(spark):
    record = (
        '{"is_active": true, "unit_cost": 12.50, "category": -1E+3, "subcategory": 12345678.9,'
        r' "product_name": " 5, \"6\": 7} \\", "supplier": "Brühl 😀", "launch_date": null}'
    )
    (row,) = parse_response_bodies(spark, [f'{{"result": {record}}}'])
    expected = (
        None,
        ' 5, "6": 7} \\',
        "-1E+3",
        "12345678.9",
        "12.50",
        "Brühl 😀",
        None,
        "true",
    )
    assert row == (0, 1, "record", None, None, *expected)


def test_long_string_is_not_truncated(spark):
    name = 'a"1,' * 100_000
    assert (
        parse_response_bodies(
            spark, [make_rpc_page([{"product_name": name, "unit_cost": 1}])]
        )[0].product_name
        == name
    )


def test_errors_preserve_integer_code_and_message(spark):
    rows = parse_response_bodies(
        spark, [make_rpc_error("busy"), '{"error": {"code": "7"}}']
    )
    assert [row[1:5] for row in rows] == [
        (0, "error", -32603, "busy"),
        (0, "error", None, None),
    ]


def test_stored_records_match_stdlib_json_parser(spark, medium_dir):
    expected = []
    for response in read_rows(medium_dir, "catalog_responses"):
        try:
            result = json.loads(
                response["body"] or "", parse_float=str, parse_int=str
            ).get("result")
        except json.JSONDecodeError:
            continue
        for record_no, record in enumerate(
            [result] if isinstance(result, dict) else result or [], 1
        ):
            values = map(record.get, CATALOG.columns)
            strings = (
                json.dumps(value) if isinstance(value, bool) else value
                for value in values
            )
            expected.append((response["request_id"], record_no, *strings))
    records_df = queries.parse_rpc_envelopes(spark, medium_dir).filter("record_no > 0")
    assert_rows_equal(
        records_df.drop("outcome", "error_code", "error_message").collect(), expected
    )


def test_scan_uses_latest_attempt_per_page(spark):
    responses = [
        make_response_row(1, make_rpc_error("busy")),
        make_response_row(2, make_rpc_page(products(2)), page_offset=0),
        make_response_row(3, make_rpc_page(products(1)), page_offset=100),
        make_response_row(4, make_rpc_error("shard down"), page_offset=100),
        make_response_row(5, None, page_offset=200),
        make_response_row(6, make_rpc_page(products(1)), page_offset=900),
        make_response_row(7, make_rpc_page(products(5)), method="catalog.getPrices"),
    ]
    scan = scan_pages(frame(spark, "catalog_responses", responses))
    records_df = scan.rows.orderBy("src_order").select(
        "page_offset", "record_no", "product_code"
    )
    assert records_df.collect() == [(0, 1, "P0"), (0, 2, "P1"), (900, 1, "P0")]
    assert sorted(scan.rejected.select("input_id", "status", "reason").collect()) == [
        (4, "api_error", "shard down"),
        (5, "unreadable", "the response is malformed"),
    ]


@pytest.mark.parametrize(
    ("count", "page_size"), [(0, 100), (80, 100), (200, 100), (250, 7)]
)
def test_fetch_catalog_returns_all_records(spark, count, page_size):
    catalog_df = service.fetch_catalog(
        spark, catalog_service(products(count)), page_size, readers=2
    )
    rows = sorted(catalog_df.select("record_offset", "product_code").collect())
    assert rows == [(n, f"P{n % 200}") for n in range(count)]


@pytest.mark.parametrize(
    ("offset", "body", "message"),
    [
        (0, make_rpc_error("store is busy"), "store is busy"),
        (20, make_rpc_error("store is busy"), "page at 20 failed: store is busy"),
        (20, make_rpc_page(products(3)), "does not hold 10 records"),
        (20, '{"result": [', "page at 20 failed: the response is malformed"),
        (30, '{"result": [', "page at 30 failed"),
    ],
    ids=[
        "first page",
        "later page",
        "short page",
        "cut off",
        "cut off during the search",
    ],
)
def test_fetch_catalog_raises_on_invalid_page(spark, offset, body, message):
    with pytest.raises(InputError, match=message):
        service.fetch_catalog(
            spark, catalog_service(products(95), {offset: body}), 10
        ).count()


def test_extra_fields_preserve_source_formatting(spark):
    body = '{"result": [{"unit_cost": 1, "size": 1.50, "tags": ["ü", {"n": 1E3}], "new": true}]}'
    (row,) = service.scan_service(spark, catalog_service([], {0: body})).rows.collect()
    assert row.sender_extras == {
        "size": "1.50",
        "tags": '["ü",{"n":1E3}]',
        "new": "true",
    }


def test_http_transport_sends_post_request(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, request.data, timeout)
        )
        return io.BytesIO("ü".encode())

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert service.HttpTransport("https://example.com/rpc", timeout_sec=5)("{}") == "ü"
    assert sent_requests == [("POST", "https://example.com/rpc", b"{}", 5)]


def test_pages_are_grouped_into_bounded_batches():
    records = [{"product_code": f"P{n}", "lot": n} for n in range(12_000)]
    offsets = [pa.record_batch({"id": list(range(0, 12_000, 100))})]
    batches = list(service._request_pages(catalog_service(records), 100, offsets))
    assert [len(batch) for batch in batches] == [50, 50, 20]
    extras = [
        entry for batch in batches for entry in batch.column(2).flatten().to_pylist()
    ]
    assert extras == [[("lot", str(n))] for n in range(12_000)]
