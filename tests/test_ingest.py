"""Tests for loading, validating and profiling extracts. All records, including invalid ones, are synthetic."""

import csv
import io
import math
import random
import re

import pytest

from starhaul.ingest import queries
from starhaul.ingest.deliveries import audit_headers, parse_deliveries
from starhaul.ingest.profiles import profile_schema
from starhaul.ingest.staging import (
    QUARANTINE_TABLE,
    load_extract,
    load_with_quarantine,
    to_staging,
)
from starhaul.schema import (
    EXTRACT_HEADERS,
    EXTRACT_TYPES,
    STAGING_COLUMNS,
    STAGING_TYPES,
)
from starhaul.sources import extracts
from starhaul.sources.tables import DataFolder
from tests.builders import (
    HEADER,
    make_extract_rows,
    csv_line,
    make_extract_line,
    make_df,
    table,
)
from tests.compare import assert_same_rows

VALID_RECORD = {
    "order_id": 1,
    "order_item_id": 2,
    "customer_id": 3,
    "product_card_id": 4,
    "order_date": "1/2/2024 3:04",
}


def cast_value(text, data_type):
    if data_type == "string" or not text:
        return text or None
    if data_type == "double":
        is_valid = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
        ) and math.isfinite(float(text))
        return float(text) if is_valid else None
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text) and -limit <= int(text) < limit
        else None
    )


def parse_csv_in_python(file):
    text = file.content.decode(file.charset, "replace").removeprefix("\ufeff")
    header, *records = csv.reader(io.StringIO(text, newline=""))
    return header, [
        record for record in records if len(record) > 1 or "".join(record).strip(" ")
    ]


def make_edge_case_extract_files(spark):
    contents = [
        (
            "UTF-8",
            '\ufeffSales,Note,Market\r\n1.5,x,"two\r\nlines"\r\n\r\n  \r\n1e999,y\r\n2,z,m,surplus'.encode(),
        ),
        ("ISO-8859-1", "Market,sales,Order Id\nZoé,1,007\n".encode("latin-1")),
        ("ISO-8859-1", "Market,sales,Order Id\nZoé,1,007\n".encode("latin-1")),
        ("UTF-8", b'"Type","Odd, header",Market\nbroken \xff byte,,""\n'),
        ("UTF-8", HEADER.encode()),
        ("UTF-8", b'Product Name,Order Id\n27" Screen,1\nCable,2\n24" Screen,3\n'),
    ]
    rows = [
        {"file_id": 9 - index, "charset": charset, "content": content}
        for index, (charset, content) in enumerate(contents)
    ]
    return table(spark, "extract_files", rows)


@pytest.fixture(params=["sample", "odd"])
def deliveries(request, spark, sample_dir):
    return (
        DataFolder(spark, sample_dir).read("extract_files")
        if request.param == "sample"
        else make_edge_case_extract_files(spark)
    )


def test_parse_deliveries_matches_python_csv_reader(deliveries):
    expected = []
    for file in deliveries.collect():
        header, records = parse_csv_in_python(file)
        for record_no, record in enumerate(records, 1):
            fields = dict(zip(header, record))
            values = [
                cast_value(fields.get(name), data_type)
                for name, data_type in EXTRACT_TYPES.items()
            ]
            expected.append((file.file_id, record_no, *values))
    assert_same_rows(parse_deliveries(deliveries).collect(), expected)


def test_single_large_file_is_parsed_in_parallel(spark):
    content = "\n".join(["Order Id", *map(str, range(1, 2001))]).encode()
    df = parse_deliveries(
        table(
            spark,
            "extract_files",
            [{"file_id": 1, "charset": "UTF-8", "content": content}],
        )
    )
    assert sorted(df.select("record_no", "order_id").collect()) == [
        (number, number) for number in range(1, 2001)
    ]
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_header_audit_matches_brute_force(deliveries):
    files = deliveries.collect()
    expected = []
    for file in files:
        header, _ = parse_csv_in_python(file)
        positions = [
            EXTRACT_HEADERS.index(name) for name in header if name in EXTRACT_HEADERS
        ]
        missing = [name for name in EXTRACT_HEADERS if name not in header]
        unexpected = [name for name in header if name not in EXTRACT_HEADERS]
        canonical_file_id = min(
            other.file_id for other in files if other.content == file.content
        )
        expected.append(
            (
                file.file_id,
                missing,
                unexpected,
                positions != sorted(positions),
                canonical_file_id,
            )
        )
    assert_same_rows(audit_headers(deliveries).collect(), expected)


def test_read_deliveries_detects_file_encoding(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("Market\nZoé\n".encode("latin-1"))
    (tmp_path / "new.csv").write_bytes("Market\nZoé\n".encode())
    rows = parse_deliveries(extracts.read_deliveries(spark, str(tmp_path))).collect()
    assert [row.market for row in rows] == ["Zoé", "Zoé"]
    assert rows[0].file_id != rows[1].file_id


def test_arbitrary_strings_round_trip_through_files_and_archive(
    spark, tmp_path, warehouse, monkeypatch
):
    rng = random.Random(5)
    string_cols = [
        name for name, data_type in STAGING_TYPES.items() if data_type == "string"
    ]
    records = [
        {
            name: "".join(rng.choices(" a,\"\\#\té𝒳'", k=rng.randrange(5))) or None
            for name in string_cols
        }
        for _ in range(300)
    ]
    records.append({"product_description": 'long, "quoted" ' * 20_000})
    expected = [[record.get(name) for name in STAGING_COLUMNS] for record in records]
    lines_df = table(
        spark,
        "extract_lines",
        make_extract_rows(
            {"a.csv": [make_extract_line(**record) for record in records]}
        ),
    )

    monkeypatch.setattr(extracts, "MAX_LINES_PER_PART", 100)
    extracts.restore_files(lines_df, str(tmp_path / "files"))
    part_files = sorted((tmp_path / "files").rglob("part-*"))
    assert [
        path.read_text(encoding="utf-8").partition("\n")[0] for path in part_files
    ] == [HEADER] * 4

    assert_same_rows(
        load_extract(str(tmp_path / "files"), warehouse).collect(), expected
    )
    assert_same_rows(to_staging(extracts.parse_archive(lines_df)).collect(), expected)


def test_read_archive_via_csv_uses_multiple_files_and_preserves_carriage_returns(spark):
    records = [make_extract_line(order_id=order, market="a\rb") for order in range(9)]
    df = extracts.read_archive_via_csv(
        table(
            spark, "extract_lines", make_extract_rows({"a.csv": records})
        ).repartition(3)
    )
    assert len(df.inputFiles()) > 1
    assert sorted(to_staging(df).select("order_id", "market").collect()) == [
        (order, "a\rb") for order in range(9)
    ]


def test_load_extract_keeps_malformed_records_and_overwrites_table(tmp_path, warehouse):
    lines = [
        make_extract_line(market="Zoé", customer_zipcode="00725", sales="n/a"),
        "",
        "CARD,2",
        "CARD,2",
        HEADER,
    ]
    source = tmp_path / "orders.csv"
    source.write_bytes("\r\n".join([HEADER, *lines]).encode("latin-1"))
    for _ in range(2):
        staging_df = load_extract(str(source), warehouse, "ISO-8859-1")
    assert_same_rows(
        staging_df.select(
            "type", "days_for_shipping_real", "market", "customer_zipcode", "sales"
        ).collect(),
        [
            (None, None, "Zoé", 725, None),
            *[("CARD", 2, None, None, None)] * 2,
            ("Type", None, "Market", None, None),
        ],
    )


def test_as_text_preserves_leading_zeros_in_zip_codes(tmp_path, warehouse):
    source = tmp_path / "orders.csv"
    source.write_text(
        f"{HEADER}\n{make_extract_line(customer_zipcode='00725', order_zipcode='00725')}\n"
    )
    row = load_extract(str(source), warehouse, as_text=["customer_zipcode"]).first()
    assert (row.customer_zipcode, row.order_zipcode) == ("00725", 725)


def test_load_extract_fails_on_header_mismatch(tmp_path, warehouse):
    source = tmp_path / "orders.csv"
    source.write_text(
        f"{csv_line(EXTRACT_HEADERS[::-1])}\n{make_extract_line(**VALID_RECORD)}\n"
    )
    with pytest.raises(Exception, match="orders.csv"):
        load_extract(str(source), warehouse)
    assert not warehouse.current().has("staging")


def test_quarantine_reports_first_validation_error_without_data_loss(spark, warehouse):
    invalid_lines = {
        make_extract_line(**VALID_RECORD | {"sales": "x"}) + ",": "field_count",
        "CARD,1": "field_count",
        make_extract_line(
            **VALID_RECORD | {"sales": "$9.95", "order_id": ""}
        ): "bad_number",
        make_extract_line(**VALID_RECORD | {"latitude": "1e999"}): "bad_number",
        make_extract_line(
            **VALID_RECORD | {"customer_id": "", "order_date": ""}
        ): "missing_key",
        make_extract_line(
            **VALID_RECORD | {"order_date": "2/30/2024 3:04"}
        ): "bad_date",
    }
    valid_lines = [make_extract_line(**VALID_RECORD)] * 2 + [
        make_extract_line(**VALID_RECORD, market='a,"b"').replace(",,", ',"",', 1)
    ]
    load_with_quarantine(
        table(
            spark,
            "extract_lines",
            make_extract_rows({"a.csv": [*valid_lines, " ", *invalid_lines]}),
        ),
        warehouse,
    )
    assert {
        row.line_text: row.reason for row in warehouse.read(QUARANTINE_TABLE).collect()
    } == invalid_lines
    staging_df = warehouse.read("staging")
    assert staging_df.dtypes == list(STAGING_TYPES.items())
    assert [row.order_id for row in staging_df.collect()] == [1, 1, 1]


def test_single_nonconforming_value_widens_inferred_type(spark):
    raw_df = make_df(
        spark,
        "a string, b string, c string, d string, e string",
        [
            ("01", "1", "1", "1", None),
            ("-2", "3000000000", "1" * 20, "1 ", ""),
            (None, "2", "2", "2.5", None),
        ],
    )
    assert profile_schema(raw_df.toDF("a.b", "b", "c", "d", "e")).collect() == [
        (1, "a.b", "int", 3, 1),
        (2, "b", "bigint", 3, 0),
        (3, "c", "double", 3, 0),
        (4, "d", "string", 3, 0),
        (5, "e", "string", 3, 3),
    ]


def test_date_profile_logs_five_raw_date_pairs(spark, sample_dir, caplog):
    caplog.set_level("INFO", "starhaul")
    queries.date_profile(spark, sample_dir)
    assert caplog.text.count("shipped") == 5
