"""Parsing and auditing of small depot files, whose encodings and headers vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    col,
    decode,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    when,
)

from starhaul.functions.columns import evaluate_once
from starhaul.functions.fields import is_blank, split_fields, split_records
from starhaul.ingest.staging import to_staging
from starhaul.operators.joins import lookup
from starhaul.schema import EXTRACT_HEADERS
from starhaul.session import checkpoint, on_all_cores


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse all files into staging rows, with leading ``file_id`` and ``record_no`` columns.

    Fields are mapped to columns by exact header name, in any order. Unknown headers are ignored, and
    missing columns are filled with nulls.
    """
    file_records = files.select(
        "file_id", evaluate_once(_file_records()).alias("records")
    )
    positions = transform(
        _standard_headers(),
        lambda name: array_position("headers", name).cast("int") - 1,
    )
    with_positions = file_records.withColumn(
        "headers", evaluate_once(split_fields(get("records", 0)))
    ).select(
        "file_id",
        positions.alias("places"),
        F.slice("records", 2, size("records")).alias("records"),
    )
    records = with_positions.select(
        "file_id", "places", posexplode("records").alias("index", "record")
    )
    ordered_fields = transform(
        "places", lambda position: nullif(get("fields", position), lit(""))
    )
    # Only record splitting needs the whole file, so redistribute the records to avoid skew from one large file.
    raw_df = (
        on_all_cores(records)
        .withColumn("fields", evaluate_once(split_fields("record")))
        .select(
            "file_id",
            (col("index") + 1).alias("record_no"),
            ordered_fields.alias("fields"),
        )
        .selectExpr(
            "*",
            *(
                f"fields[{index}] AS `{header}`"
                for index, header in enumerate(EXTRACT_HEADERS)
            ),
        )
    )
    return to_staging(raw_df, keep=["file_id", "record_no"])


def audit_headers(files: DataFrame) -> DataFrame:
    """Report each file's missing, unexpected and reordered headers, and the first file with identical content.

    Duplicates are matched by SHA-256 digest to avoid shuffling file content.
    """
    expected = _standard_headers()
    first_line = regexp_replace(
        substring_index(_decode_content(), "\n", 1), r"\r\z", ""
    )
    header_lines = files.select(
        "file_id", sha2("content", 256).alias("digest"), first_line.alias("line")
    )
    audits = checkpoint(
        header_lines.withColumn("headers", split_fields("line")).select(
            "file_id",
            "digest",
            array_except(expected, "headers").alias("missing"),
            F.filter("headers", lambda name: ~array_contains(expected, name)).alias(
                "unexpected"
            ),
            (
                array_intersect("headers", expected)
                != array_intersect(expected, "headers")
            ).alias("reordered"),
        )
    )
    first_file_ids = audits.groupBy("digest").agg(
        F.min("file_id").alias("first_copy_id")
    )
    return lookup(audits, first_file_ids, "digest").drop("digest")


def _standard_headers() -> Column:
    return split(lit(",".join(EXTRACT_HEADERS)), ",")


def _decode_content() -> Column:
    """Decode a file's content and strip its byte order mark. Invalid UTF-8 bytes become U+FFFD."""
    utf8 = make_valid_utf8(col("content").cast("string"))
    text = when(
        col("charset") == "ISO-8859-1", decode("content", "ISO-8859-1")
    ).otherwise(utf8)
    return regexp_replace(text, r"\A\x{FEFF}", "")


def _file_records() -> Column:
    return F.filter(
        split_records(_decode_content()),
        lambda record, index: (index == 0) | ~is_blank(record),
    )
