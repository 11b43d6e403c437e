"""Read and restore raw order extracts: CSV files with headers, or an archive table with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    count,
    expr,
    from_csv,
    inline,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftrightunsigned,
    size,
    spark_partition_id,
    substring,
    substring_index,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from starhaul.functions.fields import CSV_OPTIONS, field_at, is_blank
from starhaul.schema import EXTRACT_HEADERS
from starhaul.session import new_work_folder, on_all_cores
from starhaul.sources.files import WATCH_OPTIONS

MIN_LINES_PER_PART = 2_500
MAX_LINES_PER_PART = 250_000

# Line separator for files restored from the archive. Carriage returns in these files are field data.
RESTORED_LINE_END = "\n"

_HEX_PER_FOLDER = 200
_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_RAW_SCHEMA = ", ".join(f"`{header}` string" for header in EXTRACT_HEADERS)

# With enforceSchema disabled, mismatched headers fail the load instead of populating the wrong columns.
_FILE_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}


def read_extract(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the CSV files at ``path`` recursively, as string columns named after the 53 standard headers."""
    return (
        spark.read.schema(_RAW_SCHEMA)
        .options(**_FILE_OPTIONS, encoding=encoding)
        .csv(path)
    )


def read_any_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files like :func:`read_extract`, but take the column names from the files' headers."""
    return spark.read.options(**_FILE_OPTIONS, encoding=encoding).csv(path)


def watch_extracts(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    line_end: str | None = None,
) -> DataFrame:
    """Stream the files arriving in ``folder``, with the columns of :func:`read_extract` plus ``file_name``."""
    reader = spark.readStream.schema(_RAW_SCHEMA).options(
        **_FILE_OPTIONS | WATCH_OPTIONS, encoding=encoding
    )
    return reader.csv(folder, lineSep=line_end).withColumn(
        "file_name", _original_file_name()
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read small files at ``path`` recursively as rows of ``file_id``, ``file_name``, ``charset`` and ``content``.

    The id is a hash of the path. Files that are not valid UTF-8 are assumed to be ISO-8859-1.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    is_utf8 = is_valid_utf8(col("content").cast("string"))
    return files.select(
        shiftrightunsigned(xxhash64("path"), 1).alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        when(is_utf8, "UTF-8").otherwise("ISO-8859-1").alias("charset"),
        "content",
    )


def parse_archive(extract_lines: DataFrame) -> DataFrame:
    """Parse the archived records, adding a string column for each standard header.

    ``is_complete`` is true when a record has exactly as many fields as there are headers.
    """
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_ragged"}
    fields = from_csv("line_text", f"{_RAW_SCHEMA}, _ragged string", options)
    # The inline generator ensures each line is parsed once, however many downstream expressions use its fields.
    parsed = on_all_cores(_filter_data_lines(extract_lines)).select(
        "*", inline(array(fields))
    )
    return parsed.withColumn("is_complete", col("_ragged").isNull()).drop("_ragged")


def parse_archive_fields(extract_lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Extract the fields in ``headers`` from the archived records as strings, without parsing the others."""
    fields = (
        field_at("line_text", EXTRACT_HEADERS.index(header)).alias(header)
        for header in headers
    )
    return _filter_data_lines(extract_lines).select(*fields)


def read_archive_via_csv(extract_lines: DataFrame) -> DataFrame:
    """Write the archive to the shared folder as CSV files with headers, then read them back as a regular extract.

    Each task writes a header followed by its own lines, so there is no shuffle. File names are not preserved.
    """
    spark = extract_lines.sparkSession
    line = _quote_control_only_line(col("line_text"))
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    header = when(
        is_first_in_partition, ",".join(EXTRACT_HEADERS) + RESTORED_LINE_END
    ).otherwise("")
    folder = new_work_folder(spark, "extract")
    _filter_data_lines(extract_lines).select(concat(header, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    return (
        spark.read.schema(_RAW_SCHEMA)
        .options(**_FILE_OPTIONS, lineSep=RESTORED_LINE_END)
        .csv(folder)
    )


def restore_files(
    extract_lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines to ``folder`` as CSV with headers, in line order and partitioned by source file name.

    Large files are split into parts, each with a header, so that they can be written in parallel.
    ``partition_by`` lists additional top-level partition columns.
    """
    line_count, max_name_bytes = extract_lines.agg(
        count("*"), F.max(octet_length("file_name"))
    ).first()
    lines_per_core = (
        line_count // extract_lines.sparkSession.sparkContext.defaultParallelism
    )
    lines_per_part = min(max(lines_per_core, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
    partition_exprs = {
        **_file_name_partitions(max_name_bytes or 1),
        "part": expr(f"line_no div {lines_per_part}"),
    }
    lines = extract_lines.withColumns(partition_exprs)
    partition_columns = [*partition_by, *partition_exprs]
    headers = lines.select(*partition_columns).distinct()
    headers = headers.withColumns(
        {"line_no": lit(1), "line_text": lit(",".join(EXTRACT_HEADERS))}
    )
    records = _filter_data_lines(lines).withColumn(
        "line_text", _quote_control_only_line(col("line_text"))
    )
    (
        headers.unionByName(records.select(*headers.columns))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def _quote_control_only_line(line: Column) -> Column:
    """Quote a line containing only tabs or control characters, which the CSV reader would skip as blank."""
    return when(
        btrim(line, lit(_CONTROL_AND_SPACE_CHARS)) == "",
        concat(lit('"'), line, lit('"')),
    ).otherwise(line)


def _filter_data_lines(extract_lines: DataFrame) -> DataFrame:
    return extract_lines.filter((col("line_no") > 1) & ~is_blank("line_text"))


def _file_name_partitions(max_name_bytes: int) -> dict[str, Column]:
    """Build partition columns from the hex-encoded file name, in chunks short enough for any file system."""
    return {
        f"file{start}": concat(
            lit("x"), substring(F.hex("file_name"), start + 1, _HEX_PER_FOLDER)
        )
        for start in range(0, 2 * max_name_bytes, _HEX_PER_FOLDER)
    }


def _original_file_name() -> Column:
    """Return the source file name, decoding it from the partition path for restored parts."""
    hex_chunks = regexp_extract_all(
        "_metadata.file_path", lit(r"/file\d+=x([0-9A-F]*)(?=/)")
    )
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return when(
        size(hex_chunks) > 0, unhex(array_join(hex_chunks, "")).cast("string")
    ).otherwise(file_name)
