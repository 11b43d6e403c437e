"""Remove boilerplate lines that repeat across many pages of a site."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starhaul.functions.columns import make_struct
from starhaul.llm.frames import (
    Scratch,
    column,
    let,
    scratch_tables,
    materialize,
    text_or_empty,
    with_struct_fields,
)

_WHITE_SPACE = " \t\v\f\r"

# Pages shorter than this can be mostly header and footer without being duplicates.
_MIN_SUBSTANTIAL_CHARS = 200


def remove_boilerplate_lines(
    documents: DataFrame,
    max_ratio: float = 0.005,
    min_pages: int = 5,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    Adds ``clean_text``, ``n_lines`` and ``n_removed_lines``. Lines are split on ``\\n`` and compared by 64-bit hash,
    ignoring surrounding whitespace. A line is counted once per page, but all of its occurrences are removed.
    ``min_pages`` protects small hosts, where a single page already exceeds the ratio.

    Duplicate pages are left for document-level deduplication. Identical texts on a host count as one page, and a
    page of at least 200 characters is left unchanged if it would lose more than half of them, as a near duplicate
    would. This also preserves pages that are mostly template, since line counts cannot distinguish the two cases.

    Blank lines and lines exactly at the ratio are kept. A null text stays null, has no lines and counts as an
    empty page. Rows with a null host are grouped as a single host.
    """
    host = xxhash64(column(host_column))
    text = column(text_column).cast("string")
    pages = documents.select(
        host.alias("host"), text_or_empty(text_column).alias("text")
    )
    pages = pages.withColumn("lines", transform(split("text", "\n"), _line_key))
    with scratch_tables(documents.sparkSession) as scratch:
        boilerplate = materialize(
            _find_boilerplate_keys(pages, max_ratio, min_pages, scratch)
        )
    temp_name = f"boilerplate_{uuid.uuid4().hex}"
    boilerplate_col = col(temp_name)
    # Materializing lets Spark broadcast the table if it is small, or otherwise split a large host's skewed partition.
    joined = documents.join(
        boilerplate.select(struct("*").alias(temp_name)),
        host == boilerplate_col["host"],
        "left",
    )
    return with_struct_fields(
        joined, _remove_lines(text, boilerplate_col["lines"])
    ).drop(temp_name)


def _line_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int, scratch: Scratch
) -> DataFrame:
    """Return the sorted keys of each host's frequent lines as ``lines``.

    The number of keys per host is bounded by its mean lines per page divided by ``max_ratio``. Counts are keyed
    by host and line and partially aggregated in each task, so large hosts do not cause skew.
    """
    hashed = pages.select(
        "host", xxhash64("text").alias("page"), array_distinct("lines").alias("lines")
    )
    deduped = scratch(hashed.distinct().drop("page"))
    lines = deduped.select("host", explode("lines").alias("line")).filter(
        "line IS NOT NULL"
    )
    line_counts = scratch(
        lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    page_counts = scratch(
        deduped.groupBy("host")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    frequent = line_counts.join(page_counts, "host").filter(
        col("count") / col("total") > max_ratio
    )
    return frequent.groupBy("host").agg(sort_array(collect_list("line")).alias("lines"))


def _matching_line_numbers(lines: Column, keys: Column) -> Column:
    """Return the indices of lines whose key is in the sorted ``keys``. Binary search avoids O(n^2) on long pages."""
    step_sizes = transform(
        sequence(floor(log2(size(keys))), lit(0)), lambda bit: F.pow(2, bit).cast("int")
    )

    def find_indices(steps: Column) -> Column:
        def contains_key(key: Column) -> Column:
            def advance(position: Column, step: Column) -> Column:
                return when(
                    get(keys, position + step) <= key, position + step
                ).otherwise(position)

            return keys[aggregate(steps, lit(0), advance)] == key

        return F.filter(
            sequence(lit(0), size(lines) - 1),
            lambda i: let(_line_key(lines[i]), contains_key),
        )

    return when(keys.isNotNull(), let(step_sizes, find_indices))


def _is_mostly_repeated(lines: Column, frequent: Column) -> Column:
    """Return whether the text meets the minimum length and the lines at the ``frequent`` indices are most of it."""

    def count_chars(values: Column) -> Column:
        return aggregate(
            values,
            lit(0),
            lambda acc, line: acc + length(btrim(line, lit(_WHITE_SPACE))),
        )

    repeated_chars = count_chars(transform(frequent, lambda i: lines[i]))
    return let(
        count_chars(lines),
        lambda total: (total >= _MIN_SUBSTANTIAL_CHARS) & (repeated_chars > total / 2),
    )


def _remove_lines(text: Column, keys: Column) -> Column:
    def find_removable(lines: Column) -> Column:
        def skip_near_duplicate(frequent: Column) -> Column:
            return when(
                (array_size(frequent) > 0) & ~_is_mostly_repeated(lines, frequent),
                frequent,
            )

        return when(
            lines.isNotNull(),
            let(_matching_line_numbers(lines, keys), skip_near_duplicate),
        )

    def build_result(lines: Column, indices: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), indices)
        clean_text = array_join(transform(remaining, lambda i: lines[i]), "\n")
        return make_struct(
            clean_text=when(indices.isNull(), text).otherwise(clean_text),
            n_lines=zeroifnull(array_size(lines)).cast("long"),
            n_removed_lines=zeroifnull(array_size(indices)).cast("long"),
        )

    return let(
        split(text, "\n"),
        lambda lines: let(
            find_removable(lines), lambda indices: build_result(lines, indices)
        ),
    )
