"""Tests for per-host boilerplate line removal."""

import random
from collections import Counter

import pytest

from starhaul.llm import queries
from starhaul.llm.line_dedup import remove_boilerplate_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
)

PAGES_SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.usefixtures("as_if_large")
def test_detects_boilerplate_per_host(spark):
    long_text = "\n".join(map(str, range(50_000)))
    long_line = "x" * len(long_text)
    cases = [
        ((1, "a", "Menu\nfirst\n\n Menu \nhalf"), "first\n\nhalf"),
        (
            (2, "a", "Menu\r\n\nhalf\ntwice\ntwice\ntwice"),
            "\nhalf\ntwice\ntwice\ntwice",
        ),
        ((3, "a", "\nMenu"), ""),
        ((4, "a", None), None),
        ((5, "b", "Menu"), "Menu"),
        ((3, "b", "\nMenu"), "\nMenu"),
        ((6, "b", ""), ""),
        ((6, "b", "other"), "other"),
        ((7, "alone", "the only page"), "the only page"),
        ((None, None, f"{long_text}\nown {long_line}"), f"own {long_line}"),
        ((8, None, f"{long_text}\n{long_line}"), long_line),
        ((8, None, f"{long_text}\n{long_line}"), long_line),
        ((9, None, f"{long_text}\nown"), f"{long_text}\nown"),
        ((10, None, long_text), long_text),
    ]
    pages_df = make_documents_df(spark, [page for page, _ in cases], PAGES_SCHEMA)
    rows = check_passthrough_and_collect(
        remove_boilerplate_lines(pages_df, max_ratio=0.5, min_pages=2)
    )
    assert Counter((row[:3], row.clean_text) for row in rows) == Counter(cases)
    assert {
        (row.n_lines, row.n_removed_lines) for row in rows if row.doc_id in (1, 4)
    } == {(5, 2), (0, 0)}


@pytest.mark.usefixtures("as_if_large")
def test_exact_duplicates_count_once_in_line_counts_and_host_totals(spark):
    rows = [(doc_id, "a", f"Menu\npage {doc_id}") for doc_id in range(5)]
    rows += [(doc_id, "a", "Menu\nA short text.") for doc_id in range(5, 1000)]
    cleaned_rows = check_passthrough_and_collect(
        remove_boilerplate_lines(make_documents_df(spark, rows, PAGES_SCHEMA))
    )
    assert Counter(row.clean_text for row in cleaned_rows) == Counter(
        text.removeprefix("Menu\n") for *_, text in rows
    )


def test_near_duplicates_are_unchanged(spark):
    rng = random.Random(4)
    text = generate_text(rng, 100)
    unique_texts = [generate_text(rng, 100) for _ in range(20)]
    near_duplicates = [text, *(f"{text}\nCopy {i}." for i in range(9))]
    rows = [
        (doc_id, "a", page)
        for doc_id, page in enumerate(
            [*near_duplicates, *(f"Menu\n{body}" for body in unique_texts)]
        )
    ]
    cleaned_rows = sorted(
        check_passthrough_and_collect(
            remove_boilerplate_lines(make_documents_df(spark, rows, PAGES_SCHEMA))
        )
    )
    assert [row.clean_text for row in cleaned_rows] == near_duplicates + unique_texts
    assert [row.n_removed_lines for row in cleaned_rows] == [0] * 10 + [1] * 20


def test_removes_rare_boilerplate_from_large_host_and_leaves_small_host_unchanged(
    spark,
):
    shared_lines = (
        ["Advert"] * 60 + ["Licence"] * 14 + ["A quotation."] * 10 + [""] * 1916
    )
    rows = [
        (doc_id, "large", f"page {doc_id}\n{line}")
        for doc_id, line in enumerate(shared_lines)
    ]
    rows += [(doc_id, "small", f"page {doc_id}\nAdvert") for doc_id in range(4)]
    changed_df = remove_boilerplate_lines(
        make_documents_df(spark, rows, PAGES_SCHEMA)
    ).filter("clean_text != text")
    changed_rows = sorted(
        (row.doc_id, row.source, row.clean_text)
        for row in check_passthrough_and_collect(changed_df)
    )
    assert changed_rows == [(doc_id, "large", f"page {doc_id}") for doc_id in range(74)]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "documents").collect()
    distinct_pages = {(page.source, page.text) for page in pages}
    pages_per_host = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_pages
        for line in set(map(str.strip, text.split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if line and 4 < count > pages_per_host[host] / 200
    }
    expected = []
    for page in pages:
        lines = page.text.split("\n")
        retained_lines = [
            line for line in lines if (page.source, line.strip()) not in boilerplate
        ]
        total_chars, retained_chars = (
            sum(len(line.strip()) for line in line_group)
            for line_group in (lines, retained_lines)
        )
        retained_lines = (
            lines
            if total_chars >= 200 and retained_chars < total_chars / 2
            else retained_lines
        )
        expected.append(
            (
                page.doc_id,
                page.source,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert boilerplate
    assert_same_rows(queries.boilerplate_lines(spark, sample_dir).collect(), expected)
