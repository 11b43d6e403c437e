"""Tests for exact substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pytest

from starhaul.llm import queries
from starhaul.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
)


def compute_expected_dedup_results(texts, window):
    seen_windows = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen_windows:
                removal_mask[start : start + window] = b"\1" * window
            seen_windows.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes


def extract_dedup_results(rows):
    return [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes) for row in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_duplicates_overlaps_and_frequent_lines_with_small_shards(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    frequent_line = "This line of about sixty bytes is in a third of all texts."
    window_text = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        window_text[:99] + "!",
        window_text,
        f"<{window_text}>",
        window_text[:50],
        window_text[50:],
        "a" * 20_000,
        "é" * 150,
        "ab " * 99,
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(80) :]} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 12)}\n{frequent_line}\n{rng.choice([passage, generate_text(rng, 12)])}"
        for _ in range(40)
    ]
    texts += [passage] * 40 + [generate_text(rng, 30_000) + passage, None, ""]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts, -5)), shard_bytes=2_000
    )
    assert extract_dedup_results(
        sorted(check_passthrough_and_collect(result_df), key=lambda row: row.doc_id)
    ) == list(compute_expected_dedup_results(texts, 100))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = check_passthrough_and_collect(
        remove_repeated_passages(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (None, EDGE_CASE_ROWS[5][1])])
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    expected_first, expected_repeat = compute_expected_dedup_results(
        [EDGE_CASE_ROWS[5][1]] * 2, 100
    )
    duplicate_rows = sorted(
        (row for row in rows if row.text == EDGE_CASE_ROWS[5][1]),
        key=lambda row: row.doc_id is None,
    )
    assert extract_dedup_results(duplicate_rows) == [
        expected_first,
        expected_first,
        expected_repeat,
    ]
    assert all(
        row.kept_bytes == (row.text or "").encode()
        for row in rows
        if row not in duplicate_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            queries.read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, compute_expected_dedup_results(texts, 100), strict=True
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected
