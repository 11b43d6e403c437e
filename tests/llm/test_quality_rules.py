"""Tests for rule-based, line-level document cleaning."""

import random
import re
from collections import Counter

import pytest

from starhaul.llm import queries
from starhaul.llm.quality_rules import clean_lines
from tests.builders import make_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab🙂# \n\v ", k=rng.randrange(200))) for _ in range(200)
    ]
    texts += [
        "a a a",
        "a a a a",
        "x " * 50_000,
        generate_text(rng, 100_000),
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    rows = check_passthrough_and_collect(
        clean_lines(make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    )
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        compute_expected_metrics(row.text or "") for row in rows
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_removes_matching_lines(spark):
    cases = [
        ("Home | World news | About us | Contact", "navigation"),
        ("She said that x > y, and “so it was.” ", None),
        ("", None),
        ("© Example Ltd. All Rights Reserved.", "boilerplate"),
        ("BUY!! NOW!! CHEAP$$$ pills.", "overpunctuated"),
        ("Posted by admin", "unpunctuated"),
        ("It rained. Then the line broke", None),
        ("这是一个句子。", None),
    ]
    row = clean_lines(
        make_df(spark, "text string", [("\n".join(line for line, _ in cases),)])
    ).first()
    assert row.removed_lines == [
        (line_index, rule) for line_index, (_, rule) in enumerate(cases) if rule
    ]
    assert row.clean_text == "\n".join(line for line, rule in cases if not rule)


def test_rejects_document_when_more_than_half_of_text_is_removed(spark):
    valid_line = generate_text(random.Random(7), 60).replace("\n", " ")
    texts = [
        (f"{valid_line}\n{'x' * (len(valid_line) + extra_chars)}", True)
        for extra_chars in (0, 1)
    ]
    result_df = clean_lines(
        make_df(spark, "text string, KEPT int", [(text, 0) for text, _ in texts])
    )
    assert [(row.kept, row.lost_share) for row in result_df.collect()] == [
        (True, 0.5),
        (False, pytest.approx(0.5, 0.01)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(make_documents_df(spark, []), rules={}).collect() == []


def test_matches_sample_quality_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    assert not re.search(
        "Python|Exchange", get_physical_plan(clean_lines(documents_df))
    )
    labelled_df = documents_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = (
        queries.line_cleaning(spark, sample_dir).join(labelled_df, "doc_id").collect()
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        compute_expected_metrics(row.text) for row in rows
    ]
    is_correct = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(is_correct) >= 0.98 * len(is_correct)
