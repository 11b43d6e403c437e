"""Tests for benchmark contamination detection against a brute-force n-gram index."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starhaul.llm import queries
from starhaul.llm.decontamination import find_benchmark_passages
from tests.builders import make_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def make_searcher(items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}

    def search(text):
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tokens[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        return len(tokens), sorted(hit_positions), sorted(item_ids)

    return search


@pytest.mark.parametrize("pass_bytes", [2**20, 250], ids=["one pass", "three passes"])
def test_handles_injected_passages_short_items_and_edge_cases(spark, pass_bytes):
    rng = random.Random(5)
    item_words = words(rng, 30)
    other_text = " ".join(words(rng, 12))
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (2, other_text),
        (2, other_text),
        (2, "Zoë SAW"),
        (3, "one"),
    ]
    items += [(None, "something else entirely"), (4, None), (5, "?!"), (6, "la " * 12)]
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "-\n".join(item_words[3:17]).title(),
        "la " * 99,
    ]
    texts += [
        f"{generate_text(rng, 200_000)} {other_text} {' '.join(item_words)}",
        "zoË saw",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = check_passthrough_and_collect(
        find_benchmark_passages(
            make_documents_df(spark, rows),
            make_df(spark, ITEMS_SCHEMA, items),
            pass_bytes=pass_bytes,
        )
    )
    search = make_searcher(items)
    assert len(actual) == len(rows)
    assert [(row.n_words, row.hit_words, row.item_ids) for row in actual] == [
        search(row.text) for row in actual
    ]


def test_empty_benchmark_has_no_matches_and_documents_are_not_shuffled(spark):
    result_df = find_benchmark_passages(
        make_df(spark, "doc_id bigint, text string", [(1, "a b")]),
        make_df(spark, ITEMS_SCHEMA, []),
    )
    assert result_df.collect() == [(1, "a b", 2, [], [])]
    assert "Exchange" not in get_physical_plan(result_df)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    search = make_searcher(queries.read_table(spark, sample_dir, "benchmark").collect())
    expected = []
    for doc_id, text in (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        word_count, hit_positions, item_ids = search(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                word_count,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sorted(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
