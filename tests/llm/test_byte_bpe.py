"""Test that byte-level BPE encoding matches tiktoken and decoding restores the original text."""

import hashlib
import random
import re
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some

from starhaul.llm import queries
from starhaul.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, merge_word
from tests.builders import make_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks():
    return queries.multilingual_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300, database=None)
@given(word=some.text("aaaeenstéß北", min_size=1, max_size=60))
def test_merge_word_matches_tiktoken(ranks, encode, word):
    assert merge_word(word.encode(), ranks) == encode(word)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_edge_case_and_long_texts_round_trip_at_any_broadcast_size(
    spark, ranks, encode, broadcast_bytes
):
    extra_rows = [
        (1, generate_text(random.Random(4), 30_000)),
        (2, "ab" * 5_000),
        (3, "We'll see <|endoftext|>  it's 12.5%\n\n "),
    ]
    encoded = encode_texts(
        make_documents_df(spark, EDGE_CASE_ROWS + extra_rows),
        ranks,
        broadcast_bytes=broadcast_bytes,
    )
    rows = check_passthrough_and_collect(decode_ids(encoded, ranks))
    assert len(rows) == len(EDGE_CASE_ROWS + extra_rows)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


@pytest.mark.usefixtures("as_if_large")
def test_text_column_is_not_shuffled_unless_selected(spark, ranks):
    plan = get_physical_plan(
        encode_texts(
            spark.range(9).selectExpr("id AS doc_id", "hex(id) AS text"), ranks
        ).drop("text")
    )
    assert not re.search(r"\) Exchange\nInput .*text#", plan)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 2


def test_unknown_ids_decode_to_null(spark, ranks):
    ids_df = make_df(
        spark,
        "ids string",
        [("[]",), (None,), ("[null]",), ("[-1]",), (f"[{ranks[b'a']}]",)],
    )
    decoded = decode_ids(
        ids_df.selectExpr("from_json(ids, 'array<int>') AS token_ids"), ranks
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"", None, None, b"a"]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(make_documents_df(spark, []), {b"a": 0})


def test_sample_data_round_trip_matches_tiktoken(spark, sample_dir, encode):
    expected = []
    for doc_id, text in (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
