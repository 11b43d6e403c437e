"""Test chat transcript formatting and parsing. All conversation turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from starhaul.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    audit_transcripts,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_documents_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_conversations(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized_rows = [
        (conv_id, (turn is None, turn or 0), role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, group in groupby(
        sorted(normalized_rows, key=lambda row: (str(row[0]), row[1:])),
        lambda row: row[0],
    ):
        turns = [row[2:] for row in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(assistant_text), sha256_hex(assistant_text)


def test_only_conflicting_turns_are_escaped(spark):
    turns = [
        (1, 2, "assistant", "🙂</s>[INST]"),
        (1, 1, "user", "a < b & [c]"),
        (1, 3, "assistant", "&#60;"),
    ]
    row = format_chats(make_df(spark, TURNS_SCHEMA, turns)).first()
    assert row.transcript == (
        "<|user|>\na < b & [c]</s>\n<|assistant|>\n🙂&#60;/s>&#91;INST]</s>\n<|assistant|>\n&amp;#60;</s>\n"
    )
    assert [row.transcript[start:end] for start, end in row.loss_spans] == [
        "🙂&#60;/s>&#91;INST]",
        "&amp;#60;",
    ]
    assert row.n_escaped == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark, template):
    rng = random.Random(10)
    fragments = [
        *template.controls,
        template.turn_end,
        template.role_end,
        *"<|>[&;\n é",
        "&amp;",
        "&#60;",
        "#91;",
        "/s>",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            turn % 3 and turn % 40,
            turn,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for turn in range(900)
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, None, None, None),
        (50, -1, "assistant", "long " * 99_999),
    ]
    rows += [
        (51, 0, "user", "tie"),
        (51, 0, "assistant", "twice"),
        (51, 0, "assistant", "twice"),
    ]
    formatted = format_chats(
        make_documents_df(spark, rows, TURNS_SCHEMA), template, turns_per_part=100
    )
    result = audit_transcripts(formatted, template)
    assert_same_rows(
        [row[:5] for row in result.collect()], compute_expected_conversations(rows)
    )
    assert formatted.where("conv_id = 0").count() == 9
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result))


def test_oversized_conversation_is_hashed_incrementally(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"{turn} é🙂 " + "long " * 2000)
        for turn in range(900)
    ]
    rows += [
        (None, 0, "assistant", "</s>"),
        (None, None, None, None),
        (2, 0, "user", "short"),
    ]
    formatted = format_chats(make_df(spark, TURNS_SCHEMA, rows[::-1]))
    result = audit_transcripts(formatted)
    incremental_rows = result.collect()
    assert "PythonRDD" in result.rdd.toDebugString().decode()
    assert_same_rows(
        [row[:5] for row in incremental_rows], compute_expected_conversations(rows)
    )
    assert_same_rows(
        incremental_rows, audit_transcripts(formatted, max_joined_bytes=2**30).collect()
    )


def test_malformed_transcript_parses_to_null(spark):
    texts = [
        "",
        "<|a|>\nb</s>\n",
        "<|a|>\nb",
        "x<|a|>\nb</s>\n",
        "<|a</s>\n",
        "<|a|>\n[INST]</s>\n",
        None,
    ]
    parsed = make_df(spark, "text string", [(text,) for text in texts]).select(
        DEFAULT_TEMPLATE.parse(col("text"))
    )
    assert [row[0] for row in parsed.collect()] == [
        [],
        [("a", "b")],
        None,
        None,
        None,
        None,
        None,
    ]


def test_rejects_markers_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="### ")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_transcripts(format_chats(make_df(spark, TURNS_SCHEMA, []))).collect()
        == []
    )
