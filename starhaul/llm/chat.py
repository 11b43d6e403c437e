"""Render conversations as training text that is guaranteed to parse back into the same turns.

Transcripts follow this grammar, where ``content`` is any text without a control string::

    transcript = { turn_start content role_end content turn_end }

Each turn is rendered, parsed and compared with its source. The escape level increases until this round trip
succeeds, so a turn that needs no escaping is left unchanged.
Rendering and parsing use only built-in Spark functions.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    exists,
    expr,
    forall,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from starhaul.functions.columns import make_struct
from starhaul.llm.frames import let, text_or_empty, with_struct_fields
from starhaul.operators.joins import lookup

Replacements = list[tuple[str, str]]


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that frame a turn, and further control strings that content must not imitate."""

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\w&#;][^&]*", control) for control in self.controls
        ):
            raise ValueError(
                "A control string must begin with a symbol other than # and ; and hold no &"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings, without the white space around them."""
        return [
            marker.strip()
            for marker in (
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    @property
    def escape_levels(self) -> list[Replacements]:
        """Nothing; the first character of each control string; every such character, and every ampersand."""
        char_refs = {control[0]: f"&#{ord(control[0])};" for control in self.controls}
        control_escapes = [
            (control, char_refs[control[0]] + control[1:]) for control in self.controls
        ]
        return [[], control_escapes, [("&", "&amp;"), *char_refs.items()]]

    def unescape(self, content: Column) -> Column:
        """Restore the original text from content escaped at any level."""
        return _apply_replacements(
            content,
            [(escaped, plain) for plain, escaped in reversed(self.escape_levels[-1])],
        )

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into unescaped ``(role, text)`` turns, or null if it does not match the grammar."""
        control_pattern = "|".join(map(re.escape, self.controls))

        def parse_turn(segment: Column) -> Column:
            def build_turn(fields: Column) -> Column:
                is_valid = (size(fields) == 2) & ~exists(
                    fields, lambda field: field.rlike(control_pattern)
                )
                turn = make_struct(
                    role=self.unescape(fields[0]), text=self.unescape(fields[1])
                )
                return when(segment.startswith(self.turn_start) & is_valid, turn)

            role_and_text = substr(segment, lit(len(self.turn_start) + 1))
            return let(split(role_and_text, re.escape(self.role_end), 2), build_turn)

        def parse_turns(segments: Column) -> Column:
            parsed = transform(F.slice(segments, 1, size(segments) - 1), parse_turn)
            is_terminated = element_at(segments, -1) == ""
            return let(
                parsed,
                lambda turns: when(
                    is_terminated & forall(turns, lambda x: x.isNotNull()), turns
                ),
            )

        return let(split(transcript, re.escape(self.turn_end)), parse_turns)

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn as ``head`` and ``body``, using the lowest escape ``level`` that round-trips."""
        expected = array(make_struct(role=role, text=text))

        def keep_if_round_trips(turn: Column) -> Column:
            return when(
                self.parse(concat(turn["head"], turn["body"], lit(self.turn_end)))
                == expected,
                turn,
            )

        candidates = []
        for level, replacements in enumerate(self.escape_levels):
            head = concat(
                lit(self.turn_start),
                _apply_replacements(role, replacements),
                lit(self.role_end),
            )
            escaped = make_struct(
                head=head,
                body=_apply_replacements(text, replacements),
                level=lit(level),
            )
            candidates.append(let(escaped, keep_if_round_trips))
        return coalesce(
            *candidates,
            raise_error(lit("The markers of this chat template overlap each other")),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one ``transcript`` per conversation.

    Also returns ``loss_spans`` (end-exclusive code point ranges of the ``trained_role`` texts) and ``n_escaped``
    (the number of escaped turns). To limit task size, conversations are split at turn numbers that are multiples of
    ``turns_per_part``. The rows of a split conversation have ``is_split`` set, and concatenating them in ``part``
    order gives the full transcript.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Rows are not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    part = coalesce(expr(f"turn div {turns_per_part}"), lit(2**63 - 1)).alias("part")
    df = turns.select(
        "conv_id",
        part,
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    df = df.withColumn("conversation", xxhash64("conv_id"))
    split_flags_df = df.groupBy("conversation").agg(
        (F.min("part") < F.max("part")).alias("is_split")
    )
    df = lookup(df, split_flags_df.filter("is_split"), "conversation").fillna(
        {"is_split": False}
    )

    # Including is_split in the partition keys lets Spark push a filter on it down, before any turn is rendered.
    window = Window.partitionBy("conv_id", "part", "is_split").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    rendered_df = with_struct_fields(
        df.repartition("conv_id", "part"), template.render(col("role"), col("text"))
    )
    rendered_df = rendered_df.withColumn(
        "piece", concat("head", "body", lit(template.turn_end))
    )
    running_length = F.sum(length("piece")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered_df.withColumn("end", running_length - len(template.turn_end))
    span = make_struct(start=col("end") - length("body"), end="end")
    return offsets_df.groupBy("conv_id", "part", "is_split").agg(
        array_join(sort_array(collect_list(struct("end", "piece")))["piece"], "").alias(
            "transcript"
        ),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
        count_if(col("level") > 0).alias("n_escaped"),
    )


def audit_transcripts(
    formatted_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_joined_bytes: int = 2**23,
) -> DataFrame:
    """Parse the output of :func:`format_chats` and return counts and SHA-256 digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text in the loss spans. Single-part conversations are hashed in place. Spark cannot compute a digest
    incrementally, so split conversations are measured first: if none exceeds ``max_joined_bytes``, each is
    concatenated into one row. Otherwise their parts are sorted and streamed through Python, which avoids holding a
    whole conversation in memory.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("transcript", span["start"] + 1, span["end"] - span["start"])
        )

    def hash_unless_split(text: Column) -> Column:
        return when(col("is_split"), text).otherwise(sha2(text, 256))

    def aggregate_digest(column_name: str) -> Column:
        concatenated = array_join(
            sort_array(collect_list(struct("part", column_name)))[column_name], ""
        )
        return when(col("is_split"), sha2(concatenated, 256)).otherwise(concatenated)

    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    parsed_df = with_struct_fields(
        formatted_df,
        make_struct(turns=template.parse(col("transcript")), loss=loss_text),
    )
    parts_df = parsed_df.select(
        *("conv_id", "part", "is_split", "n_escaped"),
        size("turns").alias("n_turns"),
        hash_unless_split(array_join(transform("turns", serialize_turn), "")).alias(
            "turn_lines"
        ),
        length("loss").alias("loss_chars"),
        hash_unless_split(col("loss")).alias("loss_text"),
        length("transcript").alias("formatted_chars"),
    )
    totals_df = parts_df.groupBy("conv_id", "is_split").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("turn_lines").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss_text").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    sizes_df = (
        formatted_df.filter("is_split")
        .groupBy("conv_id")
        .agg(F.sum(octet_length("transcript")).alias("bytes"))
    )
    if sizes_df.filter(col("bytes") > max_joined_bytes).isEmpty():
        return totals_df.drop("is_split")
    unsplit_df = totals_df.filter(~col("is_split")).drop("is_split")
    sorted_parts_df = (
        parts_df.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.unionByName(
        sorted_parts_df.rdd.mapPartitions(_stream_audit_rows).toDF(unsplit_df.schema)
    )


def _stream_audit_rows(parts: Iterable[Row]) -> Iterator[dict]:
    """Yield one :func:`audit_transcripts` row per conversation. ``parts`` must be sorted by ``conv_id``, ``part``."""
    for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in conv_parts:
            turns_hash.update((part.turn_lines or "").encode())
            loss_hash.update((part.loss_text or "").encode())
            for name in ("n_turns", "loss_chars", "formatted_chars", "n_escaped"):
                if part[name] is not None:
                    counts[name] += part[name]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
