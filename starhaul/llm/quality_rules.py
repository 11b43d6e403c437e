"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    size,
    split,
    transform,
    when,
)

from starhaul.functions.columns import make_struct
from starhaul.llm import statistics
from starhaul.llm.frames import let, text_or_empty, with_struct_fields

# Lowercase phrases typical of notices, legal text and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "licensed under",
    "subscribe to our",
    "skip to content",
    "click here",
    "lorem ipsum",
)

# Separator between menu or breadcrumb entries.
_SEPARATOR = " [|>»›·•] "
_MAX_ENTRY_WORDS = 4

# Terminal punctuation in Latin, East Asian, Arabic and Indic scripts, and the characters that may follow it.
_SENTENCE_ENDS = ".!?…:;。！？؟।"
_CLOSING_CHARS = "\"')]”’»」 \t\v\f\r"

_MAX_SYMBOL_SHARE = 0.1


def is_navigation(line: Column) -> Column:
    """Return whether the line is a delimited list of at least three short entries."""

    def has_short_entries(num_separators: Column) -> Column:
        num_entry_words = size(statistics.extract_words(line)) - num_separators
        return (num_separators >= 2) & (
            num_entry_words <= _MAX_ENTRY_WORDS * (num_separators + 1)
        )

    return let(regexp_count(line, lit(_SEPARATOR)), has_short_entries)


def is_boilerplate(line: Column) -> Column:
    """Return whether the line contains any of the ``BOILERPLATE_PHRASES``. Lines over 300 characters count as prose."""
    return (length(line) <= 300) & line.rlike("(?i)" + "|".join(BOILERPLATE_PHRASES))


def is_unpunctuated(line: Column) -> Column:
    """Return whether the line lacks both terminal punctuation and an inner sentence boundary (as in truncated text)."""
    ends_sentence = right(rtrim(line, lit(_CLOSING_CHARS)), lit(1)).isin(
        *_SENTENCE_ENDS
    )
    return ~(ends_sentence | line.rlike(rf"\p{{Ll}}[{_SENTENCE_ENDS}] \p{{Lu}}"))


def is_overpunctuated(line: Column) -> Column:
    """Return whether symbols and runs of exclamation or question marks make up more than 10% of the line."""
    noise = regexp_extract_all(line, lit(f"{statistics.SYMBOL_PATTERN}+|[!?]{{2,}}"), 0)
    return statistics.count_word_chars(noise) > _MAX_SYMBOL_SHARE * length(line)


LINE_RULES: Mapping[str, Callable[[Column], Column]] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "unpunctuated": is_unpunctuated,
}


def clean_lines(
    documents: DataFrame,
    max_loss: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that violate any of the ``rules`` and flag which documents to keep.

    Columns added from the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in repeated trigrams) and ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated). Columns added by cleaning: ``clean_text``, ``removed_lines`` (zero-based
    line number and first violated rule) and ``lost_share`` (fraction of characters removed, excluding newlines).
    ``kept`` is true unless ``base_failed`` is true or ``lost_share`` is strictly greater than ``max_loss``.

    Blank lines are preserved. Null text is treated as empty: all counts are 0 and the document is not kept. Rows are
    evaluated independently, so duplicate rows get the same result.
    """
    text = text_or_empty(text_column)

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": statistics.count_word_chars(words),
            "n_symbols": statistics.count_matching_chars(
                text, statistics.SYMBOL_PATTERN
            ),
            "n_dup_lines": statistics.count_duplicates(
                statistics.non_blank_lines(text)
            ),
            "n_repeat_words": statistics.count_repeated_trigram_words(words),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    def evaluate_line(line: Column, index: Column) -> Column:
        violation = coalesce(
            *(when(rule(line), name) for name, rule in rules.items()),
            lit(None).cast("string"),
        )
        return make_struct(
            line=line,
            number=index,
            rule=when(line.rlike(statistics.WORD_PATTERN), violation),
        )

    counts_df = with_struct_fields(
        documents, let(statistics.extract_words(text), compute_counts)
    )
    cleaned_df = with_struct_fields(
        counts_df,
        let(transform(split(text, "\n"), evaluate_line), _build_cleaning_result),
    )
    num_words = col("n_words")
    base_failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    return with_struct_fields(
        cleaned_df,
        make_struct(
            base_failed=base_failed, kept=~base_failed & (col("lost_share") <= max_loss)
        ),
    )


def _build_cleaning_result(lines: Column) -> Column:
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    failed = F.filter(lines, lambda line: line["rule"].isNotNull())
    removed_chars, total_chars = (
        statistics.count_word_chars(subset["line"]) for subset in (failed, lines)
    )
    return make_struct(
        clean_text=array_join(passed["line"], "\n"),
        removed_lines=transform(
            failed, lambda line: make_struct(number=line["number"], rule=line["rule"])
        ),
        lost_share=removed_chars / greatest(total_chars, lit(1)),
    )
