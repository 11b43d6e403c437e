"""Measures of a text, as expressions of built-in functions. Texts must not be null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starhaul.functions.columns import make_struct
from starhaul.llm.frames import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

_NGRAM_SIZE = 3


def extract_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_word_chars(words: Column) -> Column:
    """How many code points the words have."""
    return length(concat_ws("", words))


def count_matching_chars(text: Column, character_class: str) -> Column:
    """How many code points belong to a class of a regular expression."""
    return count_word_chars(regexp_extract_all(text, lit(f"{character_class}+"), 0))


def non_blank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return let(values, lambda bound: size(bound) - size(array_distinct(bound)))


def count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Sorting numbers is far cheaper than sorting texts, so windows are first narrowed down to those whose hash
    repeats. Only these are compared by their words. ``words`` is read per window, so bind it with ``let``.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return make_struct(words=concat_ws(" ", *window(start)), start=start)

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    suspects = _filter_duplicates(
        transform(starts, hashed), lambda packed: shiftright(packed, 32)
    )
    windows = _filter_duplicates(
        transform(suspects, spelled), lambda found: found["words"]
    )
    positions = transform(
        windows,
        lambda found: sequence(found["start"], found["start"] + _NGRAM_SIZE - 1),
    )
    return when(
        size(words) > _NGRAM_SIZE, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements whose key occurs more than once. Sorting the elements must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def is_repeated(value: Column, at: Column) -> Column:
            return (key(value) == key(get(ordered, at - 1))) | (
                key(value) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, is_repeated)

    return let(sort_array(values), with_equal_neighbour)
