"""Text normalization functions for matching values across spelling variants."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from starhaul.functions.columns import ColumnOrName, as_column

ACCENTED_LETTER = "[\u00c0-\u024f]"

# The Unicode replacement character, which decoders substitute for invalid byte sequences.
REPLACEMENT_CHAR = "\ufffd"

# Maps Windows-1252 characters to the ISO-8859-1 control characters with the same byte values.
_CP1252_TO_LATIN1 = {
    sign: chr(byte)
    for byte in range(0x80, 0xA0)
    if (sign := bytes([byte]).decode("cp1252", "ignore"))
}

# Maps lowercase accented Latin letters to their ASCII base letters.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def trim_and_lower_ascii(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def fix_mojibake(text: ColumnOrName) -> Column:
    """Repair UTF-8 text decoded as Windows-1252 or ISO-8859-1, so that ``ZoÃ©`` becomes ``Zoé``."""
    latin1_text = translate(
        text, "".join(_CP1252_TO_LATIN1), "".join(_CP1252_TO_LATIN1.values())
    )
    is_candidate = as_column(text).rlike(r"[\xC2-\xF4]") & ~latin1_text.rlike(
        r"[^\x00-\xFF]"
    )
    return coalesce(
        when(
            is_candidate,
            try_validate_utf8(encode(latin1_text, "ISO-8859-1").cast("string")),
        ),
        text,
    )


def lower_and_strip_accents(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents from Latin letters."""
    return translate(lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents and remove non-alphanumeric characters."""
    return regexp_replace(lower_and_strip_accents(text), r"[^\p{L}\d]+", "")


def format_label(text: ColumnOrName) -> Column:
    """Return a title-cased display label with normalized whitespace, or null if the text is blank."""
    return nullif(initcap(trim(regexp_replace(text, r"[\s\p{Z}]+", " "))), lit(""))
