"""Small test corpora. All text, including insults and chat turns, is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that collide with operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "variant",
        "node",
        "line",
        "lines",
        "word",
        "words",
        "count",
        "size",
        "key",
        "host",
        "label",
        "start",
    ),
    *("found", "statistics", "document", "part", "_salt", "a.b", "c`d"),
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\n"),
    (903, "one"),
    (
        None,
        "A text without an id, which is long enough to have several shingles of five words.",
    ),
    (
        904,
        "Two rows repeat this text under one id, and that is no reason to lose or to double them. "
        * 3,
    ),
    (
        904,
        "Two rows repeat this text under one id, and that is no reason to lose or to double them. "
        * 3,
    ),
    (905, "One id, first text: Zoë saw İstanbul, 北京 and 🙂\x00\r\nthen left."),
    (905, "One id, second text: something else entirely happens in this one."),
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvç" for vowel in "aeioué"]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to three syllables, so short words repeat but 5-grams do not."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words, with one sentence per line."""
    word_list = words(rng, num_words)
    return "\n".join(
        " ".join(word_list[start : start + 15]).capitalize() + "."
        for start in range(0, num_words, 15)
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a two-partition DataFrame and add the ``CONFLICTING_COLUMNS``, each set to its own name."""
    return (
        make_df(spark, schema, rows)
        .repartition(2)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def check_passthrough_and_collect(result: DataFrame) -> list:
    """Collect the result, asserting that all ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert len(set(result.columns)) == len(result.columns)
    return rows
