"""Fuzzy matching of customer accounts by name and address."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from starhaul.functions.columns import all_not_null, alias_columns, union_all
from starhaul.functions.text import (
    ACCENTED_LETTER,
    REPLACEMENT_CHAR,
    fix_mojibake,
    lower_and_strip_accents,
)
from starhaul.operators.components import label_components, build_shared_value_edges
from starhaul.operators.joins import lookup
from starhaul.session import work_table

MATCH_COLUMNS = (
    "customer_fname",
    "customer_lname",
    "customer_street",
    "customer_city",
    "customer_zipcode",
)

# Common street type abbreviations.
STREET_TYPES = {
    "ave": "avenue",
    "blvd": "boulevard",
    "ct": "court",
    "dr": "drive",
    "ln": "lane",
    "pl": "place",
    "qy": "quay",
    "rd": "road",
    "rw": "row",
    "sq": "square",
    "st": "street",
    "wk": "walk",
    "yd": "yard",
}

# Below this length, a one-letter edit is more likely a different word than a typo.
_MIN_LETTERS_FOR_TYPO = 5

# Spellings are compared pairwise within a block, so blocks above this size are first split by name.
MAX_BLOCK_SPELLINGS = 64

# Name prefix lengths used in successive splits of oversized blocks. The last value covers the full name.
_BLOCKING_PREFIX_LENGTHS = (2, 4, 2**31 - 1)

_COMPARISON_FIELDS = (
    "first",
    "last",
    "street",
    "city",
    "house",
    "zipcode",
    "first_bare",
    "last_bare",
)


def find_similar_accounts(accounts: DataFrame) -> DataFrame:
    """Group customers whose names and addresses are fuzzy matches.

    Case, accents, punctuation, whitespace, mojibake and street type abbreviations are normalised. First name, last
    name and street may each contain a typo, and the first and last names may be swapped. The house number must match,
    along with either the zip code or the city (allowing one typo). A shared address or a shared name alone is not a
    match. ``spellings`` is the number of distinct raw name and address variants for each customer.

    Only distinct spellings with the same house number and location are compared. Names count as one typo apart only
    if deleting at most one letter from each makes them equal, so splitting blocks by deletion variants loses no match.
    """
    spellings = work_table(
        accounts.filter(all_not_null("customer_id"))
        .select("customer_id", *MATCH_COLUMNS)
        .distinct()
    )
    normalised = work_table(_normalise_accounts(spellings)).filter(
        "first != '' AND last != '' AND street != ''"
    )
    deduplicated = normalised.groupBy(*_COMPARISON_FIELDS).agg(
        F.min("customer_id").alias("customer_id")
    )
    matches = _generate_candidate_pairs(work_table(deduplicated)).filter(
        _is_same_person(col("one"), col("other"))
    )
    fuzzy_edges = matches.selectExpr(
        "one.customer_id AS high", "other.customer_id AS low"
    ).distinct()
    customers = spellings.groupBy("customer_id").agg(count("*").alias("spellings"))
    match_keys = normalised.select(
        "customer_id", to_json(struct(*_COMPARISON_FIELDS)).alias("spelling")
    )
    exact_edges = build_shared_value_edges(match_keys, "customer_id", ["spelling"])
    return label_components(customers, "customer_id", fuzzy_edges.union(exact_edges))


def _normalise_accounts(spellings: DataFrame) -> DataFrame:
    def keep_letters(text: Column) -> Column:
        return regexp_replace(text, rf"[^\p{{L}}{REPLACEMENT_CHAR}]+", "")

    def keep_unaccented_letters(name: str) -> Column:
        return regexp_replace(lower(name), rf"{ACCENTED_LETTER}|\P{{L}}", "")

    street_type_map = create_map(
        *(lit(text) for pair in STREET_TYPES.items() for text in pair)
    )
    tokens = split(lower_and_strip_accents("customer_street"), r"[\s\p{P}]+")
    street = array_join(
        transform(tokens, lambda token: coalesce(street_type_map[token], token)), ""
    )
    normalised_columns = {
        "first": keep_letters(lower_and_strip_accents("customer_fname")),
        "last": keep_letters(lower_and_strip_accents("customer_lname")),
        "street": keep_letters(street),
        "city": nullif(keep_letters(lower_and_strip_accents("customer_city")), lit("")),
        "house": trim(regexp_replace("customer_street", r"\D+", " ")),
        "zipcode": "customer_zipcode",
        # Variants for matching names whose accented letters were dropped.
        "first_bare": keep_unaccented_letters("customer_fname"),
        "last_bare": keep_unaccented_letters("customer_lname"),
    }
    repaired = work_table(
        spellings.withColumns({name: fix_mojibake(name) for name in MATCH_COLUMNS[:-1]})
    )
    return repaired.select("customer_id", *alias_columns(normalised_columns))


def _generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Return ``(one, other)`` pairs that share a block, possibly with duplicates. Filter them before any shuffle."""
    blocks = _assign_blocks(accounts)
    pairs = blocks.alias("own").join(blocks.alias("others"), "block")
    # Identical names share all their blocks, so only compare them in the block of the unmodified names.
    names_differ = "own.person.first != others.person.first OR own.person.last != others.person.last"
    candidates = pairs.filter(f"own.as_written OR others.as_written OR {names_differ}")
    return candidates.selectExpr("own.person AS one", "others.person AS other").filter(
        "one.customer_id > other.customer_id"
    )


def _assign_blocks(accounts: DataFrame) -> DataFrame:
    """Assign blocking keys to each ``person``.

    Two records share a block if their house number and location match and their names are at most one typo apart.
    Splitting on n-letter prefixes of both names' deletion variants replicates a row about (n + 1)^2 times, or about
    100 times for full names. Each split is therefore applied only to blocks that are still oversized.
    """
    location_keys = [
        concat(lit("zip "), "zipcode"),
        concat(lit("in "), "city"),
        F.left("street", lit(4)),
    ]
    exploded = accounts.select(
        struct("*").alias("person"),
        explode(array_compact(array(*location_keys))).alias("place"),
    )
    blocks = exploded.selectExpr(
        "person", "xxhash64(person.house, place) AS block", "'' AS a", "'' AS b"
    )
    person, final_blocks = col("person"), []
    for prefix_length in _BLOCKING_PREFIX_LENGTHS:
        oversized = work_table(
            blocks.groupBy("block").count().filter(col("count") > MAX_BLOCK_SPELLINGS)
        )
        if oversized.isEmpty():
            break
        with_counts = work_table(lookup(blocks, oversized, "block"))
        final_blocks.append(with_counts.filter("count IS NULL").drop("count"))
        blocks = _split_blocks(
            with_counts.filter("count IS NOT NULL").drop("count"), prefix_length
        )
    as_written = _strip_lost_letters(person["first"]).startswith(
        col("a")
    ) & _strip_lost_letters(person["last"]).startswith(col("b"))
    return union_all([*final_blocks, blocks]).select(
        "block", "person", as_written.alias("as_written")
    )


def _split_blocks(blocks: DataFrame, prefix_length: int) -> DataFrame:
    """Split blocks on every extension of the deletion variant prefixes ``a`` and ``b`` to ``prefix_length``."""

    def extend_prefix(prefix_column: str, name: str) -> Column:
        variants = F.filter(
            _deletion_variants(col("person"), name),
            lambda variant: variant.startswith(col(prefix_column)),
        )
        return explode(
            array_distinct(
                transform(variants, lambda variant: F.left(variant, lit(prefix_length)))
            )
        )

    extended = blocks.withColumn("a", extend_prefix("a", "first")).withColumn(
        "b", extend_prefix("b", "last")
    )
    return extended.withColumn(
        "block", expr("xxhash64(block, least(a, b), greatest(a, b))")
    )


def _strip_lost_letters(name: Column) -> Column:
    return replace(name, lit(REPLACEMENT_CHAR))


def _deletion_variants(person: Column, name: str) -> Column:
    """Return an array of the name, its ``_bare`` variant and all single-character deletions of either."""

    def generate_deletions(text: Column) -> Column:
        return transform(
            sequence(lit(1), length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    return array_union(
        generate_deletions(_strip_lost_letters(person[name])),
        generate_deletions(person[f"{name}_bare"]),
    )


def _is_same_person(left: Column, right: Column) -> Column:
    def passes_prefilter(left_field: str, right_field: str) -> Column:
        has_replacement_char = left[left_field].contains(REPLACEMENT_CHAR) | right[
            right_field
        ].contains(REPLACEMENT_CHAR)
        return has_replacement_char | (
            levenshtein(left[left_field], right[right_field], 2) >= 0
        )

    def fields_match(left_field: str, right_field: str, max_typos: int = 1) -> Column:
        return _is_fuzzy_match(left[left_field], right[right_field], max_typos)

    def variants_overlap(left_field: str, right_field: str) -> Column:
        return (left[left_field] == right[right_field]) | arrays_overlap(
            _deletion_variants(left, left_field), _deletion_variants(right, right_field)
        )

    def names_match(predicate: Callable[[str, str], Column]) -> Column:
        return (predicate("first", "first") & predicate("last", "last")) | (
            predicate("first", "last") & predicate("last", "first")
        )

    address_matches = fields_match("street", "street", 2) & (
        (left["zipcode"] == right["zipcode"]) | fields_match("city", "city")
    )
    # Most pairs do not match. With a plain AND, Spark would evaluate the expensive common subexpressions for all pairs.
    return when(
        names_match(passes_prefilter),
        names_match(fields_match) & address_matches & names_match(variants_overlap),
    ).otherwise(False)


def _is_fuzzy_match(left: Column, right: Column, max_typos: int) -> Column:
    """Check whether two strings are a fuzzy match.

    They may differ by replacement characters and up to ``max_typos`` edits, or by transposed or doubled letters.
    """
    distance = levenshtein(left, right)
    char_sets = [sort_array(array_distinct(split(word, ""))) for word in (left, right)]
    replacement_count_diff = F.abs(
        regexp_count(left, lit(REPLACEMENT_CHAR))
        - regexp_count(right, lit(REPLACEMENT_CHAR))
    )
    allowed_edits = when(
        greatest(length(left), length(right)) >= _MIN_LETTERS_FOR_TYPO, max_typos
    ).otherwise(0)
    return (distance <= allowed_edits + replacement_count_diff) | (
        (distance <= max_typos + 1) & (char_sets[0] == char_sets[1])
    )
