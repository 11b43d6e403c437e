"""Tests for market basket analysis (against brute force) and account matching. Names and addresses are synthetic."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from starhaul.mining import centrality, matching, queries
from starhaul.mining.accounts import find_linked_accounts
from starhaul.mining.baskets import find_frequent_product_sets
from starhaul.mining.centrality import compute_product_ranks
from starhaul.mining.matching import find_similar_accounts
from starhaul.sources.tables import DataFolder, open_star
from tests.builders import facts, make_staging_df
from tests.compare import assert_same_rows


def make_basket_facts(spark, baskets):
    rows = [
        {"order_id": order, "product_id": product}
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    return facts(spark, *rows, *rows[:9], {"order_id": 0}, {"product_id": 1})


def compute_expected_ranks(facts_df):
    baskets = defaultdict(set)
    weights = defaultdict(Counter)
    for order, product in facts_df.select("order_id", "product_id").dropna().collect():
        baskets[order].add(product)
    for basket in baskets.values():
        for product, neighbor in permutations(basket, 2):
            weights[product][neighbor] += 1
    products = set().union(*baskets.values())
    ranks = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_share = sum(
            ranks[product] for product in products if not weights[product]
        ) / len(products)
        contribs = {
            product: ranks[product] / max(weights[product].total(), 1)
            for product in products
        }
        ranks = {
            product: 0.15 / len(products)
            + 0.85
            * (
                dangling_share
                + sum(
                    contribs[neighbor] * weight
                    for neighbor, weight in weights[product].items()
                )
            )
            for product in products
        }
    return [(product, len(weights[product]), rank) for product, rank in ranks.items()]


@pytest.mark.parametrize("tile_items", [4, 64], ids=["with hubs", "without hubs"])
def test_pagerank_with_isolated_products_matches_brute_force(spark, tile_items):
    rng = random.Random(6)
    product_ids = [rng.randrange(-(2**62), 2**62) for _ in range(40)]
    baskets = [rng.sample(product_ids, size) for size in [30, 12, 5, 4, *[1, 2, 3] * 8]]
    facts_df = make_basket_facts(spark, [*baskets, [7], [7], [8], range(100, 110)])
    assert_same_rows(
        compute_product_ranks(facts_df, tile_items=tile_items).collect(),
        compute_expected_ranks(facts_df),
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_salts_edges_of_skewed_product(spark, monkeypatch):
    salted_edges = []
    original_salted = centrality._salted
    monkeypatch.setattr(centrality, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(
        centrality,
        "_salted",
        lambda df: salted_edges.append(original_salted(df)) or salted_edges[-1],
    )
    facts_df = make_basket_facts(spark, [[1, neighbor] for neighbor in range(2, 62)])
    assert_same_rows(
        compute_product_ranks(facts_df).collect(), compute_expected_ranks(facts_df)
    )
    assert (
        max(
            row["count"]
            for row in salted_edges[0].rows.groupBy("node", "salt").count().collect()
        )
        == 10
    )


def test_pagerank_on_sample_data_matches_brute_force(spark, sample_dir):
    facts_df = open_star(spark, sample_dir).facts
    assert_same_rows(
        compute_product_ranks(facts_df).collect(), compute_expected_ranks(facts_df)
    )


def test_frequent_itemsets_have_no_size_limit(spark):
    bundle = range(1, 7)
    baskets = [[*bundle, 50 + order] for order in range(4)] + [range(200), [1, 2], [9]]
    actual = {
        tuple(row.products): row.orders
        for row in find_frequent_product_sets(
            make_basket_facts(spark, baskets)
        ).collect()
    }
    assert actual == {
        subset: 5 + (subset == (1, 2))
        for size in range(2, 7)
        for subset in combinations(bundle, size)
    }


def extract_clusters(labeled_df):
    clusters = defaultdict(set)
    for row in labeled_df.collect():
        clusters[row.group_id].add(row.customer_id)
    return sorted(sorted(cluster) for cluster in clusters.values() if len(cluster) > 1)


def test_accounts_link_transitively_but_not_on_blank_values(spark):
    rows = [
        (1, "Ann@shop.example ", None, None),
        (2, " ann@SHOP.example", "1 Elm Row", 10),
        (3, None, "1 ELM ROW", 10),
        (4, " ", "1 Elm Row", 11),
        (5, " ", "1 Elm Row", None),
        (6, "é@shop.example", "1 Elm Row", None),
        (7, "É@shop.example", "ann@shop.example", 10),
    ]
    columns = ["customer_id", "customer_email", "customer_street", "customer_zipcode"]
    assert extract_clusters(
        find_linked_accounts(
            make_staging_df(spark, *(dict(zip(columns, row)) for row in rows))
        )
    ) == [[1, 2, 3]]


def make_customers_df(spark, rows):
    columns = [
        "customer_id",
        "customer_fname",
        "customer_lname",
        "customer_street",
        "customer_zipcode",
    ]
    return make_staging_df(spark, *(dict(zip(columns, row)) for row in rows))


def test_fuzzy_matching_allows_spelling_variants_but_requires_both_name_and_address(
    spark,
):
    # The typos and encoding errors in these rows are intentional.
    rows = [
        (1, "Zoé", "Marlowe", "12 Tanner Quay", 500),
        (2, " ZOE\u0301", "marlowe\u00a0", "12, Tanner-Quay", 500),
        (3, "Zo\ufffd", "Marlowe", "12 Taner Quay", 500),
        (4, "Zoe", "Malrowe", "Tanner Qauy 12", 500),
        (5, "Hugo", "Marlowe", "12 Tanner Quay", 500),
        (6, "Zoé", "Marlowe", "13 Tanner Quay", 500),
        (7, "Zoé", "Marlowe", "12 Tanner Quay", 501),
        (8, "Zoé", "Marlowe", "12 Cooper Yard", 500),
        (9, None, "Marlowe", "12 Tanner Quay", 500),
        (10, "", "Marlowe", "12 Tanner Quay", 500),
        (11, "Zoé", "Marlowe", "12 Tanner Quay", None),
        (None, "Zoé", "Marlowe", "12 Tanner Quay", 500),
    ]
    matched_df = find_similar_accounts(make_customers_df(spark, rows * 2))
    assert matched_df.count() == 11
    assert extract_clusters(matched_df) == [[1, 2, 3, 4]]


def test_fuzzy_matching_allows_mojibake_abbreviations_and_swapped_names_but_not_similar_short_names(
    spark,
):
    # The typos and encoding errors in these rows are intentional.
    rows = [
        (1, "Zoé", "Müller", "3 Mill Street", 500),
        (2, "ZoÃ©", "MÃ¼ller", "3 Mill Street", 500),
        (3, "Zo\ufffd", "M\ufffdller", "3 Mill Street", 500),
        (4, "Müller", "Zoé", "3 Mill St", 500),
        (5, "Dan", "Reed", "3 Mill Street", 500),
        (6, "Ann", "Reed", "3 Mill Street", 500),
        (7, "Jan", "Reed", "3 Mill Street", 500),
        (8, "Dna", "Reed", "3 Mill St.", 500),
        (9, "Ñico", "李", "3 Mill Street", 500),
        (10, "Ã‘ico", "李", "3 Mill Street", 500),
        (11, "Ñico", "王", "3 Mill Street", 500),
    ]
    assert extract_clusters(find_similar_accounts(make_customers_df(spark, rows))) == [
        [1, 2, 3, 4],
        [5, 8],
        [9, 10],
    ]


def test_fuzzy_matching_precision_and_recall_against_manual_reviews(spark, large_dir):
    groups = {
        row.customer_id: row.group_id
        for row in queries.customer_fuzzy_matching(spark, large_dir).collect()
    }
    reviews_df = (
        DataFolder(spark, large_dir)
        .read("account_reviews")
        .select("customer_a", "customer_b", "same_person")
    )
    confusion = Counter(
        (label, groups[a] == groups[b])
        for a, b, label in reviews_df.collect()
        if {a, b} <= groups.keys()
    )
    assert confusion[True, True] >= 0.97 * (
        confusion[True, True] + confusion[False, True]
    )
    assert confusion[True, True] >= 0.90 * (
        confusion[True, True] + confusion[True, False]
    )


@pytest.mark.usefixtures("as_if_large")
def test_fuzzy_matching_finds_all_injected_typos_despite_address_skew(spark):
    rng = random.Random(7)

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def add_typo(text):
        pos = rng.randrange(len(text) - 1)
        prefix = text[:pos]
        char = text[pos]
        next_char = text[pos + 1]
        suffix = text[pos + 2 :]
        return (
            prefix
            + rng.choice(
                [next_char, "x" + next_char, next_char + char, char * 2 + next_char]
            )
            + suffix
        )

    originals = [
        (key, make_word(), make_word(), "pickup" if key % 3 == 0 else make_word())
        for key in range(900)
    ]
    duplicates = [
        (key + 1000, first, add_typo(last), add_typo(street))
        for key, first, last, street in originals[:300]
    ]
    rows = [
        (key, first, last, f"1 {street}", 500)
        for key, first, last, street in originals + duplicates
    ]
    assert extract_clusters(find_similar_accounts(make_customers_df(spark, rows))) == [
        [key, key + 1000] for key in range(300)
    ]


def count_shuffled_rows(spark, job_group):
    """Return the total number of shuffle records written by a job group."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


@pytest.mark.parametrize(
    ("per_house", "rows_per_account"),
    [(4, 15), (400, 40)],
    ids=["few neighbours", "crowded"],
)
def test_shuffle_volume_is_bounded_for_shared_addresses(
    spark, request, per_house, rows_per_account
):
    rng = random.Random(8)

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=10))

    rows = [
        (key, make_word(), make_word(), f"{key // per_house} Mill Street", 500)
        for key in range(800)
    ]
    _, first, last, *address = rows[0]
    accounts_df = make_customers_df(
        spark, [*rows, (800, last[1:], first[1:], *address)]
    )
    spark.sparkContext.setJobGroup(request.node.name, "matching")
    try:
        assert extract_clusters(find_similar_accounts(accounts_df)) == [[0, 800]]
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert (
        len(rows)
        < count_shuffled_rows(spark, request.node.name)
        < rows_per_account * len(rows)
    )


@pytest.mark.parametrize("block_spellings", [1, 6])
def test_splitting_oversized_blocks_matches_all_pairs_comparison(
    spark, monkeypatch, block_spellings
):
    rng = random.Random(9)

    # Intentionally inject typos and encoding errors.
    def corrupt_name(name):
        pos = rng.randrange(len(name))
        replacement = rng.choice([name[pos], "", "x", name[pos] * 2, "\ufffd"])
        return rng.choice(
            [
                name[:pos] + replacement + name[pos + 1 :],
                name.replace("é", rng.choice(["", "\ufffd"])),
            ]
        )

    names = [
        ["".join(rng.choices("abcdeéfg", k=rng.randint(1, 8))) for _ in range(2)]
        for _ in range(150)
    ]
    rows = [
        (key, *map(corrupt_name, rng.sample(pair, 2)), "1 Mill Street", 500)
        for key, pair in enumerate(names * 2)
    ]
    monkeypatch.setattr(matching, "MAX_BLOCK_SPELLINGS", len(rows))
    expected = extract_clusters(find_similar_accounts(make_customers_df(spark, rows)))
    monkeypatch.setattr(matching, "MAX_BLOCK_SPELLINGS", block_spellings)
    assert len(expected) > 50
    assert (
        extract_clusters(find_similar_accounts(make_customers_df(spark, rows)))
        == expected
    )
