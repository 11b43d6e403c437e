"""Tests for near-duplicate pairs and clusters against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from starhaul.llm import jaccard_join, queries
from starhaul.llm.near_duplicates import near_duplicate_groups, near_duplicate_links
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words


def build_shingle_sets(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + shingle_size])
                for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    return shingle_sets


def find_similar_pairs(shingle_sets, percent):
    for (left_index, left), (right_index, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield left_index, right_index


def compute_expected_links(rows, shingle_size, percent):
    shingle_sets = build_shingle_sets(rows, shingle_size)
    canonical_ids = [
        (
            min(
                other_id
                for (other_id, _), other_shingles in zip(
                    rows, shingle_sets, strict=True
                )
                if other_shingles == shingles
            )
            if shingles
            else doc_id
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]
    pairs, link_counts = set(), [0] * len(rows)
    for left_index, right_index in find_similar_pairs(shingle_sets, percent):
        left = shingle_sets[left_index]
        right = shingle_sets[right_index]
        link_counts[left_index] += 1
        link_counts[right_index] += 1
        if left != right:
            overlap = len(left & right)
            pairs.add(
                (
                    *sorted((canonical_ids[left_index], canonical_ids[right_index])),
                    overlap,
                    overlap / len(left | right),
                )
            )
    return list(pairs), list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            canonical_ids,
            link_counts,
            strict=True,
        )
    )


def compute_expected_clusters(rows, shingle_size=5, percent=80):
    shingle_sets = build_shingle_sets(rows, shingle_size)
    clusters = [{index} for index in range(len(rows))]
    for left_index, right_index in find_similar_pairs(shingle_sets, percent):
        merged_cluster = clusters[left_index] | clusters[right_index]
        for member in merged_cluster:
            clusters[member] = merged_cluster
    return [
        (
            doc_id,
            len(shingles),
            min(rows[member][0] for member in cluster),
            len(cluster),
        )
        for (doc_id, _), shingles, cluster in zip(
            rows, shingle_sets, clusters, strict=True
        )
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited_tokens = list(tokens)
    for word in words(rng, num_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = word
    return edited_tokens


@pytest.mark.usefixtures("as_if_large")
def test_handles_transitive_matches_large_clusters_threshold_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    rng = random.Random(2)
    base_words = words(rng, 200)
    passage = words(rng, 80)
    tie_words = words(rng, 15)
    long_document = words(rng, 40_000)
    edit_chain = [words(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(7)) for _ in range(120)
    ] + edit_chain
    texts += [words(rng, rng.randrange(1, 25)) + passage for _ in range(60)]
    texts += [
        tie_words[:14],
        tie_words[:12],
        tie_words[:10],
        tie_words[:4],
        tie_words[:4],
        tie_words[:3],
        long_document,
        apply_random_edits(rng, long_document, 99),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts), -3),
        (800, "ONE\t"),
        (801, "ÉÉ"),
        (802, "éé"),
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] is not None]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).collect(),
        compute_expected_clusters(rows),
    )


@pytest.mark.parametrize(
    "max_light_size", [0, 9, 99], ids=["all heavy", "mixed", "all light"]
)
def test_clusters_are_independent_of_size_boundary(spark, max_light_size):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(18), rng.randint(1, 13)))))
        for doc_id in range(400)
    ]
    expected = compute_expected_clusters(rows, 1, 70)
    assert 100 < len({row[2] for row in expected}) < 350
    assert_same_rows(
        near_duplicate_groups(
            make_documents_df(spark, rows), 1, 70, max_light_size
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "max_light_size", [0, 9, 99], ids=["all heavy", "mixed", "all light"]
)
def test_finds_all_links_between_distinct_texts(spark, max_light_size):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(15), rng.randint(1, 14)))))
        for doc_id in range(400)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] is not None]
    expected_pairs, expected_members = compute_expected_links(rows, 1, 70)
    assert len(expected_pairs) > 1000 and any(
        similarity == 0.7 for *_, similarity in expected_pairs
    )
    actual = near_duplicate_links(make_documents_df(spark, rows), 1, 70, max_light_size)
    assert_same_rows(actual.pairs.collect(), expected_pairs)
    assert_same_rows(actual.members.collect(), expected_members)


def test_empty_input_returns_no_links(spark):
    assert [
        df.collect() for df in near_duplicate_links(make_documents_df(spark, []))
    ] == [[], []]


def test_links_sets_with_single_element_overlap(spark):
    rows = [(1, "a"), (2, "a b"), (3, "c d e"), (4, "c")]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows), 1, 50, 99).collect(),
        compute_expected_clusters(rows, 1, 50),
    )


def test_size_boundary_is_chosen_by_cost(spark):
    def choose_boundary(*rows):
        return jaccard_join.choose_size_boundary(
            make_df(spark, "size bigint, scan_cost bigint, subset_cost bigint", rows)
        )

    assert choose_boundary((3, 5, 6), (7, 90, 9), (500, 40, 900)) == 8
    assert choose_boundary((3, 5, 6)) == choose_boundary() == 0


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).collect(),
        compute_expected_clusters(rows),
    )
