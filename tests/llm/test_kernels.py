"""The array algorithms that run inside tasks, against brute force."""

import itertools
import math
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as some

from starhaul.llm import blocks, chain
from starhaul.llm.blocks import Texts
from starhaul.llm.byte_bpe import SPLIT_CLASSES, SPLIT_PATTERN, split_words
from starhaul.llm.suffix_dedup import longest_previous_factors
from starhaul.llm.wu_manber import Matcher

CHARACTER_CLASSES = blocks.character_classes(*SPLIT_CLASSES)

no_deadline_settings = settings(deadline=None, max_examples=300, database=None)


def text_lists(alphabet):
    return some.lists(some.none() | some.text(alphabet, max_size=25), max_size=5)


def per_text(pieces, bounds):
    return blocks.to_list_array(bounds, pieces.to_arrow().cast(pa.string())).to_pylist()


@no_deadline_settings
@given(text_lists("aBé \n"))
def test_words_never_cross_texts(texts):
    found = (
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:])
        .lower_ascii()
        .words(blocks.byte_class(rb"\S"))
    )
    assert per_text(*found) == [(text or "").lower().split() for text in texts]


@no_deadline_settings
@given(some.lists(some.text("a\x00", max_size=30), max_size=30))
def test_hashes_tell_texts_apart_wherever_they_stand(texts):
    hashes = Texts.of(pa.array(texts * 2, pa.string())).hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(texts))
        == len(set(zip(hashes, texts * 2, strict=True)))
    )


@settings(no_deadline_settings, max_examples=2000)
@given(text_lists("'''  \n \x1c\x85stmdrevlS北1²!🙂́"))
def test_the_split_equals_its_pattern(texts):
    found = split_words(Texts.of(pa.array(texts, pa.string())), CHARACTER_CLASSES)
    assert per_text(*found) == [
        regex.findall(SPLIT_PATTERN, text or "") for text in texts
    ]


@no_deadline_settings
@given(
    some.lists(some.sampled_from([0, 1, 255]), min_size=6, max_size=70),
    some.integers(1, 6),
)
def test_previous_factors_equal_brute_force(values, depth):
    data = bytes(values)
    starts = range(len(values) - depth + 1)
    expected = [
        max(
            (
                len(commonprefix([data[at : at + depth], data[before:]]))
                for before in range(at)
            ),
            default=0,
        )
        for at in starts
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.array(starts), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_the_matcher_finds_every_occurrence(length):
    symbols = np.random.default_rng(length).integers(0, 3, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(
        np.vstack([windows[::700], windows[-1:], np.full((1, length), 7)]), axis=0
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(Matcher.of(patterns).search(symbols)).tolist())
        == expected
    )


def test_the_matcher_skips_blocks_that_no_pattern_holds():
    shifts = Matcher.of(np.arange(10)[None]).shifts
    assert sorted(shifts[shifts < 8]) == list(range(8))


@no_deadline_settings
@given(
    some.lists(
        some.tuples(some.floats(-20, 20), some.sampled_from([0.0, -7.0, 0.5, 9.0])),
        max_size=7,
    )
)
def test_marginals_and_the_best_path_equal_enumeration(positions):
    scores, couplings = np.array(positions).reshape(-1, 2).T
    couplings[:1] = 0

    def total(tags):
        return sum(
            tag * (scores[at] + couplings[at] * tags[at - 1])
            for at, tag in enumerate(tags)
        )

    taggings = list(itertools.product((0, 1), repeat=len(scores)))
    weights = np.array([math.exp(total(tags)) for tags in taggings])
    assert chain.compute_marginals(scores, couplings) == pytest.approx(
        weights @ np.array(taggings) / weights.sum()
    )
    assert total(chain.viterbi(scores, couplings)) == pytest.approx(
        max(map(total, taggings))
    )


def test_a_million_positions_neither_overflow_nor_fade():
    chances = chain.compute_marginals(
        np.tile([400.0, -400.0], 500_000), np.full(1_000_000, 3.0)
    )
    assert chances.round(6).tolist() == [1, 0] * 500_000


def test_fitting_learns_that_a_position_without_evidence_follows_its_neighbours():
    features = pa.array([["yes"], ["unsure"], ["yes"], ["no"], ["unsure"], ["no"]] * 20)
    links = np.array([chain.NO_LINK, 1, 1] * 40)
    tags = np.array([1, 1, 1, 0, 0, 0] * 20, bool)
    model = chain.fit_chain(features, links, tags, 2, 0.1)
    assert (
        chain.viterbi(model.scores(features), model.couplings[links]) == tags.tolist()
    )
    assert model.couplings[chain.NO_LINK] == 0
