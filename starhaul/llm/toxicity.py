"""Toxic span tagging and document scoring with a word-level conditional random field (CRF).

The tagger is trained on passages with word-level labels. When only document-level labels are available,
:func:`label_words` derives weakly labelled passages from them.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    desc,
    exp,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    when,
    xxhash64,
)

from starhaul.functions.columns import make_struct
from starhaul.llm import blocks
from starhaul.llm.blocks import Texts, blockwise_udf
from starhaul.llm.chain import (
    NO_LINK,
    ChainModel,
    fit_chain,
    compute_marginals,
    minimize_lbfgs,
)
from starhaul.llm.frames import (
    Scratch,
    broadcast,
    scratch_tables,
    text_or_empty,
    with_struct_fields,
)
from starhaul.llm.labels import labelled_sample
from starhaul.session import on_all_cores

PASSAGE_WORDS = 16

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_PREFIX_LENGTHS = (3, 4, 5, 7)
_NEXT_WORD = 1

# Limit on the cues and toxic words collected to the driver; the highest-ranked ones are kept.
_MAX_WORDS = 100_000

# A word's probability must exceed the first value to be summed into the evidence, and is clipped at the second.
_DOUBTFUL, _MOST_CERTAIN = 0.1, 1 - 1e-6


class ToxicityModel(NamedTuple):
    """A span tagger and the logistic calibration weights that map its evidence to a document score.

    The weights apply to the intercept, the log evidence and the log word count.
    """

    tagger: ChainModel
    calibration: tuple[float, float, float] = (1.0, 2.0, 0.0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` of the ``documents`` (doc_id, text) labelled 0 or 1 in ``labels``.

    The tagger is fitted on word labels from :func:`label_words`, and its evidence is calibrated against the
    document labels. If no word discriminates between the classes, every text scores 0.
    """
    sample = labelled_sample(documents, labels, label_column, max_rows)
    with scratch_tables(documents.sparkSession) as scratch:
        tagger = fit_span_tagger(label_words(on_all_cores(sample), scratch))
    tagged = _with_evidence(on_all_cores(sample), tagger)
    examples = tagged.select("label", *_calibration_features()).toArrow()
    matrix = np.column_stack([values.to_numpy() for values in examples.columns])
    matrix = matrix[np.lexsort(matrix.T)]
    return ToxicityModel(tagger, _fit_logistic_weights(matrix[:, 1:], matrix[:, 0]))


def label_words(
    sample: DataFrame, scratch: Scratch, min_precision: float = 0.75
) -> DataFrame:
    """Derive ``(words, tags)`` passages from ``(text, label)`` rows.

    In a toxic document, a word is tagged if it or one of its prefixes is a cue: its share of occurrences in toxic
    documents is at least ``min_precision`` and statistically significant. Nothing is tagged in a clean document.
    """
    char_classes = broadcast(
        sample.sparkSession, blocks.character_classes(_WORD_CHARACTER)
    )

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        tokens = _Words.of(texts, char_classes.value)
        return [blocks.to_list_array(tokens.per_text, tokens.words)]

    words = blockwise_udf(tokenize, "words array<string>")("text")["words"]
    cues = _select_significant_cues(
        scratch(_count_word_evidence(sample.select("label", words.alias("words")))),
        min_precision,
    )
    schema = "passages array<struct<words: array<string>, tags: array<boolean>>>"
    passages_udf = blockwise_udf(
        lambda texts, labels: [
            _build_tagged_passages(_Words.of(texts, char_classes.value), labels, cues)
        ],
        schema,
    )
    return scratch(sample.select(inline(passages_udf("text", "label")["passages"])))


def fit_span_tagger(
    passages: DataFrame, max_passages: int = 12_000, penalty: float = 0.3
) -> ChainModel:
    """Fit the tagger on at most ``max_passages`` rows of ``(words, tags)``, sampled by hash.

    Half of the passages contain a word that is tagged toxic somewhere, though not necessarily in that passage, so
    the tagger learns how predictive each word is. Words must be lowercase. Rows with nulls or mismatched array
    lengths are dropped.
    """
    is_valid = "size(words) > 0 AND size(array_compact(words)) = size(tags) AND size(array_compact(tags)) = size(words)"
    valid_passages = passages.select("words", "tags").filter(is_valid)
    word_tags = valid_passages.filter("array_contains(tags, true)").selectExpr(
        "inline(arrays_zip(words, tags)) AS (word, tag)"
    )
    top_words = (
        word_tags.filter("tag")
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(_MAX_WORDS)
    )
    toxic_words = top_words.toArrow()["word"].combine_chunks()
    if not len(toxic_words):
        return ChainModel(pa.array(["bias"]), np.array([-np.inf]), np.zeros(2))

    has_toxic_word = blockwise_udf(
        lambda word_lists: [_contains_any(word_lists, toxic_words)], "holds boolean"
    )("words")["holds"]
    strata = (
        valid_passages.filter(condition).orderBy(xxhash64("words", "tags"))
        for condition in (has_toxic_word, ~has_toxic_word)
    )
    return _fit_tagger(
        pa.concat_tables(
            stratum.limit(max_passages // 2).toArrow() for stratum in strata
        ),
        penalty,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxic_spans``, ``n_words``, ``evidence`` and ``score``.

    A span is a run of words whose toxic marginals exceed 0.5, given in code points, end exclusive. The evidence is
    the negative log probability, computed from the marginals, that no word above the ``_DOUBTFUL`` threshold is
    toxic. If no word exceeds it, only the most probable one counts, so low probabilities do not accumulate over a
    long text. Null text or text without words scores 0. Rows are scored independently, so duplicate rows get the
    same result.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(
            model.calibration, _calibration_features(), strict=True
        )
    )
    score = when(col("evidence") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return with_struct_fields(
        _with_evidence(documents, model.tagger, text_column), make_struct(score=score)
    )


def _with_evidence(
    documents: DataFrame, tagger: ChainModel, text_column: str = "text"
) -> DataFrame:
    broadcast_args = broadcast(
        documents.sparkSession, (tagger, blocks.character_classes(_WORD_CHARACTER))
    )
    schema = "toxic_spans array<struct<start: long, end: long>>, n_words long, evidence double"
    return with_struct_fields(
        documents,
        blockwise_udf(lambda texts: _tagged(texts, *broadcast_args.value), schema)(
            text_or_empty(text_column)
        ),
    )


def _calibration_features() -> list[Column]:
    return [lit(1.0), log(col("evidence") + _DOUBTFUL), log1p("n_words")]


def _fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> tuple[float, ...]:
    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        residuals = np.exp(-np.logaddexp(0, -log_odds)) - labels
        loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels
        return (
            loss + penalty / 2 * weights @ weights,
            residuals @ features + penalty * weights,
        )

    return tuple(
        minimize_lbfgs(
            loss_and_gradient, np.zeros(features.shape[1]), tolerance=1e-8
        ).tolist()
    )


def _fit_tagger(passages: pa.Table, penalty: float) -> ChainModel:
    words, bounds = blocks.flatten_lists(passages["words"].combine_chunks())
    tags, _ = blocks.flatten_lists(passages["tags"].combine_chunks())
    links = _links(bounds)
    previous_words = words.take(
        pa.array(np.arange(len(words)) - 1, mask=links == NO_LINK)
    ).fill_null("")
    features = _zip_columns([*_word_features(words), _context_feature(previous_words)])
    return fit_chain(features, links, tags.to_numpy(zero_copy_only=False), 2, penalty)


class _Words(NamedTuple):
    """The lowercased words of a block. Word starts, word ends and text bounds are code point offsets."""

    words: pa.Array
    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, char_classes: np.ndarray) -> "_Words":
        texts = Texts.of(pc.utf8_lower(column))
        code_points, offsets = texts.characters()
        bounds = np.searchsorted(offsets, texts.bounds)
        starts, ends = blocks.find_runs(
            char_classes.take(code_points).view(bool), bounds
        )
        words_and_gaps = Texts(
            texts.data, offsets[np.append(np.column_stack((starts, ends)), -1)]
        ).to_arrow()
        words = (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .view(pa.large_string())
            .cast(pa.string())
        )
        return cls(words, np.searchsorted(starts, bounds), starts, ends, bounds)


def _count_word_evidence(documents: DataFrame) -> DataFrame:
    """Count, per word, the clean documents that contain it and its independent occurrences in toxic documents.

    Duplicates of a toxic document would inflate the counts of all its rare words. Occurrences between the same two
    neighbours therefore count once, as do all occurrences within one document.
    """
    document_words = documents.select(
        "label", explode(array_distinct("words")).alias("word")
    )
    document_counts = document_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    toxic_occurrences = documents.filter("label = 1").select(
        "words", posexplode("words").alias("at", "word")
    )
    context_hash = xxhash64(get("words", col("at") - 1), get("words", col("at") + 1))
    context_counts = toxic_occurrences.groupBy("word").agg(
        count_distinct(context_hash).alias("contexts")
    )
    return document_counts.join(context_counts, "word", "left").withColumn(
        "sightings", least("toxic", "contexts")
    )


def _select_significant_cues(evidence: DataFrame, min_precision: float) -> pa.Array:
    """Return the cues whose toxic rate is significant after a Bonferroni-style correction for vocabulary size."""
    vocab_size, toxic_count, clean_count = evidence.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_count or not clean_count:
        return pa.array([], pa.string())
    prefix_exprs = (
        f"'prefix{size}=' || left(word, {size})" for size in _PREFIX_LENGTHS
    )
    cues = evidence.selectExpr(
        f"explode(array('word=' || word, {', '.join(prefix_exprs)})) AS cue",
        "sightings",
        "clean",
    )
    cue_counts = cues.groupBy("cue").agg(
        F.sum("sightings").alias("sightings"), F.sum("clean").alias("clean")
    )
    base_rate = toxic_count / (toxic_count + clean_count)
    total = col("sightings") + col("clean")

    def log_likelihood_ratio_term(count: Column, expected_rate: float) -> Column:
        return when(count > 0, count * log(count / total / expected_rate)).otherwise(
            0.0
        )

    # By the Chernoff bound, the probability of reaching this rate by chance is below exp(-log_likelihood_ratio).
    log_likelihood_ratio = log_likelihood_ratio_term(
        col("sightings"), base_rate
    ) + log_likelihood_ratio_term(col("clean"), 1 - base_rate)
    is_significant = (col("sightings") >= max(min_precision, base_rate) * total) & (
        log_likelihood_ratio >= math.log(vocab_size)
    )
    top_cues = (
        cue_counts.filter(is_significant)
        .orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(_MAX_WORDS)
    )
    return top_cues.toArrow()["cue"].combine_chunks()


def _build_tagged_passages(
    tokens: _Words, labels: pa.Array, cues: pa.Array
) -> pa.Array:
    candidate_indices = np.flatnonzero(
        labels.to_numpy()[blocks.segment_ids(tokens.per_text)]
    )
    tags = np.zeros(len(tokens.words), bool)
    for feature in _cue_features(tokens.words.take(candidate_indices)):
        tags[candidate_indices] |= pc.is_in(feature, cues).to_numpy(
            zero_copy_only=False
        )
    passage_counts = -(-np.diff(tokens.per_text) // PASSAGE_WORDS)
    starts = np.repeat(
        tokens.per_text[:-1], passage_counts
    ) + PASSAGE_WORDS * blocks.concat_ranges(0 * passage_counts, passage_counts)
    columns = [
        blocks.to_list_array(np.append(starts, len(tags)), values)
        for values in (tokens.words, tags)
    ]
    return blocks.to_list_array(
        blocks.lengths_to_offsets(passage_counts),
        pa.StructArray.from_arrays(columns, ["words", "tags"]),
    )


def _contains_any(word_lists: pa.Array, value_set: pa.Array) -> np.ndarray:
    words, bounds = blocks.flatten_lists(word_lists)
    return (
        np.diff(
            blocks.lengths_to_offsets(
                pc.is_in(words, value_set).to_numpy(zero_copy_only=False)
            )[bounds]
        )
        > 0
    )


def _format_feature(name: str, values: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(name, values, "=")


def _cue_features(words: pa.Array) -> list[pa.Array]:
    """Return word and prefix features. The prefixes generalize to unseen word forms."""
    prefixes = (
        _format_feature(f"prefix{size}", pc.utf8_slice_codeunits(words, 0, size))
        for size in _PREFIX_LENGTHS
    )
    return [_format_feature("word", words), *prefixes]


def _word_features(words: pa.Array) -> list[pa.Array]:
    return [pa.repeat("bias", len(words)), *_cue_features(words)]


def _context_feature(previous_words: pa.Array) -> pa.Array:
    return _format_feature("after", previous_words)


def _zip_columns(columns: list[pa.Array]) -> pa.Array:
    """Zip the columns into a list array with one list of values per row."""
    order = (
        np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    )
    return blocks.to_list_array(
        np.arange(0, len(order) + 1, len(columns)),
        pa.concat_arrays(columns).take(order),
    )


def _links(bounds: np.ndarray) -> np.ndarray:
    links = np.full(bounds[-1] + 1, _NEXT_WORD)
    links[bounds] = NO_LINK
    return links[:-1]


def _tagged(texts: pa.Array, model: ChainModel, char_classes: np.ndarray) -> list:
    tokens = _Words.of(texts, char_classes)
    encoded = tokens.words.dictionary_encode()
    links = _links(tokens.per_text)
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_scores = model.scores(_zip_columns(_word_features(vocab)))[word_ids]
    context_scores = np.roll(
        model.scores(_zip_columns([_context_feature(vocab)]))[word_ids], 1
    ) * (links != NO_LINK)
    marginals = compute_marginals(word_scores + context_scores, model.couplings[links])

    word_evidence = -np.log1p(-np.minimum(marginals, _MOST_CERTAIN))
    text_ids = blocks.segment_ids(tokens.per_text)
    evidence = np.bincount(
        text_ids, word_evidence * (marginals > _DOUBTFUL), len(texts)
    ).astype(float)
    np.maximum.at(evidence, text_ids, word_evidence)
    run_starts, run_ends = blocks.find_runs(marginals > 0.5, tokens.per_text)
    spans = blocks.to_span_lists(
        tokens.starts[run_starts], tokens.ends[run_ends - 1], tokens.text_bounds
    )
    # Round off floating-point noise, which depends on a text's position in its block.
    return [spans, np.diff(tokens.per_text), evidence.round(9)]
