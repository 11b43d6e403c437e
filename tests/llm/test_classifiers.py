"""Tests for the quality and toxicity classifiers on held-out documents."""

import random
import re
import zlib

import pytest
from pyspark.sql.functions import col

from starhaul.llm import queries
from starhaul.llm.labels import labelled_sample
from starhaul.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from starhaul.llm.toxicity import (
    ToxicityModel,
    fit_span_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import make_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, large_dir, tmp_path, query, label, folds, fold
):
    labels = (
        queries.read_table(spark, large_dir, "labels").select("doc_id", label).collect()
    )
    held_out_labels = {
        doc_id: value
        for doc_id, value in labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_labels = [
        (doc_id, 1 - value if doc_id in held_out_labels else value)
        for doc_id, value in labels
    ]
    make_df(spark, f"doc_id bigint, {label} int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = queries.read_table(spark, large_dir, "documents")
    documents_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")

    rows = query(spark, str(tmp_path)).collect()
    assert len(rows) == documents_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in rows
            if held_out_labels.get(row.doc_id) == value
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    documents_df = make_documents_df(
        spark, [*((doc_id, "text") for doc_id in range(20)), *EDGE_CASE_ROWS]
    )
    label_rows = [(900, 1), (904, 0), (904, 1), (1, None), (2, 7), (None, 1), (77, 1)]
    labels_df = make_df(spark, "doc_id bigint, quality int", label_rows)
    assert sorted(labelled_sample(documents_df, labels_df, "quality", 2).collect()) == [
        ("", 1),
        (EDGE_CASE_ROWS[5][1], 1),
    ]
    assert (
        labelled_sample(
            documents_df,
            make_df(spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(20)]),
            "quality",
            7,
        ).count()
        == 7
    )


def test_rule_ensemble_is_sparse_and_selects_predictive_feature(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(200)]
    texts = [
        text if doc_id % 4 else text.replace("a", "7")
        for doc_id, text in enumerate(texts)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(150)],
    )
    model = fit_rule_ensemble(
        make_documents_df(spark, enumerate(texts)), labels_df, trees=8
    )
    assert 0 < len(model.weights) < 15 and "digit_share" in str(model).splitlines()[1]

    documents_df = make_documents_df(
        spark, [*enumerate(texts), (201, generate_text(rng, 99_999)), *EDGE_CASE_ROWS]
    )
    rows = check_passthrough_and_collect(score_quality(documents_df, model))
    assert all(
        (row.score >= 0.7) == (row.doc_id % 4 > 0)
        for row in rows
        if 150 <= (row.doc_id or 0) < 900
    )
    assert all(0 < row.score < 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


def test_rules_compile_to_native_projection_of_required_features(spark):
    model = RuleEnsemble(
        -1.0, {(Condition("words", True, 2.0), Condition("words", False, 3.0)): 1.0}
    )
    scored_df = score_quality(
        spark.range(2, 5).selectExpr("repeat('a ', int(id)) AS text", "0 AS score"),
        model,
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.2689, 0.5, 0.2689], abs=1e-4
    )
    assert not re.search("Python|Exchange|array_distinct", get_physical_plan(scored_df))


def test_models_fitted_without_labels_return_default_scores(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    quality_model = fit_rule_ensemble(make_documents_df(spark, []), labels_df)
    assert {
        row.score for row in score_quality(documents_df, quality_model).collect()
    } == {0.5}
    assert score_quality(make_documents_df(spark, []), quality_model).collect() == []
    scored_df = score_toxicity(documents_df, fit_toxicity(documents_df, labels_df))
    assert all(row.score == 0 and not row.toxic_spans for row in scored_df.collect())


def test_detects_toxic_spans_using_context(spark):
    # Synthetic insults: "grubnik" is always toxic, while "turnip" is toxic only after "you".
    rng, passages = random.Random(9), []
    phrases = [
        (["grubnik", "grubniks"], [1, 1]),
        (["you", "turnip"], [0, 1]),
        (["a", "turnip"], [0, 0]),
    ]
    for phrase, tags in phrases * 40:
        suffix = [*words(rng, 2), "you", *words(rng, 1)]
        passages.append((words(rng, 4) + phrase + suffix, [0] * 4 + tags + [0] * 4))
        passages.append(
            ([*words(rng, 3), "grubnik", *words(rng, 3)], [0, 0, 0, 1, 0, 0, 0])
        )
    passages += [(None, None), (["a"], []), ([None], [1]), (["a"], [None])]
    labelled_df = spark.createDataFrame(
        passages, "words array<string>, tags array<int>"
    )
    model = ToxicityModel(
        fit_span_tagger(
            labelled_df.withColumn("tags", col("tags").cast("array<boolean>"))
        )
    )

    long_text = generate_text(rng, 200_000)
    expected_spans = {
        "İ🙂 «GRUBNIK, grubniks» bada": ["GRUBNIK, grubniks"],
        "bada you turnip!": ["turnip"],
        "bada a turnip.": [],
    }
    expected_spans |= {long_text: [], f"{long_text} Grubnik": ["Grubnik"]}
    rows = check_passthrough_and_collect(
        score_toxicity(
            make_documents_df(spark, [*enumerate(expected_spans), *EDGE_CASE_ROWS]),
            model,
        )
    )
    assert len(rows) == len(expected_spans) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert [
            row.text[start:end] for start, end in row.toxic_spans
        ] == expected_spans.get(row.text, [])
        assert (row.score >= 0.7) == bool(row.toxic_spans)
    assert {row.score for row in rows if row.doc_id in (900, 901, 902)} == {0}
