"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from starhaul.llm.frames import materialize
from starhaul.llm.queries import read_table
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    check_passthrough_and_collect,
    generate_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BANNER = "Welcome to the best site on the web."
CLEAN, TOXIC = range(60), range(100, 115)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with a test case for each stage and return its rows and directory. The toxic word is synthetic."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 14)
    texts = {doc_id: f"{BANNER}\n{generate_text(rng, 100)}" for doc_id in CLEAN}
    texts |= {
        doc_id: f"{generate_text(rng, 30)} grubnik {generate_text(rng, 30)}"
        for doc_id in TOXIC
    }
    texts |= {
        200: BANNER,
        201: texts[0],
        202: f"{texts[1]} Again.",
        203: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    texts |= {300: generate_text(rng, 50_000)}
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    rows += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return rows, str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    rows, data_dir = corpus
    documents_df = make_documents_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS score", "7 AS clean_text", "7 AS n_words"
    )
    expected_dtypes = documents_df.dtypes
    id_counts = Counter(row[0] for row in rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        retained_rows = check_passthrough_and_collect(documents_df)
        dropped_ids.append(
            sorted(
                (
                    id_counts
                    - (id_counts := Counter(row.doc_id for row in retained_rows))
                ).elements()
            )
        )
        assert documents_df.dtypes == expected_dtypes
    assert dropped_ids == [list(TOXIC), [200], [201, 202, 904], [203]]
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text)
        for row in retained_rows
        if row.source
    )

    tokenized_rows = corpus_pipeline.tokenize(spark, documents_df, data_dir).collect()
    assert Counter(row.doc_id for row in tokenized_rows) == id_counts
    assert all(
        row.round_trips and (row.n_tokens == 0) == (row.doc_id in (900, 901))
        for row in tokenized_rows
    )


@pytest.mark.parametrize("sources", [1, 4])
def test_keeps_first_document_of_each_skewed_duplicate_cluster(
    spark, corpus, tmp_path, sources
):
    rng = random.Random(12)
    exact_duplicate = generate_text(rng, 20)
    near_duplicate = generate_text(rng, 150)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(1000, 1040)} | {
        2000: exact_duplicate,
        3000: near_duplicate,
    }
    pages = {
        doc_id: f"{BANNER}\n{text}" if doc_id < 2000 else text
        for doc_id, text in texts.items()
    }
    pages |= dict.fromkeys(range(2001, 2040), exact_duplicate) | {
        doc_id: f"{near_duplicate}\nCopy {doc_id}." for doc_id in range(3001, 3040)
    }

    def make_corpus_df(texts_by_id):
        rows = [
            (doc_id, text, "en", f"site {doc_id % sources}", len(text))
            for doc_id, text in texts_by_id.items()
        ]
        return make_df(spark, DOCUMENTS_SCHEMA, rows)

    make_corpus_df(pages).write.parquet(f"{tmp_path}/documents.parquet")
    for table_name in ("labels", "benchmark"):
        read_table(spark, corpus[1], table_name).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    expected = corpus_pipeline.tokenize(
        spark, make_corpus_df(texts), str(tmp_path)
    ).collect()
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    assert sorted(actual) == sorted(expected)


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus[1], table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
