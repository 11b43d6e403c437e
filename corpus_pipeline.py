"""Corpus preprocessing: toxicity filtering, boilerplate removal, deduplication, decontamination and tokenization.

Every stage takes a SparkSession, the previous stage's output, and the data directory containing the labels
and the benchmark. All stages except the last preserve their input columns, regardless of column names.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when, xxhash64

from starhaul.llm.byte_bpe import encode_texts
from starhaul.llm.decontamination import find_benchmark_passages, is_contaminated
from starhaul.llm.frames import scratch_tables, materialize, text_or_empty
from starhaul.llm.line_dedup import remove_boilerplate_lines
from starhaul.llm.near_duplicates import drop_near_duplicates
from starhaul.llm.queries import (
    DECISION_THRESHOLD,
    multilingual_ranks,
    read_table,
    toxicity_model,
)
from starhaul.llm.toxicity import score_toxicity
from starhaul.session import create_session, on_all_cores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the span tagger classifies as toxic. Null and empty texts are kept."""
    scored_df = score_toxicity(_wrap_documents(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter(col("score") < DECISION_THRESHOLD).select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop boilerplate-only documents. Null and empty texts are kept."""
    cleaned_df = remove_boilerplate_lines(_wrap_documents(docs, "source"))
    is_changed = col("n_removed_lines") > 0
    n_chars = when(is_changed, length("clean_text")).otherwise(col("document.n_chars"))
    new_doc = (
        col("document")
        .withField("text", col("clean_text"))
        .withField("n_chars", n_chars)
    )
    return (
        cleaned_df.filter(~is_changed | col("clean_text").rlike(r"\S"))
        .select(new_doc.alias("new"))
        .select("new.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts without words are never treated as duplicates."""
    return drop_near_duplicates(on_all_cores(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    annotated_df = find_benchmark_passages(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter(~is_contaminated()).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether decoding round-trips. Null and empty texts produce no tokens."""
    checksum = xxhash64(text_or_empty("text").cast("binary")).alias("checksum")
    texts_df = on_all_cores(docs).select("doc_id", "text", "lang", "source", checksum)
    return encode_texts(texts_df, multilingual_ranks(), audit=True).select(
        *("doc_id", "lang", "source", "token_ids", "ids_sha256"),
        size("token_ids").cast("long").alias("n_tokens"),
        (xxhash64("decoded") == col("checksum")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token ids."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data).write.parquet(args.output)


def _wrap_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in ``document`` so its output cannot overwrite it."""
    return on_all_cores(docs).select(
        "doc_id", "text", *extra_cols, struct("*").alias("document")
    )


if __name__ == "__main__":
    main()
