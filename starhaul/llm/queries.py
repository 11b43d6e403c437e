"""Queries that run each corpus operator with production settings on the tables in a data directory.

Long outputs are reported as counts and SHA-256 digests, so that two runs can be compared row by row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starhaul.llm.byte_bpe import encode_texts, read_ranks
from starhaul.llm.decontamination import find_benchmark_passages, is_contaminated
from starhaul.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    weakly_label_pages,
)
from starhaul.llm.labels import in_fold
from starhaul.llm.line_dedup import remove_boilerplate_lines
from starhaul.llm.near_duplicates import near_duplicate_groups
from starhaul.llm.quality_classifier import fit_rule_ensemble, score_quality
from starhaul.llm.quality_rules import clean_lines
from starhaul.llm.suffix_dedup import remove_repeated_passages
from starhaul.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starhaul.session import on_all_cores

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7

# (number of folds, fold held out from training)
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxic span tagger on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality with a sparse rule ensemble."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    model = fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)
    return score_quality(_read_texts(spark, data_dir), model).select(
        *_prediction_columns(QUALITY_HOLDOUT)
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes line-level quality filtering."""
    return clean_lines(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching benchmark items."""
    return find_benchmark_passages(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear on more than 0.5% of a source's pages and on at least five of them."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        "source",
        col("clean_text").alias("text"),
        "n_lines",
        "n_removed_lines",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        on_all_cores(pages), fit_extractor(weakly_label_pages(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence, and summarize each document."""
    num_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic spans as ``start-end`` offsets."""
    scored_df = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    offsets = transform(
        "toxic_spans", lambda span: format_string("%d-%d", span.start, span.end)
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_HOLDOUT),
        array_join(offsets, ",").alias("toxic_spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return encode_texts(
        _read_texts(spark, data_dir), multilingual_ranks(), audit=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_all_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _prediction_columns(holdout: tuple[int, int]) -> list[Column]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        col("doc_id"),
        in_fold(*holdout).alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
