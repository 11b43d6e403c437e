"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Sequence
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, xxhash64

from starhaul.llm.blocks import blockwise_udf
from starhaul.llm.chain import ChainModel, fit_chain, viterbi
from starhaul.llm.frames import materialize, text_or_empty, with_struct_fields
from starhaul.llm.page_blocks import (
    NUM_LINK_TYPES,
    block_features,
    is_declared_main,
    parse_text_blocks,
    block_link_types,
)
from starhaul.llm.page_layouts import generate_synthetic_pages

TEXT_BLOCK_SEPARATOR = "\n\n"

_FEATURE_LIST_TYPE = pa.list_(pa.string())
_LAYOUT_SAMPLE_SIZE = 100


def weakly_label_pages(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 900,
    html_column: str = "html",
) -> DataFrame:
    """Generate weakly labelled ``(html, main_text)`` training rows from an unlabelled crawl.

    Samples up to ``max_pages`` pages by hash and labels those with an ``<article>`` using their markup. Their text
    is then used to generate ``layouts`` additional synthetic pages, whose labels are known by construction.
    """
    sample = (
        pages.select(text_or_empty(html_column).alias("html"))
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    label_udf = blockwise_udf(
        lambda batch: [[_extract_article_text(html) for html in batch.to_pylist()]],
        "main_text string",
    )
    labelled = materialize(
        with_struct_fields(sample, label_udf("html")).filter("main_text != ''")
    )
    texts = (
        labelled.orderBy(xxhash64("html"))
        .select("main_text")
        .limit(_LAYOUT_SAMPLE_SIZE)
        .collect()
    )
    synthetic_pages = generate_synthetic_pages([text for (text,) in texts], layouts)
    return labelled.unionByName(
        pages.sparkSession.createDataFrame(
            synthetic_pages, "html string, main_text string"
        )
    )


def fit_extractor(
    labelled: DataFrame, max_pages: int = 2_000, penalty: float = 1.0
) -> ChainModel:
    """Fit the CRF tagger on at most ``max_pages`` rows of ``(html, main_text)``, sampled by hash.

    A block is labelled as main text if it matches one of the blank-line-separated blocks in ``main_text``.
    Nulls are treated as empty strings.
    """
    pages = labelled.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    sample = pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    featurize_udf = blockwise_udf(
        _build_training_examples,
        "features array<array<string>>, links array<int>, tags array<boolean>",
    )
    examples = sample.select(
        inline(array(featurize_udf("html", "main_text")))
    ).toArrow()
    features, links, tags = (
        values.combine_chunks().flatten() for values in examples.columns
    )
    return fit_chain(
        features,
        links.to_numpy(),
        tags.to_numpy(zero_copy_only=False),
        NUM_LINK_TYPES,
        penalty,
    )


def extract_main_text(
    pages: DataFrame, model: ChainModel, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (the blocks tagged as main text by Viterbi decoding), ``n_blocks`` and ``n_main_blocks``.

    Blocks are joined in page order, separated by a blank line. Character references are decoded, and whitespace
    and ``<br>`` within a block collapse to a single space. Scripts, styles and hidden elements are excluded.

    Malformed HTML is parsed on a best-effort basis. A null or empty page produces an empty string. Each page is
    processed in full and independently, without a shuffle, so duplicate rows get the same result.
    """
    schema = "text string, n_blocks long, n_main_blocks long"
    extract_udf = blockwise_udf(
        lambda batch: _extract_batch(batch.to_pylist(), model), schema
    )
    return with_struct_fields(pages, extract_udf(text_or_empty(html_column)))


def _extract_article_text(html: str) -> str:
    return TEXT_BLOCK_SEPARATOR.join(
        block.text for block in parse_text_blocks(html) if is_declared_main(block)
    )


def _build_training_examples(htmls: pa.Array, main_texts: pa.Array) -> list[list]:
    pages = [parse_text_blocks(html) for html in htmls.to_pylist()]
    targets = [
        {" ".join(part.split()) for part in text.split(TEXT_BLOCK_SEPARATOR)}
        for text in main_texts.to_pylist()
    ]
    tags = [
        [block.text in target for block in page]
        for page, target in zip(pages, targets, strict=True)
    ]
    return [
        [block_features(page) for page in pages],
        [block_link_types(page) for page in pages],
        tags,
    ]


def _extract_batch(htmls: Sequence[str], model: ChainModel) -> list[list]:
    pages = [parse_text_blocks(html) for html in htmls]
    scores = model.scores(
        pa.array(
            [features for page in pages for features in block_features(page)],
            _FEATURE_LIST_TYPE,
        )
    )
    couplings = model.couplings[
        np.array(
            [link_type for page in pages for link_type in block_link_types(page)], int
        )
    ]
    tags = iter(viterbi(scores.tolist(), couplings.tolist()))
    main_blocks = [
        list(compress(page, list(islice(tags, len(page))))) for page in pages
    ]
    texts = [
        TEXT_BLOCK_SEPARATOR.join(block.text for block in blocks)
        for blocks in main_blocks
    ]
    return [
        texts,
        [len(page) for page in pages],
        [len(blocks) for blocks in main_blocks],
    ]
