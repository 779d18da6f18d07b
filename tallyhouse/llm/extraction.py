"""Extract the main text of web pages using a conditional random field over their leaf blocks.

A *labelled page* is a row with ``html`` and ``main_blocks``, the texts of its article blocks. These
rows can be annotated manually, weakly labelled from article markup, or generated synthetically.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm.batches import sizes_to_offsets
from tallyhouse.llm.block_features import unpack_feature_bits, extract_block_features
from tallyhouse.llm.corpus import bounded_sample, text_of
from tallyhouse.llm.crf import LinearChainCRF, fit_crf
from tallyhouse.llm.dom import BOILERPLATE_MASK, TRAIT_BITS, Page
from tallyhouse.llm.layouts import labelled_layout
from tallyhouse.sources.scratch import materialize_to_parquet

_LABELLED_PAGE_SCHEMA = "html STRING, main_blocks ARRAY<STRING>"
# Pages with more blocks than this are split into several training chains.
_MAX_BLOCKS_PER_CHAIN = 128


def sample_weakly_labelled_pages(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Sample up to ``max_pages`` pages with exactly one ``<article>`` and label them from markup."""
    article_pages_df = pages.select(text_of("html")).filter(
        "size(split(html, '<article')) = 2"
    )
    return bounded_sample(article_pages_df, "html", max_pages).mapInArrow(
        _label_by_markup, _LABELLED_PAGE_SCHEMA
    )


def generate_synthetic_pages(spark: SparkSession, count: int = 900) -> DataFrame:
    """Generate ``count`` labelled pages, each with a different layout."""
    return spark.range(count).mapInArrow(_generate_page_batches, _LABELLED_PAGE_SCHEMA)


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = 5_000
) -> LinearChainCRF:
    """Fit the CRF on labelled pages, using up to ``max_chains`` chains of at most 128 blocks."""
    chains_df = labelled_pages.select(text_of("html"), "main_blocks").mapInArrow(
        _build_training_chains, "features ARRAY<BIGINT>, labels ARRAY<BIGINT>"
    )
    sample = bounded_sample(
        materialize_to_parquet(chains_df), "features", max_chains
    ).toArrow()
    features, labels = (pc.list_flatten(column).to_numpy() for column in sample.columns)
    chain_offsets = sizes_to_offsets(pc.list_value_length(sample["labels"]).to_numpy())
    return fit_crf(unpack_feature_bits(features), labels, chain_offsets)


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF | None = None
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each input row of ``page_id, url, html``.

    The text consists of the blocks that Viterbi decoding labels as article content, joined with
    single spaces in page order. If no ``model`` is given, one is trained on weakly labelled and
    synthetic pages.

    Pages with null HTML or no article produce empty text. Null ids and URLs are passed through,
    and rows are not deduplicated.
    """
    if model is None:
        labelled_pages = sample_weakly_labelled_pages(pages).union(
            generate_synthetic_pages(pages.sparkSession)
        )
        model = train_extractor(labelled_pages)
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), text_of("html")
    )
    extracted_df = input_df.mapInArrow(
        partial(_extract_text_batches, model), "page_id BIGINT, url STRING, text STRING"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, model: LinearChainCRF) -> str:
    """Return the article text of a single page."""
    page = Page(html)
    labels = model.viterbi(
        (unpack_feature_bits(extract_block_features(page)) @ model.weights).tolist()
    )
    return " ".join(block.text for block in compress(page.blocks, labels))


def _label_by_markup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_main_blocks(html: str) -> list[str]:
        role_mask = TRAIT_BITS["article"] | BOILERPLATE_MASK
        blocks = Page(html).blocks
        return [
            block.text
            for block in blocks
            if block.element.inherited & role_mask == TRAIT_BITS["article"]
        ]

    for batch in batches:
        main_blocks = map(extract_main_blocks, batch["html"].to_pylist())
        yield batch.append_column(
            "main_blocks", pa.array(main_blocks, pa.list_(pa.string()))
        )


def _generate_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, main_blocks = zip(*map(labelled_layout, batch["id"].to_pylist()))
        yield pa.record_batch({"html": pages, "main_blocks": main_blocks})


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels, chain_starts = [], [], []
        for html, main_blocks in zip(*batch.to_pydict().values()):
            page, main_block_texts = Page(html), set(main_blocks or ())
            chain_starts += range(
                len(labels), len(labels) + len(page.blocks), _MAX_BLOCKS_PER_CHAIN
            )
            features += extract_block_features(page)
            labels += [block.text in main_block_texts for block in page.blocks]
        offsets = [*chain_starts, len(labels)]
        columns = [
            pa.ListArray.from_arrays(offsets, np.int64(values))
            for values in (features, labels)
        ]
        yield pa.record_batch(columns, names=["features", "labels"])


def _extract_text_batches(
    model: LinearChainCRF, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        articles = [extract_article_text(html.as_py(), model) for html in batch["html"]]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(articles, pa.string())
        )
