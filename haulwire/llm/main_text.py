"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.llm.chunks import apply_in_chunks, map_chunks
from haulwire.llm.corpus import SampleLimit, stored, text_or_empty
from haulwire.llm.crf import Crf, fit_crf
from haulwire.llm.html_blocks import (
    CONTENT_REGION,
    ELSEWHERE,
    Block,
    extract_leaf_blocks,
)
from haulwire.llm.html_layouts import generate_synthetic_pages
from haulwire.sources.tables import create_literal_df

CRAWL_SAMPLE = SampleLimit(rows=200, text_bytes=8 * 1024**2)
TRAINING_SAMPLE = SampleLimit(rows=3000, text_bytes=32 * 1024**2)
SYNTHETIC_PAGE_COUNT = 600


@dataclass(frozen=True)
class MainTextExtractor:
    """Classifies each leaf block of a page as main text or boilerplate."""

    crf: Crf

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text`` (one line per main block of the row's full ``html``) and ``n_chars``, without a shuffle.

        Null pages and pages without main blocks yield an empty string. Each row is processed independently.
        """

        def extract_main_texts(chunk: pa.Array) -> pa.Array:
            return pa.array(map(self.main_text, chunk.to_pylist()), pa.string())

        extracted = pages.withColumn(
            "text", apply_in_chunks(extract_main_texts, text_or_empty("html"), "string")
        )
        return extracted.withColumn("n_chars", F.length("text").cast("bigint"))

    def main_text(self, html: str) -> str:
        """Extract the main text of a single page."""
        blocks = extract_leaf_blocks(html)
        labels = self.crf.decode(
            [block.features for block in blocks], [block.link for block in blocks]
        )
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )


def fit_extractor(
    labelled_pages: DataFrame, sample: SampleLimit = TRAINING_SAMPLE
) -> MainTextExtractor:
    """Train on a ``sample`` of pages with ``html`` and ``main_text`` (one line per main block) columns.

    Pages with a null ``main_text`` are skipped as unlabelled. With no labelled pages, the model never extracts text.
    """
    pages = labelled_pages.where("main_text IS NOT NULL").select(
        text_or_empty("html").alias("text"), "main_text"
    )
    schema = "ticket long, features array<array<string>>, links array<long>, labels array<long>"
    sequences = (
        map_chunks(sample.draw(pages), _build_labelled_sequences, schema)
        .toArrow()
        .sort_by("ticket")
    )
    features, links, labels = (
        sequences[name].combine_chunks() for name in ("features", "links", "labels")
    )
    training_data = (
        features.flatten().to_pylist(),
        links.flatten().to_numpy(),
        labels.flatten().to_numpy(),
    )
    return MainTextExtractor(
        fit_crf(
            *training_data, links.value_lengths().to_numpy(), link_kinds=ELSEWHERE + 1
        )
    )


def build_training_pages(
    pages: DataFrame,
    sample: SampleLimit = CRAWL_SAMPLE,
    layouts: int = SYNTHETIC_PAGE_COUNT,
) -> DataFrame:
    """Build training data for an unlabelled crawl from an auto-labelled ``sample`` and ``layouts`` synthetic pages.

    A page is labelled from its markup if its longest prose is inside an ``article`` element. See
    :mod:`~haulwire.llm.html_layouts` for the synthetic pages that cover other layouts.
    """

    def label_from_markup(chunk: pa.Array) -> pa.Array:
        return pa.array(
            (
                _extract_marked_article(extract_leaf_blocks(html))
                for html in chunk.to_pylist()
            ),
            pa.string(),
        )

    sampled_pages = sample.draw(pages.select(text_or_empty("html").alias("text")))
    auto_labelled_pages = sampled_pages.select(
        "text", apply_in_chunks(label_from_markup, F.col("text"), "string")
    )
    synthetic_pages = create_literal_df(
        pages.sparkSession,
        generate_synthetic_pages(layouts),
        "html string, main_text string",
    )
    return stored(synthetic_pages.union(auto_labelled_pages))


def _extract_marked_article(blocks: list[Block]) -> str | None:
    def is_main(block: Block) -> bool:
        regions = {name for name in block.features if name.startswith("region:")}
        return "in:article" in block.features and (
            regions == {f"region:{CONTENT_REGION}"} or "headline" in block.features
        )

    main_blocks = list(filter(is_main, blocks))
    is_unambiguous = main_blocks and all(
        {"richest:inside", "headed:inside"} & set(block.features)
        for block in main_blocks
    )
    return "\n".join(block.text for block in main_blocks) if is_unambiguous else None


def _build_labelled_sequences(chunk: pa.RecordBatch) -> dict:
    pages = [extract_leaf_blocks(html) for html in chunk["text"].to_pylist()]
    int_list_type = pa.list_(pa.int64())
    return {
        "ticket": chunk["ticket"],
        "features": pa.array(
            [[block.features for block in page] for page in pages],
            pa.list_(pa.list_(pa.string())),
        ),
        "links": pa.array(
            [[block.link for block in page] for page in pages], int_list_type
        ),
        "labels": pa.array(
            map(_align_labels, pages, chunk["main_text"].to_pylist()), int_list_type
        ),
    }


def _align_labels(blocks: list[Block], main_text: str) -> np.ndarray:
    """Label the blocks that match lines of ``main_text``.

    The longest runs are matched first, so that a menu entry identical to an article line is not mislabelled.
    """
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = np.zeros(len(blocks), np.int64)
    for start, _, length in SequenceMatcher(
        None, [block.text for block in blocks], lines
    ).get_matching_blocks():
        labels[start : start + length] = 1
    return labels
