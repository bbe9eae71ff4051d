"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each block with the log-odds of being content, which sets its source
or sink capacity. Smoothness edges connect adjacent and sibling blocks, with weights that decay
with DOM distance. Maximum flow then finds the labelling that best satisfies both terms, so a short
line inside an article is kept and an isolated sentence among menus is dropped.

Training needs no manual labels. Pages with article and boilerplate markup provide weak supervision
for the classifier, which then generalizes to pages without such markup.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from martloom.llm.batches import iter_chunks
from martloom.llm.documents import repartition_if_small, text_or_empty
from martloom.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Block,
    parse_blocks,
    tree_distance,
)
from martloom.llm.min_cut import solve_min_cut
from martloom.operators.sampling import uniform_hash

# Initial weights and regularization target, in order: intercept, block length, link density,
# terminal punctuation, and indicators for paragraph, heading and list item.
PRIOR_WEIGHTS = (-1.4, 0.9, -5.5, 1.2, 0.8, 1.2, 0.0)
_PRIOR_STRENGTH = 0.7
# Number of labelled blocks at which the training data gets half its maximum weight in the loss.
_MIN_TRAINING_BLOCKS = 500
_TRAINING_STEPS = 50

# Log-odds offset per markup zone. Unmarked blocks are penalized only if the page marks an article.
_ZONE_LOG_ODDS = {ARTICLE: 3.5, FURNITURE: -12.0, UNMARKED: -3.0}
_ADJACENT_TIE = 2.4
_SIBLING_TIE = 0.6
_FARTHEST = 12
_CAPACITY_PER_LOG_ODDS = 100

_PARAGRAPH_TAGS = frozenset(["p", "blockquote", "pre"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_SENTENCE_TERMINATORS = tuple('.!?"”»…。！？')

_CHUNK_BYTES = 4 * 1024 * 1024


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` per row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are never truncated. The text is empty if the HTML is null or has no
    content, and blocks tied between the two labels are dropped. Rows are processed independently,
    so null ids and duplicate rows pass through. Extra columns are ignored.
    """
    extract_fn = partial(_extract_batches, tuple(weights))
    return _prepare_pages(pages).mapInArrow(
        extract_fn, "page_id long, url string, text string"
    )


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000
) -> tuple[float, ...]:
    """Fit weights for `extract_main_text` on a hash-based sample of about `sample_pages` pages.

    Features have low cardinality, so only a small histogram is collected to the driver. Returns the
    prior weights unless the sample has both marked article blocks and marked boilerplate blocks.
    """
    sample_fraction = sample_pages / max(pages.count(), 1)
    histogram = (
        _prepare_pages(pages)
        .filter(uniform_hash(0, "blocks", struct("page_id", "url")) < sample_fraction)
        .mapInArrow(
            _count_labeled_blocks,
            "features array<double>, is_content boolean, blocks long",
        )
        .groupBy("features", "is_content")
        .agg(F.sum("blocks"))
        .collect()
    )
    if len({row.is_content for row in histogram}) < 2:
        return PRIOR_WEIGHTS
    features, is_content, counts = map(np.array, zip(*sorted(histogram)))
    sample_weights = counts / (counts.sum() + _MIN_TRAINING_BLOCKS)
    prior = np.array(PRIOR_WEIGHTS)
    # Using an upper bound on the Hessian guarantees that every step decreases the loss.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    weights = prior
    for _ in range(_TRAINING_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - is_content
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the content blocks of a single page, joined with newlines."""
    blocks = parse_blocks(html)
    zones = [block.element.zone for block in blocks]
    zone_offsets = (
        _ZONE_LOG_ODDS if ARTICLE in zones else _ZONE_LOG_ODDS | {UNMARKED: 0.0}
    )
    unary_scores = [
        _log_odds_to_capacity(
            sum(map(mul, weights, _extract_features(block))) + zone_offsets[zone]
        )
        for block, zone in zip(blocks, zones)
    ]
    is_content = solve_min_cut(unary_scores, _smoothness_edges(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _extract_features(block: Block) -> tuple[float, ...]:
    tag = block.element.tag
    return (
        1.0,
        float(min(max(round(math.log2(len(block.text))) - 4, 0), 5)),
        round(block.link_share, 1),
        float(block.text.endswith(_SENTENCE_TERMINATORS)),
        float(tag in _PARAGRAPH_TAGS),
        float(tag in _HEADING_TAGS),
        float(tag == "li"),
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = tree_distance(
                blocks[index - 1].element, block.element, _FARTHEST
            )
            yield index - 1, index, _log_odds_to_capacity(
                _ADJACENT_TIE / max(distance, 2)
            )
        if (sibling := last_child.get(block.element.parent, index)) < index - 1:
            yield sibling, index, _log_odds_to_capacity(_SIBLING_TIE)
        last_child[block.element.parent] = index


def _log_odds_to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _prepare_pages(pages: DataFrame) -> DataFrame:
    return repartition_if_small(pages, "page_id").select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )


def _extract_batches(
    weights: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        articles = [
            extract_page_text(html, weights) for html in chunk["html"].to_pylist()
        ]
        yield chunk.drop_columns("html").append_column(
            "text", pa.array(articles, pa.string())
        )


def _count_labeled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    histogram = Counter(
        (_extract_features(block), block.element.zone == ARTICLE)
        for batch in batches
        for html in batch["html"]
        for block in parse_blocks(html.as_py())
        if block.element.zone != UNMARKED
    )
    if histogram:
        features, is_content = map(list, zip(*histogram))
        yield pa.record_batch(
            {
                "features": features,
                "is_content": is_content,
                "blocks": list(histogram.values()),
            }
        )
