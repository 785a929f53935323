"""Extracts the main text of web pages.

The method is that of Kohlschütter et al., "Boilerplate Detection Using Shallow Text Features" (2010). Each page is
parsed into a flat list of text blocks. A decision tree classifies each block as main text or boilerplate from the word
count and link density of the block and its two neighbours. This implementation adds features from the enclosing markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, xxhash64

from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from feeproof.llm.html_blocks import FEATURES, parse_blocks, extract_block_features
from feeproof.llm.html_examples import generate_labelled_pages

MAX_DEPTH = 8
MIN_LEAF_BLOCKS = 5
MAX_TRAINING_BLOCKS = 200_000


class Split(NamedTuple):
    """An internal decision tree node. Leaves are plain booleans: True for main text, False for boilerplate."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def train(
    labelled_pages: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Split | bool:
    """Train a decision tree on labelled pages. A block of `html` is a positive example if it is a line of `main_text`.

    At most `max_blocks` blocks are sampled, by hash. With no training blocks, the tree keeps every block.
    """

    @arrow_udf("array<array<double>>")
    def examples_udf(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        pairs = zip(pages.to_pylist(), main_texts.to_pylist())
        return pa.array(
            [_build_training_examples([pair]).tolist() for pair in pairs],
            pa.list_(pa.list_(pa.float64())),
        )

    blocks = labelled_pages.select(
        xxhash64("html").alias("page"),
        posexplode(examples_udf(null_as_empty("html"), null_as_empty("main_text"))),
    )
    sample = (
        blocks.orderBy(xxhash64("page", "pos"))
        .limit(max_blocks)
        .select("col")
        .toArrow()
    )
    return _grow_tree(
        sample["col"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES) + 1),
        MAX_DEPTH,
    )


def default_tree() -> Split | bool:
    """Return a decision tree trained on the library's small built-in set of labelled pages."""
    return _grow_tree(_build_training_examples(generate_labelled_pages()), MAX_DEPTH)


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add or replace the `text` column with the newline-joined main text blocks of each row's full `html`.

    Pages that are null, empty or all boilerplate yield an empty string. Malformed HTML is parsed best-effort, in linear
    time. Pages are processed independently, so identical pages yield identical text. Empty input yields no rows.
    """
    tree = default_tree() if tree is None else tree

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in batch], pa.string())

    return restore_passthrough_columns(
        alias_passthrough_columns(pages, "html").withColumn(
            "text", main_text_udf(null_as_empty("html"))
        ),
        pages,
        "text",
    )


def main_text(page: str, tree: Split | bool) -> str:
    """Return the main text of a single HTML page."""
    blocks = parse_blocks(page)
    return "\n".join(
        block.text
        for block, features in zip(blocks, extract_block_features(blocks))
        if _predict_main_text(tree, features)
    )


def _predict_main_text(node: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(node, bool):
        node = node.low if features[node.feature] <= node.threshold else node.high
    return node


def _build_training_examples(pages: Iterable[tuple[str, str]]) -> np.ndarray:
    """Return a matrix with one row per block: its features followed by its label (1 for main text)."""
    rows = []
    for page, text in pages:
        blocks, main_lines = parse_blocks(page), set(text.split("\n"))
        rows += [
            (*features, block.text in main_lines)
            for block, features in zip(blocks, extract_block_features(blocks))
        ]
    return np.array(rows, float).reshape(-1, len(FEATURES) + 1)


def _grow_tree(examples: np.ndarray, max_depth: int) -> Split | bool:
    """Split recursively to minimize Gini impurity. Tied splits use the first feature; tied leaves predict main text."""
    n_examples = len(examples)
    n_positive = examples[:, -1].sum()
    best_split = None
    best_impurity = n_positive * (n_examples - n_positive) / max(n_examples, 1)
    if max_depth and best_impurity and n_examples >= 2 * MIN_LEAF_BLOCKS:
        n_low = np.arange(MIN_LEAF_BLOCKS, n_examples - MIN_LEAF_BLOCKS + 1)
        for feature in range(len(FEATURES)):
            values, labels = examples[np.argsort(examples[:, feature])][
                :, [feature, -1]
            ].T
            n_low_positive = labels.cumsum()[n_low - 1]
            impurity = n_low_positive * (1 - n_low_positive / n_low) + (
                n_positive - n_low_positive
            ) * (1 - (n_positive - n_low_positive) / (n_examples - n_low))
            impurity[values[n_low - 1] == values[n_low]] = np.inf
            if impurity.min() < best_impurity:
                split_index = n_low[impurity.argmin()]
                best_split = (
                    feature,
                    float(values[split_index - 1 : split_index + 1].mean()),
                )
                best_impurity = impurity.min()
    if best_split is None:
        return bool(2 * n_positive >= n_examples)
    is_low = examples[:, best_split[0]] <= best_split[1]
    low = _grow_tree(examples[is_low], max_depth - 1)
    high = _grow_tree(examples[~is_low], max_depth - 1)
    return low if low is high else Split(*best_split, low, high)
