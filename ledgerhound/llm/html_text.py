"""Extract the main text of web pages by classifying each block with a decision tree on shallow features.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010):
word count and link density of a block and its neighbours. Three more describe the block's context in the markup.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerhound.llm.columns import with_text_fields
from ledgerhound.llm.html_blocks import FEATURES, extract_block_features
from ledgerhound.llm.html_examples import generate_example_pages
from ledgerhound.llm.samples import collect_examples

MAX_DEPTH, MIN_LEAF_BLOCKS = 7, 8
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BYTES = 32 << 20


class Split(NamedTuple):
    """A decision tree node. Each branch is another node or a boolean leaf, where True means main text."""

    feature: int
    limit: float
    at_most: "Split | bool"
    above: "Split | bool"


BlockTree = Split | bool


def label_blocks(pages: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Build the ``FEATURES`` matrix and block labels from ``(html, main_text)`` pairs.

    A block is labelled True if its text matches a line of ``main_text``.
    """
    rows, labels = [], []
    for html, main_text in pages:
        texts, features = extract_block_features(html)
        main_lines = set(main_text.split("\n"))
        rows += features
        labels += [text in main_lines for text in texts]
    return np.array(rows, float).reshape(-1, len(FEATURES)), np.array(labels, bool)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest Gini impurity of any split on ``values``, and the threshold of that split."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        np.minimum(left_sizes, len(values) - left_sizes) >= MIN_LEAF_BLOCKS
    ]
    if not len(left_sizes):
        return np.inf, 0.0
    left_positives = cum_positives[left_sizes - 1]
    right_positives = cum_positives[-1] - cum_positives[left_sizes - 1]
    impurity = left_positives * (1 - left_positives / left_sizes) + right_positives * (
        1 - right_positives / (len(values) - left_sizes)
    )
    split_index = left_sizes[impurity.argmin()]
    return impurity.min(), float(values[split_index - 1] + values[split_index]) / 2


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int = MAX_DEPTH
) -> BlockTree:
    """Fit a classification tree on labelled blocks. A tied leaf classifies its blocks as main text."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    (impurity, threshold), feature = min(
        (_find_best_split(values, labels), index)
        for index, values in enumerate(features.T)
    )
    if impurity == np.inf:
        return majority_label
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_decision_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def default_tree() -> BlockTree:
    """Fit a tree on the library's small built-in set of labelled pages."""
    return fit_decision_tree(*label_blocks(generate_example_pages()))


def fit_block_tree(
    pages_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> BlockTree:
    """Fit a tree on a bounded sample of pages with ``html`` and ``main_text`` (one line per block) columns."""
    sample = collect_examples(
        pages_df.selectExpr("html AS text", "main_text"),
        "main_text",
        max_pages,
        max_bytes,
    )
    return fit_decision_tree(
        *label_blocks((html.decode("utf-8", "replace"), text) for html, text in sample)
    )


def is_main_text(tree: BlockTree, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.limit else tree.above
    return tree


def main_text(html: str, tree: BlockTree) -> str:
    return "\n".join(
        text
        for text, row in zip(*extract_block_features(html), strict=True)
        if is_main_text(tree, row)
    )


def extract_main_text(pages_df: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Add ``text`` (the main blocks of the full ``html``, one per line) and ``n_chars`` (its length in code points).

    Character references are decoded, and whitespace within a block is collapsed to a single space. Each input row
    produces one output row. Null, empty and boilerplate-only pages produce an empty string, and malformed markup is
    parsed on a best-effort basis.
    """
    tree = default_tree() if tree is None else tree

    def extract_batch(batch: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        texts = (main_text(html.decode("utf-8-sig", "replace"), tree) for html in batch)
        return ((text, len(text)) for text in texts)

    return with_text_fields(
        pages_df, extract_batch, "text string, n_chars long", "html"
    )
