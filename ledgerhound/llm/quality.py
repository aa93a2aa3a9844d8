"""Document scoring using two fixed rules and calibrated logistic regression on hashed word and character n-grams.

The quality and toxicity classifiers share the same features. Poor quality affects the whole text, so that model uses
all n-grams. Toxicity is concentrated in a few words, so that model uses only the n-grams strongly associated with it.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerhound.llm.arrays import merge_spans, run_starts
from ledgerhound.llm.columns import with_text_fields
from ledgerhound.llm.ngrams import CHUNK_SIZE, code_points, ngram_buckets, ngram_hashes
from ledgerhound.llm.samples import collect_examples, split_train_calibration
from ledgerhound.schemas import SEED

WORD_ORDERS, CHARACTER_ORDERS = (1, 2), (3, 4)
# Word and character n-grams each get 2 ** BUCKET_BITS hash buckets.
BUCKET_BITS = 18
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 8 << 20
EPOCHS, LEARNING_RATE, L2_PENALTY = 4, 0.2, 1e-5
# A toxicity feature must occur in toxic texts this many standard deviations more often than expected by chance.
MIN_TOXIC_EVIDENCE, TOXIC_LEARNING_RATE = 5, 5.0

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_prob double, toxic boolean, toxic_prob double"
)

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds on a document's word count, repeated-word percentage, and quality and toxicity probabilities."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5
    max_toxic_probability: float = 0.5


@dataclass(frozen=True)
class LinearModel:
    """Per-bucket weights and an intercept, scaled so that the logistic function gives calibrated probabilities."""

    weights: np.ndarray
    intercept: float

    def margin(self, features: SparseFeatures) -> float:
        buckets, values = features
        return float(self.weights.take(buckets) @ values) + self.intercept


@dataclass(frozen=True)
class QualityModel:
    good: LinearModel
    toxic: LinearModel


def _logistic(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def _ngram_frequencies(symbols: np.ndarray, orders: Sequence[int]) -> SparseFeatures:
    """Return the non-empty buckets and the square roots of their relative frequencies, which have unit L2 norm."""
    chunks = ngram_buckets(symbols, orders, BUCKET_BITS)
    if len(symbols) > CHUNK_SIZE:
        counts = sum(np.bincount(chunk, minlength=1 << BUCKET_BITS) for chunk in chunks)
        buckets = np.flatnonzero(counts).astype(np.uint32)
        counts = counts[buckets]
    else:
        sorted_buckets = np.sort(next(chunks, symbols))
        starts = np.flatnonzero(run_starts(sorted_buckets))
        buckets = sorted_buckets[starts]
        counts = np.concatenate([starts[1:], [len(sorted_buckets)]]) - starts
    return buckets, np.sqrt(
        counts.astype(np.float32) / np.float32(max(counts.sum(), 1))
    )


def _extract_features(
    word_hashes: np.ndarray, characters: np.ndarray
) -> SparseFeatures:
    word_buckets, word_values = _ngram_frequencies(word_hashes, WORD_ORDERS)
    char_buckets, char_values = _ngram_frequencies(characters, CHARACTER_ORDERS)
    return np.concatenate(
        [word_buckets + (1 << BUCKET_BITS), char_buckets]
    ), np.concatenate([word_values, char_values])


def _train_adagrad(
    examples: list[tuple[SparseFeatures, bool]], learning_rate: float
) -> LinearModel:
    """Train a logistic regression model with AdaGrad."""
    weights = np.zeros(2 << BUCKET_BITS, np.float32)
    grad_sq_sums = np.full(2 << BUCKET_BITS, 1e-4, np.float32)
    n_positive = sum(label for _, label in examples)
    model = LinearModel(
        weights, math.log((n_positive + 1) / (len(examples) - n_positive + 1))
    )
    rng = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            (buckets, values), label = examples[index]
            error = float(_logistic(model.margin((buckets, values)))) - label
            gradient = error * values + L2_PENALTY * weights[buckets]
            grad_sq_sums[buckets] = updated_sums = grad_sq_sums[buckets] + gradient**2
            weights[buckets] -= learning_rate * gradient / np.sqrt(updated_sums)
    return model


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999).

    Returns the identity transform unless both classes are present.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        probs = _logistic(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def _select_positive_features(
    examples: list[tuple[SparseFeatures, bool]],
) -> list[tuple[SparseFeatures, bool]]:
    """Keep only the features that occur mostly in positive examples, at a rate significantly above chance."""
    doc_counts, positive_counts = np.zeros((2, 2 << BUCKET_BITS))
    for (buckets, _), label in examples:
        doc_counts[buckets] += 1
        positive_counts[buckets] += label
    base_rate = sum(label for _, label in examples) / max(len(examples), 1)
    threshold = base_rate * doc_counts + MIN_TOXIC_EVIDENCE * np.sqrt(
        base_rate * (1 - base_rate) * doc_counts
    )
    selected = positive_counts > np.maximum(threshold, doc_counts / 2)
    return [
        ((buckets[selected[buckets]], values[selected[buckets]]), label)
        for (buckets, values), label in examples
    ]


def _fit_calibrated_model(
    examples: list[tuple[SparseFeatures, bool]], screen: bool
) -> LinearModel:
    train_set, calibration_set = split_train_calibration(examples)
    model = (
        _train_adagrad(_select_positive_features(train_set), TOXIC_LEARNING_RATE)
        if screen
        else _train_adagrad(train_set, LEARNING_RATE)
    )
    margins = np.array([model.margin(features) for features, _ in calibration_set])
    slope, shift = platt_scaling(
        margins, np.array([label for _, label in calibration_set], bool)
    )
    return LinearModel(slope * model.weights, slope * model.intercept + shift)


def fit_quality_model(
    examples: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit classifiers on ``text`` for the labels ``quality`` and ``toxic``, each of which is 1, 0 or null.

    Uses at most ``max_rows`` distinct examples and ``max_bytes`` of text, with a fifth held out for calibration.
    Rows without text and null labels are ignored. A classifier with no examples always predicts probability 0.5.
    """
    labelled = examples.dropna("all", subset=["quality", "toxic"]).selectExpr(
        "text", "(quality, toxic) AS labels"
    )
    sample = [
        (
            _extract_features(
                _hash_words(text.split()), code_points(text.decode("utf-8", "replace"))
            ),
            labels,
        )
        for text, labels in collect_examples(labelled, "labels", max_rows, max_bytes)
    ]

    def get_examples(name: str) -> list[tuple[SparseFeatures, bool]]:
        return [
            (features, bool(labels[name]))
            for features, labels in sample
            if labels[name] is not None
        ]

    return QualityModel(
        _fit_calibrated_model(get_examples("quality"), screen=False),
        _fit_calibrated_model(get_examples("toxic"), screen=True),
    )


def _count_repeated_words(words: list[bytes], word_hashes: np.ndarray) -> int:
    """Count the words covered by windows that occur more than once. Only windows with equal hashes are compared."""
    hashes = ngram_hashes(word_hashes, REPEAT_WINDOW)[-1]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[~run_starts(sorted_hashes)]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    windows = [
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in starts.tolist()
    ]
    counts = Counter(windows)
    starts = starts[[counts[window] > 1 for window in windows]]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW)
    return int((ends - starts).sum())


def _score_text(
    text: bytes, model: QualityModel, thresholds: QualityThresholds
) -> tuple:
    words = text.split()
    characters = code_points(text.decode("utf-8", "replace"))
    word_hashes = _hash_words(words)
    n_whitespace = len(text) - len(text.translate(None, WHITE_SPACE))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words, word_hashes)
    base_failed = len(
        words
    ) < thresholds.min_words or 100 * n_repeat_words > thresholds.max_repeat_percent * len(
        words
    )
    features = _extract_features(word_hashes, characters)
    quality_prob, toxic_prob = (
        float(_logistic(linear.margin(features)))
        for linear in (model.good, model.toxic)
    )
    metrics = (
        len(words),
        len(characters) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    kept = not base_failed and quality_prob >= thresholds.min_probability
    return (
        *metrics,
        base_failed,
        kept,
        quality_prob,
        toxic_prob > thresholds.max_toxic_probability,
        toxic_prob,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Score the full ``text``, adding text metrics, ``quality_prob``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 8-word windows that occur more than once). A text with too few words or too much
    repetition fails regardless of its probability. ``toxic`` and ``toxic_prob`` are reported separately, since a
    well-written text can still be toxic.

    Returns one row per input row, each scored independently. Null text is treated as empty, so its metrics are 0 and
    it fails.
    """

    def score_texts(texts: Iterator[bytes]) -> Iterator[tuple]:
        return (_score_text(text, model, thresholds) for text in texts)

    return with_text_fields(docs, score_texts, _QUALITY_SCHEMA)
