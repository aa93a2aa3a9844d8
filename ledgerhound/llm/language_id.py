"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained on passages
of varying length so that it also handles short texts, and it flags low-confidence predictions as rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from ledgerhound.llm.columns import with_text_fields
from ledgerhound.llm.ngrams import (
    CHUNK_SIZE,
    SPACE,
    TextNormalizer,
    code_points,
    ngram_hashes,
)
from ledgerhound.llm.samples import collect_examples, split_train_calibration
from ledgerhound.schemas import SEED

UNDETERMINED = "und"
LONGEST_SUBWORD = 4
BUCKET_BITS = 17
DIMENSIONS = 16
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 4 << 20
MIN_STEPS, LEARNING_RATE = 15_000, 0.5
# Passage lengths, in characters, used for training and calibration.
PASSAGE_LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1_024)
TARGET_PRECISION = 0.99


def _subword_buckets(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per chunk, the hash buckets of n-grams within a single word, including its surrounding spaces."""
    for start in range(0, len(symbols), CHUNK_SIZE):
        chunk = symbols[start : start + CHUNK_SIZE + LONGEST_SUBWORD - 1]
        in_word = chunk != SPACE
        subword_hashes = []
        is_subword = np.ones(len(chunk), bool)
        for order, hashes in enumerate(ngram_hashes(chunk, LONGEST_SUBWORD), 1):
            is_subword = is_subword[: len(hashes)]
            if order > 2:
                is_subword = is_subword & in_word[order - 2 : order - 2 + len(hashes)]
            subword_hashes.append(
                hashes.compress((in_word if order == 1 else is_subword)[:CHUNK_SIZE])
            )
        yield np.concatenate(subword_hashes) >> (32 - BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Logits are scaled by ``sharpness * length ** growth``, as confidence grows with length."""

    languages: tuple[str, ...]
    fold: TextNormalizer
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5

    def symbols(self, text: str) -> np.ndarray:
        return self.fold(code_points(f" {text} "))[0]

    def logits(self, symbols: np.ndarray) -> np.ndarray:
        total, count = np.zeros(DIMENSIONS), 0
        for buckets in _subword_buckets(symbols):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / max(count, 1) @ self.output

    def probabilities(self, logits: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _softmax(
            logits
            * self.sharpness
            * np.minimum(length / PASSAGE_LENGTHS[-1], 1) ** self.growth
        )

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether that probability is below ``min_score``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        symbols = self.symbols(text)
        probs = self.probabilities(self.logits(symbols), len(symbols))
        best = int(probs.argmax())
        return (
            self.languages[best],
            float(probs[best]),
            bool(probs[best] < self.min_score),
        )


def _split_into_passages(
    examples: list[tuple[np.ndarray, int]], rng: np.random.Generator
) -> list[tuple[np.ndarray, int]]:
    """Split each text into consecutive passages of random length."""
    passages = []
    for symbols, label in examples:
        offsets = np.cumsum(
            rng.choice(PASSAGE_LENGTHS, len(symbols) // PASSAGE_LENGTHS[0])
        )
        passages += [
            (part, label)
            for part in np.split(symbols, offsets[offsets < len(symbols)])
            if len(part) > 1
        ]
    return passages


def _train_sgd(
    model: LanguageModel,
    passages: list[tuple[np.ndarray, int]],
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on cross-entropy loss, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    steps = max(len(passages), min(MIN_STEPS, 100 * len(passages)))
    for step, index in enumerate(rng.permutation(steps)):
        symbols, label = passages[index % len(passages)]
        buckets, counts = np.unique(next(_subword_buckets(symbols)), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ output)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] = bucket_embeddings - np.outer(frequencies, output @ error)
        output -= np.outer(mean_embedding, error)


def _calibrate_model(
    model: LanguageModel, passages: list[tuple[np.ndarray, int]], precision: float
) -> LanguageModel:
    """Fit the logit scaling on held-out passages, then find the lowest score threshold that meets ``precision``."""
    if not passages:
        return model
    logits = np.stack([model.logits(symbols) for symbols, _ in passages])
    lengths, labels = np.array([(len(symbols), label) for symbols, label in passages]).T

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, lengths[:, None])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-9).sum()

    param_grid = product(np.geomspace(0.25, 16, 19), (0, 0.25, 0.5, 0.75))
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(logits, lengths[:, None])
    order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    accepted = order[cumulative_correct >= precision * np.arange(1, len(order) + 1)]
    threshold = float(probs[accepted[-1]].max()) if len(accepted) else 1.0
    return replace(model, min_score=min(max(threshold, model.min_score), precision))


def fit_language_model(
    examples: DataFrame,
    label: str = "lang",
    precision: float = TARGET_PRECISION,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``label`` columns.

    The sample is balanced across languages and capped by ``max_rows`` and ``max_bytes``, with a fifth held out for
    calibration. Rows with no letters or no label are ignored, and examples are deduplicated.
    """
    sample = collect_examples(examples, label, max_rows, max_bytes, balanced=True)
    texts_by_lang: dict[str, list[str]] = {}
    for raw, language in sample:
        if any(map(str.isalpha, text := raw.decode("utf-8", "replace"))):
            texts_by_lang.setdefault(str(language), []).append(text)

    rng = np.random.default_rng(SEED)
    # Initialize embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.standard_normal((DIMENSIONS, len(texts_by_lang)), np.float32)
    model = LanguageModel(
        tuple(sorted(texts_by_lang)), TextNormalizer("LM"), embeddings, output
    )
    train_set, calibration_set = [], []
    for index, language in enumerate(model.languages):
        train, calibration = split_train_calibration(
            [(model.symbols(text), index) for text in texts_by_lang[language]]
        )
        train_set += train
        calibration_set += calibration
    _train_sgd(model, _split_into_passages(train_set, rng), rng)
    return _calibrate_model(
        model, _split_into_passages(calibration_set, rng), precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify the full ``text``, adding ``lang_pred``, a calibrated ``score`` and a ``rejected`` flag for low scores.

    Returns one row per input row. Text that is null or has no letters is labelled ``und``, scored 0 and rejected, as
    is all text if the model had no training examples. Ties go to the first language in alphabetical order.
    """

    def predict_languages(texts: Iterator[bytes]) -> Iterator[tuple]:
        return (model.predict(text.decode("utf-8", "replace")) for text in texts)

    return with_text_fields(
        docs, predict_languages, "lang_pred string, score double, rejected boolean"
    )
