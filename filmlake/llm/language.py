"""Language identification with error-correcting output codes.

Each language has a binary codeword, and each bit has a binary classifier over hashed n-grams. A text is
assigned the language whose codeword has the lowest loss, with each bit weighted by its reliability for that
language (Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding", 2008).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from filmlake.llm.batches import sanitize_utf8, with_batch_columns, with_row_columns
from filmlake.llm.expressions import uniform
from filmlake.operators.ordering import top_n_per_group

UNDETERMINED = "und"
# Limits the broadcast model to 2**15 weights for each of at most 90 bits.
MAX_LANGUAGES = 500

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
# Translation table that maps ASCII non-letters to spaces and leaves letters and non-ASCII bytes unchanged.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Also train on excerpts of these lengths from each sampled text, so the model handles short texts.
_EXCERPT_CHARS = (24, 64, 200)
# Blend each full text with up to this fraction of another, so a foreign passage doesn't dominate the prediction.
_MAX_FOREIGN_RATIO = 0.45
_LEARNING_RATE_BY_EPOCH = (4.0, 1.5, 0.75, 0.5)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``codewords`` (+1/-1 values) and ``reliability`` have one row per language; ``weights`` has one per n-gram hash.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins to language probabilities."""
        positive_weights = self.reliability * (self.codewords > 0)
        negative_weights = self.reliability * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Two codewords differ in half of their bits, so twice the difference in loss is their log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_classifier(
    labelled: DataFrame, sample_size: int = 2000
) -> LanguageModel:
    """Train on a stratified sample of at most ``sample_size`` documents, with an equal quota per ``lang``.

    Rows with a null ``lang`` or no letters are ignored. ``doc_id`` is used only for sampling, and
    only the sample's feature vectors, which have bounded length, are collected to the driver.
    """
    labelled = labelled.filter(col("lang").isNotNull())
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(
            f"The documents have more than {min(MAX_LANGUAGES, sample_size)} languages"
        )
    labels, examples, is_full_text = (
        _sample_training_examples(
            labelled, lang_counts, sample_size // len(lang_counts)
        )
        if lang_counts
        else ([], [], [])
    )
    languages = sorted(set(labels))
    codewords = build_codebook(len(languages))
    class_ids = np.array([languages.index(label) for label in labels], int)
    weights = _fit_bits(examples, is_full_text, codewords[class_ids])

    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        class_ids,
        _compute_margins(weights, examples) * codewords[class_ids] > 0,
    )
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous unless the top language is more than ``min_odds`` times as likely as the next.
    Ties are broken by language name. A text that is null or has no letters is labelled ``und``, flagged as
    ambiguous and scored 0, as is every text if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        worker_model = LanguageModel(**broadcast_model.value)
        texts = batch.to_pylist()
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and worker_model.languages:
            probs = worker_model.decode(
                _compute_margins(
                    worker_model.weights,
                    [extract_ngram_features(texts[i]) for i in valid_indices],
                )
            )
            predictions[valid_indices] = np.array(worker_model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1)
            ambiguous[valid_indices] = (
                probs * min_odds >= probs.max(axis=1, keepdims=True)
            ).sum(axis=1) > 1
        return predictions, scores, ambiguous

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_batch_columns(documents, predict_batch, schema, sanitize_utf8("text"))


def build_codebook(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class, with a large Hamming distance between codewords.

    Up to six classes use an exhaustive code, with one bit per binary split. More classes use the best of
    100 random codes.
    """
    if num_classes <= 6:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return (splits >> np.arange(num_classes)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(num_classes)
    balanced_code = np.tile(
        np.arange(num_classes)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_classes)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


def extract_ngram_features(text: str) -> Features:
    """Return the byte n-gram hashes of the lowercased text and the square roots of their relative frequencies."""
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTER_BYTES), np.uint8
    )
    is_space = letters == 32
    letters = letters[np.append(True, ~(is_space[1:] & is_space[:-1]))].astype(
        np.uint32
    )
    ngrams = [letters]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | letters[length:])
    hashes = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    counts = np.bincount(hashes)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / len(hashes), dtype=np.float32)


def _sample_training_examples(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int
) -> tuple[list[str], list[Features], list[bool]]:
    """Return labels, features and full-text flags for the sampled texts and their excerpts, in deterministic order."""
    randomized = labelled.select(
        "lang", "text", uniform("doc_id", "text").alias("draw")
    )
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    # Pre-filter to about twice the quota so that very little text is shuffled.
    candidates = randomized.filter(
        (col("draw") * lang_count < 2 * quota + 10) & col("text").rlike(r"\p{L}")
    )
    sample = top_n_per_group(candidates, ["lang"], ["draw"], quota)
    start = (
        pmod(
            xxhash64("draw"), greatest(F.length("text") - max(_EXCERPT_CHARS), lit(1))
        ).cast("int")
        + 1
    )
    text_and_excerpts = array(
        "text", *(substring("text", start, lit(length)) for length in _EXCERPT_CHARS)
    )

    def featurize(text: str) -> tuple[bytes, bytes]:
        hashes, values = extract_ngram_features(text)
        return hashes.astype("<i2").tobytes(), values.astype("<f4").tobytes()

    exploded = sample.select(
        "lang", "draw", posexplode(text_and_excerpts).alias("piece", "text")
    )
    featurized = with_row_columns(
        exploded, featurize, "hashes binary, values binary", sanitize_utf8("text")
    )
    # The vectors are zero-copy views of the collected bytes, so the sample is held once and sorting copies no data.
    rows = sorted(
        featurized.drop("text").collect(),
        key=lambda row: (row.draw, row.lang, row.piece),
    )
    features = [
        (np.frombuffer(row.hashes, "<i2"), np.frombuffer(row.values, "<f4"))
        for row in rows
    ]
    return [row.lang for row in rows], features, [row.piece == 0 for row in rows]


def _fit_bits(
    examples: Sequence[Features], whole: Sequence[bool], targets: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` in a single run of stochastic gradient descent."""
    weights = np.zeros((2**_FEATURE_BITS, targets.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    full_text_indices = np.flatnonzero(whole)
    for learning_rate in _LEARNING_RATE_BY_EPOCH:
        for i in rng.permutation(len(examples)):
            hashes, values = examples[i]
            if whole[i]:
                other = examples[rng.choice(full_text_indices)]
                hashes, values = _blend_features(
                    examples[i], other, rng.uniform(0, _MAX_FOREIGN_RATIO)
                )
            error_probs = (1 - np.tanh(targets[i] * (values @ weights[hashes]) / 2)) / 2
            weights[hashes] += np.outer(
                values, learning_rate * targets[i] * error_probs
            )
    return weights


def _blend_features(base: Features, other: Features, ratio: float) -> Features:
    """Mix two feature vectors, weighting n-gram frequencies by ``ratio`` for ``other`` and the rest for ``base``."""
    frequencies = np.bincount(
        np.append(base[0], other[0]),
        np.append((1 - ratio) * base[1] ** 2, ratio * other[1] ** 2),
    )
    indices = np.flatnonzero(frequencies > 0)
    return indices, np.sqrt(frequencies[indices])


def _compute_margins(weights: np.ndarray, examples: Sequence[Features]) -> np.ndarray:
    margins = [values @ weights.take(hashes, axis=0) for hashes, values in examples]
    return np.array(margins, float).reshape(len(examples), weights.shape[1])
