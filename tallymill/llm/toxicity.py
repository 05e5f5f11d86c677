"""Toxicity scoring using logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Features are scaled by their log-count ratios, as in Wang and Manning, "Baselines and Bigrams" (2012).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.llm.corpus import make_row_udf, with_struct_fields
from tallymill.llm.sampling import sample_balanced, collect_labelled_sample
from tallymill.sources.scratch import checkpoint

THRESHOLD = 0.5
# Distances between paired words: 1 gives bigrams, and larger values give skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths are also features, so inflections and compounds share weights.
STEM_LETTERS = range(3, 8)
# Additive smoothing: the pseudocount added to each feature's document frequency in both classes.
NEUTRAL_TEXTS = 10

_WORD = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-proximal optimiser with a per-weight learning rate of `alpha / (beta + sqrt(sum of squared gradients))`.

    `l1` keeps the weights sparse. Training runs for `epochs` passes, or more if needed to reach `min_updates`.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 5
    min_updates: int = 20_000

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        n_features: int,
        values: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Return the fitted weights. Each example lists its non-zero features as distinct indices into `values`."""
        z = np.zeros(n_features)
        grad_sq = np.zeros(n_features)
        values = np.broadcast_to(values, n_features)
        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, self.min_updates // len(examples))):
            for i in rng.permutation(len(examples)):
                indices = examples[i]
                active_z = z[indices]
                active_grad_sq = grad_sq[indices]
                active_values = values[indices]
                weights = self._weights(active_z, active_grad_sq)
                gradient = (
                    _sigmoid((weights * active_values).sum()) - labels[i]
                ) * active_values
                sigma = (
                    np.sqrt(active_grad_sq + gradient**2) - np.sqrt(active_grad_sq)
                ) / self.alpha
                z[indices] = active_z + gradient - sigma * weights
                grad_sq[indices] = active_grad_sq + gradient**2
        return self._weights(z, grad_sq)

    def _weights(self, z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> ToxicityModel:
    """Train on a sample capped at `max_rows` texts and `max_bytes`. `labels` has `doc_id` and `toxic` (0 or 1).

    The sample is class-balanced as far as the data allows. Other label values and labels without a
    matching document are ignored. With no training data, every score is just below 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    matched = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = checkpoint(
        sample_balanced(matched, max_rows).select("doc_id", "label")
    )
    sample = collect_labelled_sample(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        max_rows,
        max_bytes,
    )
    if not sample:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), intercept=-1e-6)

    examples = [hash_features(text) for text, _ in sample]
    classes = [label for _, label in sample]
    del sample
    # Drop features seen in only one text, as they would overfit. The last feature index is the intercept.
    features = _find_recurring_hashes(examples)
    for i, hashes in enumerate(examples):
        examples[i] = np.append(
            _find_feature_indices(hashes, features), features.size
        ).astype(np.int32)
    values = np.append(
        _compute_feature_polarity(examples, classes, features.size + 1)[:-1], 1.0
    )
    weights = optimiser.fit(examples, classes, values.size, values) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, and a `predicted` label that is 1 when `score >= threshold`.

    Repeated features count once. Null or empty text is scored using only the intercept.
    Every row, including duplicates, is scored independently without truncation. Existing `score`
    and `predicted` columns are overwritten and all others are preserved. Empty input returns no rows.

    The size of the broadcast model is bounded by the number of features in the training sample.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    def score_text(text: str | None) -> tuple[float, int]:
        features, weights, intercept = broadcast_model.value
        score = _sigmoid(
            intercept
            + weights[_find_feature_indices(hash_features(text), features)].sum()
        )
        return score, int(score >= threshold)

    return with_struct_fields(
        docs, make_row_udf(score_text, "struct<score: double, predicted: int>")("text")
    )


def hash_features(text: str | None) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of the case-folded words, prefixes and word pairs in `text`."""
    words = _WORD.findall((text or "").casefold())
    unigrams = np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
    pairs = [
        ((unigrams[:-gap] + np.uint64(gap)) * _HASH_MULTIPLIER ^ unigrams[gap:])
        * _HASH_MULTIPLIER
        for gap in PAIR_DISTANCES
    ]
    return _deduplicate_sorted(
        np.sort(
            (np.concatenate([unigrams, *_hash_stems(words), *pairs]) >> 32).astype(
                np.uint32
            )
        )
    )


def _hash_stems(words: list[str]) -> Iterator[np.ndarray]:
    """Yield the word prefix hashes for each length in `STEM_LETTERS`, skipping words that are too short."""
    max_length = max(STEM_LETTERS)
    code_points = (
        np.array(words, f"U{max_length}").view(np.uint32).reshape(-1, max_length)
    )
    hashes = np.zeros(len(words), np.uint64)
    for length, code_point in enumerate(code_points.T, start=1):
        hashes = (hashes ^ code_point) * _HASH_MULTIPLIER
        if length in STEM_LETTERS:
            yield hashes[code_point > 0]


def _find_recurring_hashes(
    examples: Sequence[np.ndarray], n_ranges: int = 16
) -> np.ndarray:
    """Return the sorted hashes found in multiple examples, copying one hash range at a time to limit memory use."""
    bounds = (np.arange(1, n_ranges) * (2**32 // n_ranges)).astype(np.uint32)
    range_offsets = [
        [0, *np.searchsorted(hashes, bounds).tolist(), hashes.size]
        for hashes in examples
    ]
    recurring = []
    for i in range(n_ranges):
        bucket = np.sort(
            np.concatenate(
                [
                    hashes[offsets[i] : offsets[i + 1]]
                    for hashes, offsets in zip(examples, range_offsets)
                ]
            )
        )
        recurring.append(_deduplicate_sorted(bucket[1:][bucket[1:] == bucket[:-1]]))
    return np.concatenate(recurring)


def _compute_feature_polarity(
    examples: Sequence[np.ndarray], classes: Sequence[int], n_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio. Scaling by it lets a rare insult outweigh common words."""
    counts = np.zeros((2, n_features))
    for indices, label in zip(examples, classes):
        counts[label, indices] += 1
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_nontoxic, log_toxic = np.log(counts / class_shares + NEUTRAL_TEXTS)
    return np.abs(log_toxic - log_nontoxic)


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _find_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` in the sorted `features` array, skipping unknown hashes."""
    indices = np.searchsorted(features, hashes)
    return (
        indices[features.take(indices, mode="clip") == hashes]
        if features.size
        else indices[:0]
    )


def _sigmoid(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(margin / 2))
