"""A quality classifier based on structural text statistics, independent of language and vocabulary.

Each class is modelled as a Gaussian over log counts and log-odds of ratios. Its covariance is shrunk
towards the pooled covariance, then towards a diagonal one (Friedman, Regularized Discriminant
Analysis, JASA 1989). High-quality text forms one tight cluster with low-quality text scattered in
every direction around it, so a quadratic decision boundary can separate them and a linear one cannot.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from staywise.functions.arrays import matrix_to_lists, sigmoid
from staywise.llm.batches import map_texts
from staywise.llm.labelled import SampleLimit, collect_examples, sample_labelled_texts
from staywise.llm.text_statistics import compute_base_counts, compute_shape_counts
from staywise.llm.words import Words

SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=256 * 2**20)

# Maps the numerator of each ratio feature to its denominator.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_punctuation": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_distinct_words": "n_words",
    "n_doubled_words": "n_words",
    "n_commonest_word": "n_words",
    "n_upper_words": "n_words",
    "n_letter_words": "n_words",
}
_N_FEATURES = len(_RATIO_DENOMINATORS) + 2

# Pseudo-count added to every denominator so that very short texts do not look like outliers.
_PRIOR_COUNT = 10

# Added to the numerator and denominator of the odds to keep log-odds finite at ratios of 0 and 1.
_MARGIN = 0.05


class Gaussian(NamedTuple):
    """A class's mean, inverse Cholesky factor of its covariance, and log peak density."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        """Factorise the covariance once so that scoring needs a matrix product instead of a solve."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log_peak`` minus half the squared Mahalanobis distance of each row."""
        whitened = (features - self.mean) @ self.inverse_factor.T
        return self.log_peak - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityDiscriminant:
    """A quadratic discriminant classifier with one Gaussian each for bad and good documents."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        pooling: float = 0.25,
        shrinkage: float = 0.1,
    ) -> Self:
        """Fit on a size-limited sample of the documents whose ``quality`` label is 0 or 1."""
        texts = sample_labelled_texts(documents, labels, "quality", sample_limit.rows)
        features_col = map_texts(
            lambda batch: matrix_to_lists(extract_features(batch).T),
            "array<double>",
            "text",
        )
        feature_lists, sampled_labels = collect_examples(
            texts, features_col, sample_limit
        )
        features = feature_lists.flatten().to_numpy().reshape(-1, _N_FEATURES)
        return cls.of_points(features, sampled_labels, pooling, shrinkage)

    @classmethod
    def of_points(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Fit on a feature matrix. If either class is missing, every score is the smoothed prior.

        ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` then
        blends in the overall feature variances, and must be above 0 to keep the covariance invertible.
        """
        class_features = [features[labels == label] for label in (0, 1)]
        n_features = features.shape[1]
        priors = [(len(rows) + 0.5) / (len(features) + 1) for rows in class_features]
        if not all(map(len, class_features)):
            return cls(
                *(
                    Gaussian.of(np.zeros(n_features), np.eye(n_features), prior)
                    for prior in priors
                )
            )

        class_covs = np.array(
            [np.cov(rows, rowvar=False, ddof=0) for rows in class_features]
        )
        blended_covs = (1 - pooling) * class_covs + pooling * np.average(
            class_covs, axis=0, weights=priors
        )
        shrunk_covs = (1 - shrinkage) * blended_covs + shrinkage * np.diag(
            features.var(axis=0) + 1e-3
        )
        return cls(
            *map(
                Gaussian.of,
                [rows.mean(axis=0) for rows in class_features],
                shrunk_covs,
                priors,
            )
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        return sigmoid(self.good.log_density(features) - self.bad.log_density(features))

    def score(self, text: Column | str = "text") -> Column:
        """Return a deterministic quality score from 0 to 1. Null texts are scored as empty."""
        return map_texts(self._scores, "double", text)

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self.score() >= threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.probabilities(extract_features(texts)))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return finite features per text: log word count, log mean word length and log-odds of ratios."""
    words = Words.of(texts)
    counts = compute_base_counts(texts, words) | compute_shape_counts(texts, words)
    mean_word_length = (counts["word_chars"] + 5 * _PRIOR_COUNT) / (
        words.counts + _PRIOR_COUNT
    )
    ratios = np.array(
        [
            counts[num] / (counts[denom] + _PRIOR_COUNT)
            for num, denom in _RATIO_DENOMINATORS.items()
        ]
    )
    log_odds = np.log((ratios + _MARGIN) / (1 - ratios + _MARGIN))
    return np.column_stack(
        [np.log1p(words.counts), np.log(mean_word_length), *log_odds]
    )
