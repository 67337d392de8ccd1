"""A toxicity classifier regularised to avoid flagging neutral mentions of identity groups.

In labelled data, some groups appear mostly in abusive texts, so a baseline model flags neutral
sentences about them. To mitigate this, each labelled text is paired with a counterfactual that has
its identity terms swapped, and the loss penalises the squared difference between their logits (Garg
et al., Counterfactual Fairness in Text Classification through Robustness, AIES 2019).

The model is a logistic regression on binary features: whether a word or word prefix is present,
which is not diluted in long texts, and whether it is frequent. There is no built-in blocklist.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from staywise.llm import ragged
from staywise.llm.batches import map_texts, record
from staywise.llm.hashing import hash_strings, mix64
from staywise.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from staywise.llm.labelled import SampleLimit, collect_examples, sample_labelled_texts
from staywise.llm.logistic import LinearScorer, SparseRows, fit_logistic
from staywise.llm.words import Words

SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=24 * 2**20)

_STEM_LENGTHS = (4, 5, 6, 7)

# A term is frequent if it occurs at least twice and averages at least once per this many words.
_FREQUENCY_WINDOW_WORDS = 200

# Keep the features most associated with toxic texts, if significant at the 1% level in a G-test.
_MAX_FEATURES = 8192
_MIN_G_STATISTIC = 6.6

_COUNTERFACTUAL_SCHEMA = (
    "struct<own: array<long>, lost: array<long>, gained: array<long>>"
)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear toxicity model with one weight per selected feature hash in ``cues``."""

    cues: np.ndarray
    model: LinearScorer

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: SampleLimit = SAMPLE_LIMIT,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        fairness: float = 1.0,
        l2: float = 1e-3,
    ) -> Self:
        """Train on a bounded ``sample`` of the documents whose ``toxic`` label is 1 or 0.

        ``fairness`` is the weight of the counterfactual penalty; 0 disables it. If either class is
        missing, no features are selected and every score is the smoothed fraction of toxic rows.
        """
        texts = sample_labelled_texts(documents, labels, "toxic", sample.rows)
        features_col = map_texts(
            partial(
                _extract_counterfactual_features, IdentityTermSwapper(identity_terms)
            ),
            _COUNTERFACTUAL_SCHEMA,
            "text",
        )
        examples, targets = collect_examples(texts, features_col, sample)
        features, scales = _select_features(examples.field("own"), targets)
        original, removed, added = (
            _build_feature_matrix(lists, features, scales)
            for lists in examples.flatten()
        )

        def logit_pairing_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logit_diffs = added.dot(weights) - removed.dot(weights)
            gradient = added.combine(logit_diffs, len(features)) - removed.combine(
                logit_diffs, len(features)
            )
            return fairness * logit_diffs @ logit_diffs, 2 * fairness * gradient

        weights, intercept = fit_logistic(
            original, targets, len(features), l2, logit_pairing_penalty
        )
        return cls(features, LinearScorer(weights * scales, intercept))

    def score(self, text: Column | str = "text") -> Column:
        """Return a deterministic toxicity score in [0, 1]. A null or empty text has no features."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(
            pa.array(_extract_features(texts)), self.cues, np.ones(len(self.cues))
        )
        return pa.array(self.model.probabilities(matrix))


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct feature hashes.

    A term's frequency feature is the bitwise complement of its presence hash.
    """
    words = Words.of(texts)
    hashes, offsets = ragged.from_lists(
        _hash_word_features(words.vocabulary).take(words.codes)
    )
    features = []
    for text_hashes, n_words in zip(
        np.split(hashes, offsets[words.offsets[1:-1]]), words.counts
    ):
        present, counts = np.unique(text_hashes, return_counts=True)
        features.append(
            np.append(
                present, ~present[counts >= max(2, n_words / _FREQUENCY_WINDOW_WORDS)]
            )
        )
    return features


def _hash_word_features(vocabulary: pa.Array) -> pa.ListArray:
    """Split each word into lowercase alphanumeric terms, and hash each term and its prefixes."""
    terms = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN\pM]+", " ")
    )
    stems = (pc.utf8_slice_codeunits(terms.vocabulary, 0, n) for n in _STEM_LENGTHS)
    hashes = np.column_stack(
        [mix64(hash_strings(terms.vocabulary)), *map(hash_strings, stems)]
    )
    is_valid = np.greater_equal.outer(
        pc.utf8_length(terms.vocabulary), (0, *_STEM_LENGTHS)
    )
    term_hashes = ragged.to_lists(
        hashes[is_valid].view(np.int64), ragged.lengths_to_offsets(is_valid.sum(axis=1))
    )
    values, offsets = ragged.from_lists(term_hashes.take(terms.codes))
    return ragged.to_lists(values, offsets[terms.offsets])


def _extract_counterfactual_features(
    swap: IdentityTermSwapper, texts: pa.Array
) -> pa.StructArray:
    """Return each text's features, plus those removed and added by swapping its identity terms."""
    original = _extract_features(texts)
    swapped = _extract_features(pa.array(map(swap, texts.to_pylist()), pa.string()))
    set_difference = partial(np.setdiff1d, assume_unique=True)
    removed = list(map(set_difference, original, swapped))
    added = list(map(set_difference, swapped, original))
    return record(own=original, lost=removed, gained=added)


def _select_features(
    feature_lists: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features associated with toxic texts, each with a scale that grows with its precision.

    Scaling makes L2 regularisation stronger for unreliable features (Wang and Manning, ACL 2012).
    Without it, their many small weights would add up to a toxic prediction for any long text.
    """
    toxic_features = feature_lists.filter(labels == 1).flatten().to_numpy()
    features, n_toxic = np.unique(toxic_features, return_counts=True)
    n_total = np.bincount(
        pc.index_in(feature_lists.flatten(), pa.array(features)).drop_null()
    )
    n_clean = n_total - n_toxic
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    g_stat = 2 * n_toxic * np.log(n_toxic / (n_total * base_rate))
    g_stat += 2 * n_clean * np.log(np.maximum(n_clean, 1) / (n_total * (1 - base_rate)))
    (significant,) = np.nonzero(
        (n_toxic > n_total * base_rate) & (g_stat >= _MIN_G_STATISTIC)
    )
    selected = significant[
        np.argsort(-g_stat[significant], kind="stable")[:_MAX_FEATURES]
    ]
    return features[selected], (n_toxic[selected] / (n_total[selected] + 2)) ** 2


def _build_feature_matrix(
    feature_lists: pa.ListArray, features: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Build a sparse matrix with one row per text, holding the scale of each feature present."""
    offsets = ragged.lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    columns = (
        pc.index_in(feature_lists.flatten(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    (matched,) = np.nonzero(columns >= 0)
    return SparseRows(
        columns[matched], scales[columns[matched]], matched.searchsorted(offsets)
    )
