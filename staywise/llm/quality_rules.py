"""Quality filter: two heuristic rules, then a fixed threshold on a calibrated n-gram model."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from staywise.llm import ragged
from staywise.llm.batches import map_texts, record, expand_struct
from staywise.llm.hashing import hash_ngrams
from staywise.llm.labelled import SampleLimit, collect_examples, sample_labelled_texts
from staywise.llm.logistic import (
    SPARSE_ROW_SCHEMA,
    LinearScorer,
    SparseRows,
    fit_logistic,
)
from staywise.llm.text_statistics import compute_base_counts
from staywise.llm.words import Words

SAMPLE_LIMIT = SampleLimit(rows=5_000, text_bytes=12 * 2**20)

# Word unigrams, word bigrams and UTF-8 byte trigrams are each hashed into 2**_HASH_BITS features.
_HASH_BITS = 16
_N_FEATURES = 3 << _HASH_BITS

# Fraction of the sample held out for calibration, provided it has enough examples of each class.
_CALIBRATION_FRACTION = 0.25
_MIN_EXAMPLES_PER_CLASS = 5

_VERDICT_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long, base_failed: boolean, kept: boolean, probability: double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Filters texts by word count, repetition and predicted probability of being high quality."""

    model: LinearScorer
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: SampleLimit = SAMPLE_LIMIT,
        l2: float = 0.1,
    ) -> Self:
        """Train on a bounded ``sample`` of the documents whose ``quality`` label is 1 or 0.

        The logistic regression is fitted on 75% of the sample and calibrated on the rest with Platt
        scaling. If the holdout has fewer than five examples of either class, the model is fitted on
        the whole sample and left uncalibrated. Without labels every probability is 0.5, so only the
        heuristic rules reject texts.
        """
        texts = sample_labelled_texts(documents, labels, "quality", sample.rows)
        ngrams = map_texts(_ngram_features_arrow, SPARSE_ROW_SCHEMA, "text")
        features, targets = collect_examples(texts, ngrams, sample)
        matrix = SparseRows.from_arrow(features)
        n_holdout = int(_CALIBRATION_FRACTION * len(targets))
        if (
            np.bincount(targets[:n_holdout].astype(int), minlength=2).min()
            < _MIN_EXAMPLES_PER_CLASS
        ):
            return cls(fit_logistic(matrix, targets, _N_FEATURES, l2))
        model = fit_logistic(
            matrix.rows(slice(n_holdout, len(targets))),
            targets[n_holdout:],
            _N_FEATURES,
            l2,
        )
        return cls(
            model.calibrated(
                model.margins(matrix.rows(slice(0, n_holdout))), targets[:n_holdout]
            )
        )

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's base counts, ``base_failed``, ``kept`` and ``probability``.

        A null or empty text has zero counts and fails. A value exactly at its threshold passes.
        """
        return map_texts(self._verdicts, _VERDICT_SCHEMA, text)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the :meth:`verdict` fields to every row, replacing any columns of the same name."""
        return expand_struct(documents, self.verdict())

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass, unchanged. Duplicate rows pass or fail together."""
        return documents.filter(self.verdict()["kept"])

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        counts = compute_base_counts(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < self.min_words) | is_repetitive
        probability = self.model.probabilities(_ngram_features(texts, words))
        passed = ~base_failed & (probability >= self.min_probability)
        return record(
            **counts, base_failed=base_failed, kept=passed, probability=probability
        )


def _ngram_features(texts: pa.Array, words: Words) -> SparseRows:
    unigrams = words.hashes(), words.offsets
    bigrams = hash_ngrams(*unigrams, 2)
    byte_trigrams = hash_ngrams(*ragged.from_binary(texts), 3)
    return SparseRows.of_hashes(_HASH_BITS, unigrams, bigrams, byte_trigrams)


def _ngram_features_arrow(texts: pa.Array) -> pa.StructArray:
    return _ngram_features(texts, Words.of(texts)).to_arrow()
