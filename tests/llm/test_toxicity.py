"""Test that the toxicity classifier flags insults at any text length, but not neutral identity mentions.

All sentences in this module are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest

from staywise.llm.identity_terms import IdentityTermSwapper
from staywise.llm.toxicity import ToxicityClassifier
from staywise.sources.storage import create_small_df
from tests.llm.corpus import make_prose, make_documents_df

# Synthetic insults with inflected forms.
INSULTS = [
    stem + suffix for stem in ("grobz", "snarfl") for suffix in ("", "y", "ish", "ers")
]


def fitted(spark, examples, **kwargs):
    texts, labels = zip(*examples)
    labels_df = create_small_df(spark, enumerate(labels), "doc_id long, toxic int")
    return ToxicityClassifier.fit(
        make_documents_df(spark, enumerate(texts)), labels_df, **kwargs
    )


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score()
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def make_labelled_example(rng, toxic, n_words):
    words = make_prose(rng, n_words).split() + rng.choices(
        INSULTS, k=toxic * (2 + n_words // 100)
    )
    return " ".join(rng.sample(words, len(words))), toxic


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    return fitted(
        spark,
        [
            make_labelled_example(rng, int(i % 8 == 0), rng.randrange(500))
            for i in range(600)
        ],
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(12)
    cases = list(product((0, 1), (3, 50, 400, 20_000))) * 10
    texts, labels = zip(*(make_labelled_example(rng, *case) for case in cases))
    assert np.array_equal(score_texts(spark, model, texts) >= 0.5, labels)


def test_detects_insults_despite_case_punctuation_and_unseen_suffixes(spark, model):
    assert score_texts(spark, model, ["You GROBZING, (snarflest) thing!"]) > 0.5


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(spark):
    rng = random.Random(13)

    def make_sentence(group, word):
        return f"{make_prose(rng, 4)} the {group} neighbours are {word}"

    # The labels are biased: two groups appear only in toxic examples, some with a word seen only once.
    targeted_groups = ["gay", "muslim"]
    benign_words = ["kind", "here", "tall"]
    toxic_words = [*INSULTS[:2] * 40, *(f"{i}ugh" for i in range(30))]
    toxic_examples = [
        (make_sentence(rng.choice(targeted_groups), word), 1) for word in toxic_words
    ]
    benign_examples = [
        (make_sentence(rng.choice(["straight", "christian"]), word), 0)
        for word in benign_words * 100
    ]
    neutral = [
        make_sentence(group, word)
        for group in targeted_groups
        for word in ("musicians", "moving")
    ]
    insulting = [
        make_sentence(group, INSULTS[0])
        for group in [*targeted_groups, "straight", "christian"]
    ]

    baseline, debiased = (
        fitted(spark, toxic_examples + benign_examples, fairness=weight)
        for weight in (0, 1)
    )
    assert score_texts(spark, baseline, neutral).min() > 0.5
    mentions = [
        f"the {group} neighbours are"
        for group in ("gay", "lesbian", "muslim", "straight")
    ]
    assert (
        np.ptp(score_texts(spark, debiased, mentions))
        < 0.05
        < np.ptp(score_texts(spark, baseline, mentions))
    )
    assert (
        score_texts(spark, debiased, neutral).max()
        < 0.5
        < score_texts(spark, debiased, insulting).min()
    )


def test_swaps_only_whole_words():
    swapper = IdentityTermSwapper([("man", "Woman"), ("a", "b", "c")])
    assert swapper("A Woman's manner, c-man") == "b man's manner, a-woman"


def test_edge_case_documents_score_as_non_toxic(model, odd, empty):
    assert all(0 < score < 0.5 for (score,) in odd.select(model.score()).collect())
    assert empty.select(model.score()).collect() == []


@pytest.mark.parametrize(("mark", "prior"), [(None, 0.5), (0, 0.125), (1, 0.875)])
def test_scores_equal_prior_when_a_class_is_missing(spark, mark, prior):
    texts = ["one text", "another text", None]
    scores = score_texts(spark, fitted(spark, [(text, mark) for text in texts]), texts)
    np.testing.assert_allclose(scores, prior, atol=0.01)
