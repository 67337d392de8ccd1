"""Test that encoding distinct words matches the reference tokenizer's output on full texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staywise.llm.tokenizing import TextEncoder, WordCache, resolve_tokenizer_path
from staywise.llm.words import Words
from tests.llm.corpus import make_edge_case_texts

TEXT_FRAGMENTS = [*"aZ'sİΣ.,!<|7 \n\u00a0\u0301\u030c語", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request):
    path = resolve_tokenizer_path(request.param)
    encoder = TextEncoder(Path(path).read_bytes())
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    return assert_matches_reference


def test_edge_case_texts_match_reference_ids(assert_same_ids):
    assert_same_ids([text or "" for text in make_edge_case_texts()])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_arbitrary_texts_match_reference_ids(assert_same_ids, texts):
    assert_same_ids(texts)


@pytest.mark.parametrize(
    ("max_bytes", "asked_for"), [(1_000, "a bb c"), (20, "a bb bb c")]
)
def test_word_is_reencoded_only_after_cache_eviction(max_bytes, asked_for):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, max_bytes)
    actual = [
        cache.ids_of(Words.of(pa.array([text])))[0].tolist()
        for text in ("a bb a", "bb c")
    ]
    assert actual == [[1, 2, 1], [2, 1]]
    assert cache_misses == asked_for.split()
