"""Test that Viterbi segmentation is optimal and produces the same token ids as SentencePiece."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staywise.llm.jobs import PIECE_MODEL
from staywise.llm.sentence_pieces import Lattice, PieceCodec, SentencePieces
from staywise.llm.tokenizing import resolve_tokenizer_path
from staywise.sources.storage import create_small_df

PIECE_SCORES = {
    "▁": -2.5,
    "a": -3.0,
    "b": -3.25,
    "ab": -4.125,
    "ba": -3.5,
    "aba": -7.75,
    "▁b": -5.0625,
}
TEXT_FRAGMENTS = [*"aeht .\n\r語😀▁", "    ", "the", "ing", "<s>", "=="]


def field(field_number, payload):
    """Encode a short, length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model():
    """Build a serialized model with an unknown piece, the PIECE_SCORES pieces and no byte fallback."""
    unknown_piece = field(1, b"<unk>") + b"\x18\x02"
    pieces = [
        field(1, p.encode()) + struct.pack("<Bf", 0x15, s)
        for p, s in PIECE_SCORES.items()
    ]
    normalizer_spec = field(3, field(1, b"identity"))
    return (
        b"".join(field(1, piece) for piece in [unknown_piece, *pieces])
        + normalizer_spec
    )


def enumerate_segmentations(text):
    if not text:
        return [[]]
    return [
        [p, *rest]
        for p in PIECE_SCORES
        if text.startswith(p)
        for rest in enumerate_segmentations(text[len(p) :])
    ]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieces(spark, resolve_tokenizer_path(PIECE_MODEL))


@given(st.text("ab▁", max_size=12))
def test_viterbi_finds_highest_scoring_segmentation(text):
    actual = Lattice(PIECE_SCORES, by_merges=False).split(text)
    candidates = enumerate_segmentations(text)
    assert actual in candidates
    assert sum(map(PIECE_SCORES.get, actual)) == max(
        sum(map(PIECE_SCORES.get, split)) for split in candidates
    )


@given(st.lists(st.text("ab cé", max_size=30), min_size=1))
def test_unigram_model_matches_reference_ids(texts):
    actual = PieceCodec(make_unigram_model()).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=make_unigram_model()).encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_bpe_model_matches_reference_ids_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode, texts))
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_edge_case_texts_round_trip(pieces, library, odd, empty):
    columns = "text", pieces.encode(), pieces.decode(pieces.encode())
    for text, ids, decoded in odd.select(*columns).collect():
        assert ids == library.encode(text or "") and decoded == (text or "")
    assert empty.select(*columns).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, pieces, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([0])
    cases = [
        (None, ""),
        ([1, *word_ids, 2], "word"),
        ([*word_ids, None, -5, 10**6], "word" + 3 * unknown_text),
        ([*word_ids, library.piece_to_id("<0xFF>")], "word\ufffd"),
    ]
    df = create_small_df(spark, cases, "ids array<int>, wanted string")
    assert all(
        actual == expected
        for actual, expected in df.select(pieces.decode("ids"), "wanted").collect()
    )
