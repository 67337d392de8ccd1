"""SentencePiece encoding and decoding, using one Viterbi pass over an Aho-Corasick automaton.

At each position, the automaton's output links list the pieces that end there, and each piece
relaxes the best score for that position. In a unigram model, a piece's score is its log
probability. In a BPE model, scores are merge ranks and cannot be meaningfully summed. Instead, a
transition has zero cost if rerunning BPE on the previous and current piece gives the same two
pieces, and is disallowed otherwise. The only valid path is then the BPE segmentation (Berglund and
van der Merwe, Formalizing BPE Tokenization, 2023). The ids therefore match those of the
``sentencepiece`` library, which is used only to read the model file and normalise the texts.
"""

import math
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staywise.llm import ragged
from staywise.llm.batches import (
    map_texts,
    broadcast_model_loader,
    record,
    slice_by_size,
)
from staywise.llm.tokenizing import ENCODE_BYTES, ID_LIST_TYPE, WordCache
from staywise.llm.words import Words

# The character that represents a space in pieces, and the penalty subtracted from the lowest piece
# score to score an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 2**18
_IDS_PER_SLICE = 2**20


class Lattice:
    """Finds the best segmentation of a text into scored pieces and unknown characters."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._stays_apart = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merges_into) if by_merges else None
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if by_merges else score)
            )
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Return the pieces on the Viterbi path, breaking ties by the longer last piece."""
        matches = self._automaton.iter(text)
        if unknown_chars := {char for char in text if char not in self._scores}:
            unknown_matches = [
                (pos, (c, 1, self._unknown_score))
                for pos, c in enumerate(text)
                if c in unknown_chars
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_score = [0.0] + [-math.inf] * len(text)
        last_piece = [""] * (len(text) + 1)
        is_valid_pair = self._stays_apart
        for pos, (piece, length, score) in matches:
            end = pos + 1
            score += best_score[end - length]
            if score > best_score[end] and (
                not is_valid_pair or is_valid_pair(last_piece[end - length], piece)
            ):
                best_score[end], last_piece[end] = score, piece

        pieces, end = [], len(text)
        while end:
            pieces.append(last_piece[end])
            end -= len(last_piece[end])
        return pieces[::-1]

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right``, best score first, gives the same two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while scores := [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]:
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])


class PieceCodec:
    """Encodes and decodes Arrow arrays with a unigram or BPE SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = (
            " " if model.normalize("a").startswith(_SPACE_MARKER) else ""
        )

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._lattice = Lattice(scores, by_merges=not _is_unigram(model))
        self._cuts = self._cuts_outside_pieces()
        self._cache = WordCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        return ragged.to_lists(*self._cache.ids_of(Words.cut(normalised, self._cuts)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to texts."""
        texts = []
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for row_slice in slice_by_size(lengths, _IDS_PER_SLICE):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
            data, byte_offsets = ragged.from_binary(self._surfaces.take(valid_ids))
            raw_texts = ragged.to_binary(
                data, byte_offsets[ragged.lengths_to_offsets(lengths[row_slice])]
            ).to_pylist()
            decoded = (raw.decode(errors="replace") for raw in raw_texts)
            texts.append([text.removeprefix(self._added_prefix) for text in decoded])
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _cuts_outside_pieces(self) -> np.ndarray:
        """Build a lookup table of the byte pairs between which a text can be split into chunks.

        Every segmentation has a boundary between two characters that are not adjacent in any piece.
        """
        can_split = np.ones((256, 256), dtype=bool)
        can_split[:, 0x80:0xC0] = False
        if not self._byte_ids:
            # Consecutive unknown characters collapse to one id, so they must stay in one chunk.
            maybe_unknown = [
                byte
                for byte in range(256)
                if byte >= 0x80 or chr(byte) not in self._ids
            ]
            can_split[np.ix_(maybe_unknown, maybe_unknown)] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._encode_chunk, chunks.to_pylist()), ID_LIST_TYPE, size=len(chunks)
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for piece in self._lattice.split(chunk):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids


class SentencePieces:
    """Builds column expressions that encode and decode with a local SentencePiece model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec: Callable[[], PieceCodec] = broadcast_model_loader(
            spark, PieceCodec, model_path
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text without BOS or EOS ids. A null or empty text gives an empty array.

        Out-of-vocabulary characters use byte fallback if available, and the unknown id otherwise.
        """
        get_codec = self._codec
        return map_texts(
            lambda t: get_codec().encode(t),
            "array<int>",
            text,
            slice_bytes=ENCODE_BYTES,
        )

    def encode_checked(self, text: Column | str = "text") -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if they decode back to the text."""
        get_codec = self._codec

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return record(ids=ids, round_trip=pc.equal(get_codec().decode(ids), texts))

        schema = "struct<ids: array<int>, round_trip: boolean>"
        return map_texts(encode_and_verify, schema, text, slice_bytes=ENCODE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. A null or empty array gives an empty string.

        Control ids are dropped, null or out-of-range ids decode as unknown, and invalid UTF-8 bytes
        become U+FFFD. A text round-trips unless the model's normalisation changes it or it contains
        U+2581, which decodes as a space.
        """
        get_codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return F.arrow_udf(decode, "string")(ids)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library doesn't expose the type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
