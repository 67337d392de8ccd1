"""Validate wavelet matrix and token shard queries against a plain token array."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from staywise.llm.token_shards import Shard, TokenCorpus
from staywise.llm.wavelet import WaveletMatrix
from staywise.sources.storage import UnfinishedTableError
from tests.llm.corpus import (
    ids_of,
    make_edge_case_documents,
    make_prose,
    make_documents_df,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_setting


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("n_tokens", [1, 2, 3, 256, 257, 100_000])
def test_wavelet_matrix_queries_match_plain_array(length, n_tokens):
    rng = np.random.default_rng(length)
    ids = 3 * rng.integers(n_tokens, size=length)
    matrix = WaveletMatrix.of(ids)
    positions = rng.permutation(length)[:500]
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in [*ids[:3], 1]:
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert matrix.count(token, start, stop) == np.sum(ids[start:stop] == token)
        assert matrix.count(token, stop, start) == 0
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [make_prose(rng, rng.randrange(400)) for _ in range(300)]


@pytest.fixture(scope="module")
def tokens(texts, library_ids):
    """Return (position, token, doc_id, offset) for every token in the corpus."""
    encoded_docs = ([*library_ids(text), 2] for text in texts)
    records = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(encoded_docs)
        for offset, token in enumerate(ids)
    ]
    return [(position, *record) for position, record in enumerate(records)]


@pytest.fixture(scope="module")
def corpus(spark, texts, tokenizer_path, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    documents_df = make_documents_df(spark, enumerate(texts))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return TokenCorpus.write(
            documents_df, output_dir, tokenizer_path, 2, shard_tokens=15_000
        )


def test_reads_counts_and_locates_tokens_across_shards(corpus, tokens):
    expected = tokens[::997]
    assert (
        collect_sorted_rows(
            corpus.tokens_at([-1, *(pos for pos, *_ in expected), len(tokens)])
        )
        == expected
    )
    token, window = tokens[5][1], [token for _, token, *_ in tokens[123:50_000]]
    assert collect_sorted_rows(corpus.occurrences(token)) == [
        (p, *location) for p, t, *location in tokens if t == token
    ]
    counts_df = corpus.count([2, token, 2, 49_000], 123, 50_000)
    assert dict(counts_df.collect()) == {
        token_id: window.count(token_id) for token_id in (2, token, 49_000)
    }


def test_selective_query_prunes_shard_files(spark, corpus, tokens):
    last_token_df = corpus.tokens_at([len(tokens) - 1])
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert "GreaterThanOrEqual(part,7)" in get_physical_plan(last_token_df)
    assert last_token_df.collect() == tokens[-1:]
    assert corpus.count([2], start=len(tokens)).collect() == [(2, 0)]


def test_each_shard_is_one_compressed_file_readable_without_spark(
    corpus, texts, tokens
):
    files = list(Path(corpus.store.root, "shards.parquet").glob("*.parquet"))
    shards = sorted(map(Shard.open, files), key=lambda shard: shard.doc_ids[0].as_py())
    assert len(files) > 8 and sum(file.stat().st_size for file in files) < 1.5 * len(
        tokens
    )
    assert np.concatenate([shard.doc_ids for shard in shards]).tolist() == list(
        range(len(texts))
    )
    decoded = np.concatenate([shard.tokens.decode() for shard in shards])
    assert decoded.tolist() == [token for _, token, *_ in tokens]


def test_edge_case_documents_round_trip_in_doc_id_order(
    odd, tokenizer_path, library_ids, store
):
    stored_df = TokenCorpus.write(
        odd, store.root, tokenizer_path, 2, shard_tokens=100
    ).documents()
    rows = sorted(stored_df.collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in make_edge_case_documents()
    ]
    actual = [(row.doc_id, ids_of(row.ids)) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]
    assert [row.start + row.n_tokens for row in rows] == list(
        np.cumsum([len(ids) for _, ids in actual])
    )


def test_empty_corpus_is_readable_and_not_overwritten(empty, tokenizer_path, store):
    assert (
        TokenCorpus.write(empty, store.root, tokenizer_path, 2).documents().collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenCorpus.write(empty, store.root, tokenizer_path, 2)


def test_reading_incomplete_write_raises(corpus, store):
    store.write("shards", corpus.store.read("shards"))
    with pytest.raises(UnfinishedTableError):
        TokenCorpus(store).documents()
