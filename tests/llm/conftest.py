"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from staywise.llm.jobs import WORD_TOKENIZER
from staywise.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_documents, make_documents_df


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to reference token IDs with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, make_edge_case_documents())


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
