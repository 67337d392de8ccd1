"""Synthetic text generators and helpers for the LLM corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.storage import create_small_df

SYLLABLES = "ba ker in tor sa mu el dre os ni qua lé".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "key row item node part bin offset kept score label host layout sequence_id".split()
)


def make_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic prose with punctuation and line breaks."""
    words = rng.choices(VOCABULARY, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


def make_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate prose corrupted with symbols, list delimiters, all caps or repeated words."""
    words = make_prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[:8] for _ in range(n_words // 8)),
        ]
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, duplicate and very long texts, plus Unicode edge cases."""
    rng = random.Random(0)
    duplicate_text = make_prose(rng, 60)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "It's 12 o'clock...  (really?!)\r\n\r\n'tis <|endoftext|>x </s>",
        "İstanbul ΣΑΣ J\u030c e\u0301 \u0301 ﬁn\u00a0de\u2028語語 😀\x00 a\x1fb \ufffd",
        "same line\n \nsame line\n \nsame line \nother\n" * 3,
        "la " * 40,
        duplicate_text,
        duplicate_text,
        "x" * 5_000,
        make_prose(rng, 160_000),
    ]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts with unsorted ids, plus a null id, a duplicate id and a duplicate row."""
    rows = [(i * 37 % 101 - 9, text) for i, text in enumerate(make_edge_case_texts())]
    return [
        *rows,
        rows[5],
        (rows[3][0], "another text"),
        (None, "no id"),
        (2**62, "far out"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each colliding name, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "a.b"]}
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ids_of(packed: bytes) -> list[int]:
    """Unpack little-endian 32-bit token ids."""
    return np.frombuffer(packed, "<u4").tolist()
