"""URL filtering: explicit rules take precedence, and a trained model classifies the rest."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm import ragged
from staywise.llm.batches import map_texts, whole_text
from staywise.llm.hashing import hash_ngrams
from staywise.llm.labelled import SampleLimit, collect_examples
from staywise.llm.logistic import (
    SPARSE_ROW_SCHEMA,
    LinearScorer,
    SparseRows,
    fit_logistic,
)

ALLOW, BLOCK = "allow", "block"
SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=4 * 2**20)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Each n-gram length gets 2**_HASH_BITS feature columns for hosts and as many for paths.
_NGRAM_LENGTHS = (3, 4, 5)
_HASH_BITS = 15
_N_FEATURES = 2 * len(_NGRAM_LENGTHS) << _HASH_BITS


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``.

    Path matching is case-sensitive; host matching ignores ASCII case.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if not re.fullmatch(r"[^./?#][^/?#]*", self.host):
            raise ValueError(
                f"a host is a bare name such as 'example.com', not {self.host!r}"
            )
        if not re.fullmatch(r"(/[^?#]*)?", self.path):
            raise ValueError(
                f"a path starts with a slash and has no query, unlike {self.path!r}"
            )

    @property
    def name(self) -> str:
        """The host and path as one string, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, hosts: Column, paths: Column) -> Column:
        """Return whether the rule matches a URL's :func:`host` and :func:`path`."""
        domain = _ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), hosts).endswith(domain) & paths.startswith(
            self.path
        )


def host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to a ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(F.regexp_extract(whole_text(url), _HOST_AND_PATH_PATTERN, 1))


def path(url: Column | str) -> Column:
    """Extract the text after the :func:`host`, up to a ``?`` or ``#``."""
    return F.regexp_extract(whole_text(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlFilter:
    """A logistic regression on hashed character n-grams of host and path."""

    model: LinearScorer
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample: SampleLimit = SAMPLE_LIMIT, l2: float = 0.1
    ) -> Self:
        """Train on a bounded ``sample`` of rows with a ``url`` and a ``blocked`` label.

        Rows missing either value are ignored. A URL unlike any training example scores close to
        the base rate of blocked URLs, and a model fitted on empty input blocks nothing.
        """
        examples_df = labelled.selectExpr("url AS text", "int(blocked) AS label")
        url_parts = host("text"), path("text")
        ngrams = map_texts(
            lambda *arrays: _ngram_features(*arrays).to_arrow(),
            SPARSE_ROW_SCHEMA,
            *url_parts,
        )
        features, labels = collect_examples(examples_df, ngrams, sample)
        rows = SparseRows.from_arrow(features)
        # Repeat each label with an empty feature row to anchor the intercept to the base rate.
        augmented_rows = rows._replace(
            offsets=np.pad(rows.offsets, (0, len(labels)), mode="edge")
        )
        return cls(fit_logistic(augmented_rows, np.tile(labels, 2), _N_FEATURES, l2))

    def judge(self, pages: DataFrame, rules: Iterable[UrlRule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns based on ``url``.

        The longest matching rule wins, with ties going to the first listed. If none matches,
        ``rule`` is null and the URL is blocked when its score exceeds the threshold. A null URL, or
        one without ``://``, has an empty host and path. Existing columns with these names are
        overwritten. The rules compile to a single expression, so they suit hundreds of overrides
        rather than a full blocklist.
        """
        rule_matches = [
            F.when(
                rule.fits(F.col("host"), F.col("path")),
                F.lit([rule.name, rule.verdict]),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
        score = map_texts(self._scores, "double", "host", "path")
        verdict = F.coalesce(
            best_match[1], F.when(score > self.threshold, BLOCK).otherwise(ALLOW)
        )
        parsed_df = pages.withColumns({"host": host("url"), "path": path("url")})
        return parsed_df.withColumns(
            {"rule": best_match[0], "verdict": verdict, "score": score}
        )

    def _scores(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(self.model.probabilities(_ngram_features(hosts, paths)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _ngram_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Hash character n-grams, delimiting both ends so a whole 'ads' label differs from 'roads'."""
    delimited = [
        _to_delimited_bytes(hosts, "."),
        _to_delimited_bytes(pc.ascii_lower(paths), "/"),
    ]
    hash_groups = (hash_ngrams(*part, n) for part in delimited for n in _NGRAM_LENGTHS)
    return SparseRows.of_hashes(_HASH_BITS, *hash_groups)


def _to_delimited_bytes(
    strings: pa.Array, delimiter: str
) -> tuple[np.ndarray, np.ndarray]:
    return ragged.from_binary(
        pc.binary_join_element_wise(delimiter, strings.cast("string"), delimiter, "")
    )
