"""Normalize chat records with different layouts into canonical turns of ``role`` and ``text``.

Records are JSON. A record's field paths, such as ``messages[].role``, are hashed into a schema
fingerprint. The fingerprint selects a declarative layout that specifies where the turns are, so
supporting a new source only requires a new entry in ``LAYOUTS``.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.batches import map_texts, expand_struct

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_PER_PART = 256

_CONVERTED_SCHEMA = (
    "struct<fingerprint: string, paths: array<string>, layout: string, "
    "turns: array<struct<role: string, text: string>>>"
)


class TurnSpec(NamedTuple):
    """Specifies how to extract a turn from a record, or one turn per element of the list at ``each``.

    Values at the ``text`` paths are joined with blank lines. The role is read from ``role_at`` if set,
    otherwise taken from ``role``, and is mapped through ``aliases``. An ``optional`` turn may be absent.
    """

    text: Sequence[str]
    role: str = ""
    each: str = ""
    role_at: str = ""
    aliases: Mapping[str, str] = {}
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this spec."""
        paths = () if self.optional else filter(None, (self.text[0], self.role_at))
        return {f"{self.each}.{path}".lstrip(".") for path in paths}

    def read(self, record: Any) -> Iterator[dict[str, str]]:
        """Yield the turns of a parsed record."""
        for item in _get_values_at_path(record, self.each):
            texts = [
                text
                for path in self.text
                for text in _iter_texts_at_path(item, path)
                if text
            ]
            role = (
                next(_iter_texts_at_path(item, self.role_at), "")
                if self.role_at
                else self.role
            )
            if texts or not self.optional:
                yield {"role": self.aliases.get(role, role), "text": "\n\n".join(texts)}


_SYSTEM_TURN = TurnSpec(["system"], SYSTEM, optional=True)
_ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT}

# Field mappings for widely used chat and instruction formats.
LAYOUTS: Mapping[str, Sequence[TurnSpec]] = {
    "messages": [
        _SYSTEM_TURN,
        TurnSpec(["content", "content[].text"], each="messages[]", role_at="role"),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnSpec(
            ["value"], each="conversations[]", role_at="from", aliases=_ROLE_ALIASES
        ),
    ],
    "contents": [
        TurnSpec(
            ["parts[].text"],
            each="contents[]",
            role_at="role",
            aliases={"model": ASSISTANT},
        )
    ],
    "instruction": [
        _SYSTEM_TURN,
        TurnSpec(["instruction", "input"], USER),
        TurnSpec(["output"], ASSISTANT),
    ],
    "context": [
        TurnSpec(["instruction", "context"], USER),
        TurnSpec(["response"], ASSISTANT),
    ],
    "prompt": [
        _SYSTEM_TURN,
        TurnSpec(["prompt"], USER),
        TurnSpec(["completion"], ASSISTANT),
    ],
    "question": [TurnSpec(["question"], USER), TurnSpec(["answer"], ASSISTANT)],
}


def normalize_turns(
    df: DataFrame, record_col: Column | str = "record", layouts: Mapping = LAYOUTS
) -> DataFrame:
    """Add each record's schema ``fingerprint``, field ``paths``, ``layout`` and ``turns`` as columns.

    The matching layout with the most required paths is used, with ties going to the first. Extra
    fields and field order are ignored. A null role or text becomes an empty string. Records that are
    null, invalid JSON or match no layout get a null layout and turns, so the caller can quarantine
    them. Existing columns with these four names are overwritten.
    """
    return expand_struct(
        df, map_texts(_RecordConverter(layouts), _CONVERTED_SCHEMA, record_col)
    )


def count_by_fingerprint(normalized_df: DataFrame) -> DataFrame:
    """Count records per fingerprint. Rows with a null layout show which layouts are worth adding."""
    return normalized_df.groupBy("fingerprint", "paths", "layout").agg(
        F.count("*").alias("n_records")
    )


def collect_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``turns`` arrays.

    A conversation spanning more than ``turns_per_part`` rows or turn numbers is split into parts;
    concatenate their formatted texts in ``part`` order. Null roles and texts become empty strings, and
    null turn numbers sort last. Rows with the same turn number are all kept, ordered by role and text.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias(
        "number"
    )
    numbered = df.select("conv_id", turn_number, F.struct(role, text).alias("turn"))
    # Bucket by turn number to spread long conversations across tasks; row numbers cap each part's size.
    bucketed = numbered.withColumn("stretch", F.expr(f"number DIV {turns_per_part:d}"))
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("number", "turn")
    )
    overflow = F.expr(f"(place - 1) DIV {turns_per_part:d}").alias("overflow")
    grouped = bucketed.withColumn("place", row_number).groupBy(
        "conv_id", "stretch", overflow
    )
    turns = F.sort_array(F.collect_list(F.struct("place", "turn")))["turn"].alias(
        "turns"
    )
    return grouped.agg(turns).selectExpr(
        "conv_id", "(stretch, overflow) AS part", "turns"
    )


class _RecordConverter:
    """Converts batches of records, caching the matched layout per fingerprint within each batch."""

    def __init__(self, layouts: Mapping[str, Sequence[TurnSpec]]):
        self._layouts = layouts
        self._required = {
            name: set().union(*(spec.required_paths() for spec in layout))
            for name, layout in layouts.items()
        }

    def __call__(self, records: pa.Array) -> list[tuple]:
        layout_cache: dict[str, str | None] = {}
        converted = []
        for record, paths in map(_parse_record, records.to_pylist()):
            fingerprint = xxhash.xxh3_64_hexdigest("\n".join(paths).encode())
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = self._best_layout(set(paths))
            layout_name = layout_cache[fingerprint]
            turns = layout_name and [
                turn
                for spec in self._layouts[layout_name]
                for turn in spec.read(record)
            ]
            converted.append((fingerprint, paths, layout_name, turns))
        return converted

    def _best_layout(self, paths: set[str]) -> str | None:
        candidates = (
            name for name, required in self._required.items() if required <= paths
        )
        return max(candidates, key=lambda name: len(self._required[name]), default=None)


def _parse_record(text: str) -> tuple[Any, list[str]]:
    """Parse a JSON record, keeping numbers as strings, and return it with its sorted field paths."""
    try:
        record = json.loads(text, parse_int=str, parse_float=str, strict=False)
        return record, sorted(map(_sanitize_utf8, set(_iter_field_paths(record, ""))))
    except (ValueError, RecursionError):
        return None, []


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, list):
        for element in value:
            yield from _iter_field_paths(element, f"{path}[]")
    elif isinstance(value, dict):
        for key, child in value.items():
            yield (child_path := f"{path}.{key}" if path else key)
            yield from _iter_field_paths(child, child_path)


def _get_values_at_path(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _iter_texts_at_path(record: Any, path: str) -> Iterator[str]:
    return (
        _sanitize_utf8(value)
        for value in _get_values_at_path(record, path)
        if isinstance(value, str)
    )


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with question marks."""
    return text if text.isascii() else text.encode(errors="replace").decode()
