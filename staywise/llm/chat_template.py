"""Format canonical turns as training text with a loss mask, and parse both back losslessly.

A control string inside a message must not be able to end its turn or start a new one. To prevent
this injection, backslashes are doubled and a backslash is inserted after the first character of each
control string. Control strings then appear in the output only where the template emits them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.llm.batches import map_texts, whole_text
from staywise.llm.chat_layouts import ASSISTANT

_SPANS_SCHEMA = "array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``begin``, role, ``separator``, text and ``end``.

    ``reserved`` lists additional special tokens used by the tokenizer or by other templates.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = ASSISTANT

    def __post_init__(self) -> None:
        controls = self._controls
        has_overlap = any(
            control[offset:].startswith(other) or other.startswith(control[offset:])
            for i, control in enumerate(controls)
            for j, other in enumerate(controls)
            for offset in range(i == j, len(control))
        )
        if has_overlap or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash and no overlap"
            )

    def format(self, turns: Column | str = "turns") -> Column:
        """Format an array of turns as text. An empty array gives an empty string, and null gives null.

        A null role or text is treated as an empty string.
        """
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._pieces(turn))), ""
        )

    def loss_spans(self, formatted: Column | str) -> Column:
        """Return the trained role's text spans as a 0-based ``start`` and a ``length`` in code points.

        Empty text gives a zero-length span. To train a model to stop, extend each span to cover ``end``.
        """
        prefix = re.escape(f"{self.begin}{self.trained_role}{self.separator}")
        pattern = re.compile(f"{prefix}(.*?){re.escape(self.end)}", re.DOTALL)

        def find_spans(texts: pa.Array) -> list[list[tuple[int, int]]]:
            matches_per_text = map(pattern.finditer, texts.to_pylist())
            return [
                [(match.start(1), len(match[1])) for match in matches]
                for matches in matches_per_text
            ]

        return map_texts(find_spans, _SPANS_SCHEMA, formatted)

    def parse(self, formatted: Column | str) -> Column:
        """Parse the output of :meth:`format` back into turns. Null text gives an empty array."""
        begin, separator, end = map(re.escape, (self.begin, self.separator, self.end))
        bodies = F.regexp_extract_all(
            whole_text(formatted), F.lit(f"(?s){begin}(.*?){end}")
        )
        return F.transform(
            F.transform(bodies, lambda body: F.split(body, separator, 2)),
            lambda pair: F.struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``; :func:`unescape` reverses this."""
        backslashes_escaped = F.replace(whole_text(text), F.lit("\\"), F.lit("\\\\"))
        control_pattern = "|".join(map(re.escape, self._controls))
        return F.regexp_replace(
            backslashes_escaped, f"(?s)(?={control_pattern}).", r"$0\\"
        )

    @property
    def _controls(self) -> list[str]:
        return [self.begin, self.separator, self.end, *self.reserved]

    def _pieces(self, turn: Column) -> list[Column]:
        role = self.escape(turn["role"])
        text = self.escape(turn["text"])
        return [F.lit(self.begin), role, F.lit(self.separator), text, F.lit(self.end)]


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by any template."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_masked_text(formatted: Column | str, spans: Column | str) -> Column:
    """Concatenate and unescape the text covered by the loss mask ``spans``."""
    parts = F.transform(
        spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(F.array_join(parts, ""))
