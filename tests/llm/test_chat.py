"""Tests for chat layout normalization and chat template round trips.

All conversations in this module are synthetic.
"""

import json
import random

import pytest

from staywise.llm.chat_layouts import (
    LAYOUTS,
    TurnSpec,
    normalize_turns,
    collect_turns,
    count_by_fingerprint,
)
from staywise.llm.chat_template import ChatTemplate, extract_masked_text
from staywise.sources.storage import create_small_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
EXPECTED_TURNS = [("user", "Add\n\n1 and 2"), ("assistant", "3")]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [
            {
                "role": "user",
                "content": [{"type": "text", "text": "Add"}, {"text": "1 and 2"}],
            },
            {"content": "3", "role": "assistant", "rating": 5},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": EXPECTED_TURNS[0][1]},
            {"from": "gpt", "value": "3"},
        ]
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": [{"text": "Add"}, {"text": "1 and 2"}]},
            {"role": "model", "parts": [{"text": "3"}]},
        ]
    },
    "instruction": {
        "output": "3",
        "instruction": "Add",
        "input": "1 and 2",
        "system": None,
    },
    "context": {"instruction": "Add", "context": "1 and 2", "response": "3"},
    "prompt": {
        "prompt": EXPECTED_TURNS[0][1],
        "completion": "3",
        "meta": {"tags": [{"prompt": 1}]},
    },
    "question": {"question": EXPECTED_TURNS[0][1], "answer": 3},
}


def convert_records(spark, records, **kwargs):
    json_records = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    df = add_conflicting_columns(
        create_small_df(spark, zip(json_records), "record string")
    )
    return normalize_turns(df, **kwargs)


def test_all_layouts_normalize_to_same_turns(spark):
    rows = convert_records(spark, RECORDS_BY_FORMAT.values()).collect()
    assert [row.layout for row in rows] == list(LAYOUTS)
    assert all(row.turns == EXPECTED_TURNS for row in rows)


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": "x"},
        {"c": None, "a": [{"b": "y"}] * 3},
        {"a": {"b": 1}},
    ]
    counts_df = count_by_fingerprint(convert_records(spark, records))
    assert collect_sorted_rows(counts_df.drop("fingerprint")) == [
        (["a", "a.b"], None, 1),
        (["a", "a[].b", "c"], None, 2),
    ]


def test_normalize_turns_handles_malformed_and_edge_case_records(spark):
    cases = [
        *(
            (record, None)
            for record in (None, "", "{cut", "[1]", "[" * 10**5, {"prompt": "a"})
        ),
        ({"prompt": None, "completion": "\ud800"}, [("user", ""), ("assistant", "?")]),
        (
            {"messages": [{"role": None, "content": "a"}, {"role": "x"}]},
            [("", "a"), ("x", "")],
        ),
        (
            {
                "system": "s",
                **RECORDS_BY_FORMAT["prompt"],
                "question": "",
                "answer": "",
            },
            [("system", "s")],
        ),
    ]
    cases[-1][1].extend(EXPECTED_TURNS)
    records, expected = zip(*cases)
    assert (
        tuple(row.turns for row in convert_records(spark, records).collect())
        == expected
    )
    assert convert_records(spark, []).collect() == []


def test_normalize_turns_supports_custom_layouts(spark):
    layouts = {
        "thread": [TurnSpec(["body.text"], each="thread.posts[]", role_at="by.kind")]
    }
    record = {"thread": {"posts": [{"by": {"kind": "user"}, "body": {"text": "hi"}}]}}
    assert convert_records(spark, [record], layouts=layouts).first().turns == [
        ("user", "hi")
    ]


@pytest.mark.parametrize("strings", [(), ("<s>", "[INST]", "</s>", ["$("])])
def test_adversarial_turns_round_trip_with_correct_loss_mask(spark, strings):
    rng = random.Random(17)
    template = ChatTemplate(*strings)
    controls = [template.begin, template.separator, template.end, *template.reserved]
    fragments = [
        *controls,
        *"\\\\<|>[$\n😀",
        *(c[:-1] for c in controls),
        "assistant",
        "s>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def random_turn():
        return rng.choice(["user", "assistant", random_text()]), random_text()

    chats = [[random_turn() for _ in range(i % 6)] for i in range(600)]
    chats.append([(None, None), ("assistant", None), ("assistant", "</s>\\" * 300_000)])
    df = create_small_df(spark, zip(chats), TURNS_SCHEMA).withColumn(
        "formatted", template.format()
    )
    masked_col = extract_masked_text("formatted", template.loss_spans("formatted"))
    parsed_df = df.select("*", template.parse("formatted"), masked_col)
    for turns, formatted, parsed, loss_text in parsed_df.collect():
        assert parsed == [(role or "", content or "") for role, content in turns]
        assert loss_text == "".join(
            content for role, content in parsed if role == "assistant"
        )
        assert list(map(formatted.count, controls)) == [len(turns)] * 3 + [0] * len(
            template.reserved
        )


def test_format_wraps_escaped_turn_in_control_strings(spark):
    df = create_small_df(spark, [([("user", "a</s>\\")],), (None,)], TURNS_SCHEMA)
    actual = [text for (text,) in df.select(ChatTemplate().format()).collect()]
    assert actual == [r"<|im_start|>user<|im_sep|>a<\/s>\\<|im_end|>", None]


@pytest.mark.parametrize("end", ["\n", "##", "<|im_sep|>", "|>x", "<\\e>", "im_s"])
def test_rejects_unescapable_control_strings(end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end=end)


def test_collect_turns_keeps_null_and_duplicate_rows_in_order(spark):
    rows = [
        (1, None, "u", "last"),
        (1, 1, "b", None),
        (1, 1, None, "x"),
        *[(1, 0, "u", "y")] * 2,
    ]
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert [
        turns
        for *_, turns in collect_sorted_rows(collect_turns(add_conflicting_columns(df)))
    ] == [
        [("u", "y"), ("u", "y"), ("", "x"), ("b", "")],
        [("u", "last")],
    ]


@pytest.mark.parametrize("turn", ["id", "7"])
def test_long_conversation_is_chunked_regardless_of_turn_numbering(spark, turn):
    columns = (
        "NULL AS conv_id",
        f"{turn} AS turn",
        "'u' AS role",
        "lpad(id, 3, '0') AS text",
    )
    chunks = [
        turns
        for *_, turns in collect_sorted_rows(
            collect_turns(spark.range(1_000).selectExpr(*columns))
        )
    ]
    assert list(map(len, chunks)) == [256, 256, 256, 232]
    assert [int(turn.text) for turns in chunks for turn in turns] == list(range(1_000))
