"""Tests for linking tool calls to their results. All chat turns are synthetic."""

import json

import pytest

from tests.llm.corpora import make_documents_df
from ticklake.llm.tool_calls import format_tool_chats

STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"pattern": "^[A-Z]"}},
    "required": ["city"],
}
TOOL_SCHEMAS = {
    "any": {},
    "route": {
        "type": "object",
        "properties": {
            "stops": {"type": "array", "items": STOP_SCHEMA, "maxItems": 2},
            "seats": {"type": ["integer", "null"], "minimum": 1},
            "mode": {"anyOf": [{"enum": ["rail", "road"]}, {"type": "boolean"}]},
        },
        "required": ["stops"],
        "additionalProperties": False,
    },
}


def make_tool_call(call_id: str, name: str = "any", **arguments) -> str:
    body = json.dumps({"name": name, "id": call_id, "arguments": arguments}, indent=1)
    return f"<tool_call>{body}</tool_call>"


def result(call_id: str, content="done") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def make_ref(call_id: str) -> dict:
    return {"$ref": call_id}


CHAINED_CALLS = "".join(
    make_tool_call(f"n{i}", x=make_ref(f"n{i + 1}")) for i in range(60)
) + make_tool_call("n60")
STRING_ARGUMENTS_CALL = json.dumps(
    {"id": "s", "name": "route", "arguments": '{"stops": 5}'}
)
REVERSE_ORDER_CALLS = (
    make_tool_call("c", z=[make_ref("a"), make_ref('"b')])
    + make_tool_call('"b', y=make_ref("a"))
    + make_tool_call("a")
)
INVALID_ARGUMENTS = {
    "stops": [{"city": "oslo"}, {}, 3],
    "seats": 0.5,
    "mode": "air",
    "y": 1,
}
MESSAGES = [
    (1, 0, "user", f'Say "é" [twice]\n{make_tool_call("not a call")}'),
    (1, 1, "assistant", f"On it. {REVERSE_ORDER_CALLS}"),
    (1, 2, "tool", result("c", {"z": 1.5, "a": {"y": None, "b": [2, 1]}})),
    (1, 3, "user", "Hurry"),
    (1, 4, "tool", result("a")),
    (1, 5, "tool", result('"b')),
    (1, 6, "assistant", make_tool_call("d", earlier=make_ref("a"))),
    (1, 7, "tool", result("d")),
    (2, 0, "tool", result("a")),
    (
        2,
        1,
        "assistant",
        make_tool_call("a", x=make_ref("b"))
        + make_tool_call("b", x=make_ref("a"))
        + make_tool_call("c", x=make_ref("e")),
    ),
    (
        2,
        2,
        "assistant",
        make_tool_call("a") + make_tool_call("e", "fly") + "<tool_call>{oops",
    ),
    (2, 3, "tool", result("a", "again")),
    (2, 4, "tool", result("d")),
    (2, 5, "tool", "plain"),
    (
        3,
        0,
        "assistant",
        make_tool_call("ok", "route", stops=[{"city": "Oslo"}], seats=None, mode=True),
    ),
    (3, 1, "assistant", make_tool_call("r", "route", stops=make_ref("ok"), seats=2.0)),
    (3, 2, "assistant", make_tool_call("x", "route", **INVALID_ARGUMENTS)),
    (
        3,
        3,
        "assistant",
        make_tool_call("y", "route", seats="2")
        + f"<tool_call>{STRING_ARGUMENTS_CALL}</tool_call>",
    ),
    (4, 0, "assistant", "word " * 200_000 + CHAINED_CALLS),
    *[(None, None, None, None), (None, None, "assistant", make_tool_call("a"))] * 2,
    (None, 1, "tool", result("a")),
    (None, 1, "assistant", None),
]


def format_chats(spark, rows, tools=TOOL_SCHEMAS):
    schema = "conv_id long, turn long, role string, text string"
    return format_tool_chats(make_documents_df(spark, rows, schema), tools)


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    rows_by_conv_id = {}
    for row in format_chats(spark, MESSAGES).orderBy("place").collect():
        rows_by_conv_id.setdefault(row.conv_id, []).append(row)
    return rows_by_conv_id


def test_results_follow_calls_in_dependency_order(chats):
    assert [row.turn for row in chats[1]] == [0, 1, 4, 5, 2, 3, 6, 7]
    message = json.loads(chats[1][1].json)
    assert [call["id"] for call in message["tool_calls"]] == ["a", '"b', "c"]
    assert message["content"] == "On it."
    assert json.loads(chats[1][0].json) == {"role": "user", "content": MESSAGES[0][3]}
    assert not any(row.problems for row in chats[1])
    chained_ids = [call["id"] for call in json.loads(chats[4][0].json)["tool_calls"]]
    assert chained_ids == [f"n{i}" for i in range(60, -1, -1)]


def test_json_is_canonical(chats):
    for text in (row.json for rows in chats.values() for row in rows):
        json_options = {
            "sort_keys": True,
            "separators": (",", ":"),
            "ensure_ascii": False,
        }
        assert text == json.dumps(json.loads(text), **json_options)


def test_invalid_links_are_reported(chats):
    missing_results = ["b: missing_result", "c: missing_result"]
    assert {row.turn: row.problems for row in chats[2]} == {
        0: ["early_result"],
        1: ["a: cycle", "b: cycle", *missing_results, "c: unknown_reference"],
        2: [
            "?: malformed_call",
            "a: duplicate_id",
            "e: missing_result",
            "e: unknown_tool",
        ],
        3: ["duplicate_result"],
        4: ["orphan_result"],
        5: ["malformed_result"],
    }


def test_arguments_are_validated(chats):
    errors = [
        [error for error in row.problems if "missing_result" not in error]
        for row in chats[3]
    ]
    assert errors[:2] == [[], []]
    assert [error.removeprefix("x: $.") for error in errors[2]] == [
        *[
            "mode anyOf",
            "seats minimum",
            "seats type",
            "stops maxItems",
            "stops[0].city pattern",
        ],
        *["stops[1].city required", "stops[2] type", "y additionalProperties"],
    ]
    assert errors[3] == ["s: $.stops type", "y: $.seats type", "y: $.stops required"]


def test_handles_null_and_duplicate_rows(chats):
    assert len(chats[None]) == 4 and not any(row.problems for row in chats[None])
    assert '{"content":null,"role":null}' in [row.json for row in chats[None]]


def test_accepts_empty_input_and_rejects_unsupported_schema(spark):
    assert format_chats(spark, [], {}).collect() == []
    with pytest.raises(ValueError, match="oneOf"):
        format_chats(spark, [], {"pick": {"properties": {"x": {"oneOf": []}}}})
