"""Round-trip tests for chat layouts and the chat template. All conversations are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from sparehouse.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    normalize_conversations,
    collect_turns,
)
from sparehouse.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_chats,
    parse_chat,
    render_chat,
    unescape,
)
from sparehouse.operators import ranking
from sparehouse.operators.rows import create_lookup_df

FRAGMENTS = [
    "\\",
    "#",
    "### ",
    " ",
    ":",
    "\n",
    "<",
    "/turn>",
    "</turn>",
    "a",
    "\U0001f527",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
SAMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]


def convert_chats(spark, records, layouts=LAYOUTS):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    df = create_lookup_df(spark, ["number", "record"], enumerate(texts)).selectExpr(
        "*", "1 AS turns", "2 AS formatted"
    )
    return (
        format_chats(normalize_conversations(df, layouts)).orderBy("number").collect()
    )


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    text, spans = render_chat(turns)
    assert parse_chat(text) == turns
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:stop]) for start, stop in spans] == assistant_texts
    assert text.count(TURN_START) == text.count(TURN_END.strip()) == len(turns)


def test_all_layouts_normalize_to_same_turns(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": [{"text": "Hello"}]},
            ]
        },
        {
            "id": 7,
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ],
        },
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Hi"}]},
                {"role": "model", "parts": [{"text": "Hello"}]},
            ]
        },
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        {"question": "Hi", "answer": "Hello", "meta": {"tags": ["x"]}},
    ]
    rows = convert_chats(spark, records)
    assert [row.layout for row in rows] == [layout.name for layout in LAYOUTS]
    assert all(
        list(map(tuple, row.turns)) == parse_chat(row.formatted) == SAMPLE_CONVERSATION
        for row in rows
    )
    assert len({row.schema_fingerprint for row in rows}) == len(rows)


def test_fingerprint_ignores_values_and_key_order(spark):
    record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 2",
        "output": 3.50,
    }
    first, second = convert_chats(
        spark,
        [
            record,
            {"output": "", "input": None, "instruction": "x" * 500_000, "system": ""},
        ],
    )
    assert first.schema_fingerprint == second.schema_fingerprint
    assert parse_chat(first.formatted) == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3.5"),
    ]
    assert parse_chat(second.formatted) == [
        ("system", ""),
        ("user", "x" * 500_000),
        ("assistant", ""),
    ]


def test_preserves_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    nested = {
        "log": {
            "lines": [
                {"who": {"kind": "user"}, "says": "Hi"},
                {"who": {"kind": "bot"}, "says": "Hello"},
            ]
        }
    }
    rows = convert_chats(spark, [nested, "[1]", "{broken", "[" * 100_000, "", None])
    assert [row.schema_fingerprint is not None for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert {(row.layout, row.turns, row.formatted, row.loss_spans) for row in rows} == {
        (None,) * 4
    }

    custom_layout = Layout(
        "log",
        (TurnSpec(("says",), role_from="who.kind", each="log.lines[]"),),
        {"bot": "assistant"},
    )
    incomplete = {"messages": [{"role": None, "content": "\ud83d"}, {"role": "tool"}]}
    rows = convert_chats(spark, [nested, incomplete], [custom_layout, *LAYOUTS])
    assert [parse_chat(row.formatted) for row in rows] == [
        SAMPLE_CONVERSATION,
        [("", "�"), ("tool", "")],
    ]


def test_splits_long_conversation_into_consecutive_parts(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(ranking, "MIN_HOT_ROWS", 20)
    null_id_rows = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 0, "user", "same"),
        (None, 0, "user", "same"),
    ]
    long_chat_rows = [(1, turn, "user", str(turn)) for turn in range(95, -1, -1)]
    df = create_lookup_df(
        spark, ["conv_id", "turn", "role", "text"], null_id_rows + long_chat_rows
    ).selectExpr("*", "0 part", "0 one")
    null_id_part, *parts = (
        collect_turns(df, turns_per_part=10).orderBy("conv_id", "part").collect()
    )
    assert list(map(tuple, null_id_part.turns)) == [
        ("user", "same"),
        ("user", "same"),
        ("", ""),
        ("user", "last"),
    ]
    assert [len(part.turns) for part in parts] == [10] * 9 + [6]
    assert [turn.text for part in parts for turn in part.turns] == list(
        map(str, range(96))
    )
    assert format_chats(collect_turns(df.limit(0))).collect() == []
