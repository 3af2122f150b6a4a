"""Tool calls are matched to results, ordered, validated and serialized as canonical JSON. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from doorstep.llm.json_values import canonical_json, conforms_to_schema, parse_json
from doorstep.llm.tool_calls import (
    MAX_COLLECT_BYTES,
    TOOL_CALLS_SCHEMA,
    format_messages,
    format_transcripts,
    build_transcripts,
)
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.tables import make_df

MESSAGE_SCHEMA = f"conv_id string, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}

parametrize_gather_bytes = pytest.mark.parametrize(
    "gather_bytes", [MAX_COLLECT_BYTES, 0], ids=["within_tasks", "across_tasks"]
)


def make_tool_call(call_id, *depends_on, name="add", arguments='{"n": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(*calls):
    return {"role": "assistant", "tool_calls": list(calls)}


def result(call_id):
    return {"role": "tool", "text": "done", "tool_call_id": call_id}


def make_conversations(spark, **conversations):
    rows = [
        {"conv_id": conv_id, "turn": turn, **message}
        for conv_id, conversation in conversations.items()
        for turn, message in enumerate(conversation)
    ]
    return make_df(spark, random.Random(8).sample(rows, len(rows)), MESSAGE_SCHEMA)


@parametrize_gather_bytes
def test_orders_calls_after_dependencies_and_results_after_calls(
    spark, like_a_cluster, gather_bytes
):
    conversation = [
        {"role": "user", "text": 'Olá "x"\n'},
        make_assistant_message(
            make_tool_call("b", "a", arguments=' { "z": [1e2, 0.50], "n": 2.0 } '),
            make_tool_call("a"),
        ),
        result("b"),
        {"role": "assistant", "text": "3"},
        result("a"),
    ]
    messages_df = make_conversations(spark, one=conversation, other=conversation)
    transcripts = collect_dicts(
        build_transcripts(
            format_messages(messages_df.union(messages_df), TOOLS, gather_bytes)
        )
    )
    expected = (
        '{"messages":[{"content":"Olá \\"x\\"\\n","role":"user"},{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"n":1},"id":"a","name":"add"},'
        '{"arguments":{"n":2,"z":[100,0.5]},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"done","role":"tool","tool_call_id":"a"},{"content":"done","role":"tool","tool_call_id":"b"},'
        '{"content":"3","role":"assistant"}]}'
    )
    assert [(row["json"], row["n_calls"], row["valid"]) for row in transcripts] == [
        (expected, 2, True)
    ] * 2
    assert canonical_json(parse_json(expected)) == expected


@parametrize_gather_bytes
def test_reports_each_validation_error_without_dropping_messages(spark, gather_bytes):
    invalid_conversations = {
        "unknown_tool": [
            make_assistant_message(make_tool_call("a", name="subtract")),
            result("a"),
        ],
        "malformed_arguments": [
            make_assistant_message(make_tool_call("a", arguments='{"n": ')),
            result("a"),
        ],
        "invalid_arguments": [
            make_assistant_message(make_tool_call("a", arguments='{"n": true}')),
            result("a"),
        ],
        "missing_id": [make_assistant_message(make_tool_call(None))],
        "duplicate_call": [
            make_assistant_message(make_tool_call("a")),
            result("a"),
            make_assistant_message(make_tool_call("a")),
        ],
        "missing_result": [make_assistant_message(make_tool_call("a"))],
        "cyclic_dependency": [
            make_assistant_message(make_tool_call("a", "b"), make_tool_call("b", "a")),
            result("a"),
            result("b"),
        ],
        "unmet_dependency": [
            make_assistant_message(make_tool_call("a", "b")),
            result("a"),
            make_assistant_message(make_tool_call("b")),
            result("b"),
        ],
        "orphan_result": [result("a"), result(None)],
        "duplicate_result": [
            make_assistant_message(make_tool_call("a")),
            result("a"),
            result("a"),
        ],
    }
    valid_conversation = [
        make_assistant_message(make_tool_call("a")),
        result("a"),
        make_assistant_message(make_tool_call("b", "a")),
        result("b"),
    ]
    transcripts_df = build_transcripts(
        format_messages(
            make_conversations(
                spark, **invalid_conversations, sound=valid_conversation
            ),
            TOOLS,
            gather_bytes,
        )
    )
    expected = [
        (problem, [problem], len(conversation))
        for problem, conversation in invalid_conversations.items()
    ] + [("sound", [], 4)]
    assert collect_sorted_tuples(
        transcripts_df.select("conv_id", "problems", "n_messages")
    ) == sorted(expected)


@parametrize_gather_bytes
def test_long_conversation_is_topologically_sorted_across_parts(
    spark, like_a_cluster, gather_bytes
):
    rng = random.Random(9)
    assistant_messages = []
    results = []
    for turn in range(120):
        ids = [f"{turn}.{i}" for i in range(5)]
        calls = [
            make_tool_call(call_id, *rng.sample(ids[:i], rng.randrange(i + 1)))
            for i, call_id in enumerate(ids)
        ]
        assistant_messages.append(make_assistant_message(*rng.sample(calls, 5)))
        results += map(result, ids)
    messages_df = make_conversations(
        spark, long=assistant_messages + rng.sample(results, len(results))
    )
    parts = collect_dicts(
        format_transcripts(
            messages_df, TOOLS, messages_per_part=100, gather_bytes=gather_bytes
        ).orderBy("part")
    )
    assert [part["n_messages"] for part in parts] == [100] * 7 + [20] and all(
        part["valid"] for part in parts
    )

    messages = [
        message for part in parts for message in json.loads(part["json"])["messages"]
    ]
    seen_call_ids = []
    for turn in range(120):
        assistant_message, *tool_results = messages[6 * turn : 6 * turn + 6]
        for call, tool_result in zip(
            assistant_message["tool_calls"], tool_results, strict=True
        ):
            assert call["id"] == tool_result["tool_call_id"] and call["id"].startswith(
                f"{turn}."
            )
            assert set(call.get("depends_on", ())) <= set(seen_call_ids)
            seen_call_ids.append(call["id"])


def test_output_is_independent_of_gather_bytes(spark, like_a_cluster):
    rng = random.Random(10)
    ids = [None, *"abcdef"]
    rows = []
    for conv_id in [None, *map(str, range(60))]:
        for _ in range(rng.randrange(1, 16)):
            calls = [
                make_tool_call(rng.choice(ids), *rng.sample(ids, rng.randrange(3)))
                for _ in range(rng.randrange(4))
            ]
            message = rng.choice(
                [
                    make_assistant_message(*calls),
                    result(rng.choice(ids)),
                    result(rng.choice(ids)) | make_assistant_message(*calls),
                ]
            )
            rows.append(
                {"conv_id": conv_id, "turn": rng.choice([None, *range(6)]), **message}
            )
    messages_df = make_df(spark, rows + rows[::7], MESSAGE_SCHEMA)
    within_tasks, mixed, across_tasks = (
        collect_sorted_tuples(format_messages(messages_df, TOOLS, threshold))
        for threshold in (MAX_COLLECT_BYTES, 1500, 0)
    )
    assert within_tasks == mixed == across_tasks


def test_plan_for_small_conversations_has_one_shuffle_and_one_udf_pass(spark, capsys):
    format_transcripts(
        make_conversations(
            spark, one=[make_assistant_message(make_tool_call("a")), result("a")]
        ),
        TOOLS,
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange hashpartitioning"), plan.count("ArrowEvalPython")) == (
        1,
        1,
    )


@parametrize_gather_bytes
def test_handles_nulls_ties_long_texts_and_column_name_collisions(spark, gather_bytes):
    rows = [
        {},
        {"turn": 1, "text": "x" * 300_000},
        {"turn": 1, "text": ""},
        {"turn": 0, "tool_calls": [None, {}]},
    ]
    colliding_columns = dict.fromkeys(
        ["key", "at", "position", "json", "problems", "content"], F.lit(1)
    )
    input_dfs = (
        make_df(spark, input_rows, MESSAGE_SCHEMA).withColumns(colliding_columns)
        for input_rows in (rows, rows[::-1])
    )
    actual, actual_from_reversed = (
        collect_sorted_tuples(format_messages(df, TOOLS, gather_bytes))
        for df in input_dfs
    )
    assert actual == actual_from_reversed
    assert [(row[1], row[-1]) for row in actual] == [
        (0, ["missing_id", "unknown_tool"]),
        (1, []),
        (2, []),
        (3, []),
    ]
    assert actual[-1][3] == '{"content":null,"role":null}'


def test_handles_missing_tool_columns_and_empty_input(spark):
    messages_df = make_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert (
        build_transcripts(format_messages(messages_df, {})).first().json
        == '{"messages":[{"content":"hi","role":"user"}]}'
    )
    assert build_transcripts(format_messages(messages_df.limit(0), {})).isEmpty()
    with pytest.raises(ValueError, match="oneOf"):
        format_messages(messages_df, {"add": {"properties": {"n": {"oneOf": []}}}})


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 99_999,
    ],
    ids=lambda text: text[:15],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": ["number", "null"]}, None, "1"),
        ({"enum": [1, "a"]}, 1, True),
        ({"minimum": 1, "maximum": 2}, 2, 2.5),
        ({"minLength": 2}, "ab", "a"),
        ({"items": {"type": "string"}, "maxItems": 2}, ["a"], ["a", 1]),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            {"a": 1},
            {"b": 1},
        ),
        ({"properties": {"a": {"required": ["b"]}}}, {}, {"a": {}}),
    ],
)
def test_schema_keywords(schema, good, bad):
    assert conforms_to_schema(good, schema) and not conforms_to_schema(bad, schema)
