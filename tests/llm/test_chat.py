"""Tests for chat transcript formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from strandwise.llm import chat, jobs, json_values
from strandwise.llm.chat import TOOL_CALLS_SCHEMA, format_chats
from strandwise.llm.expressions import literal_table

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": "integer", "maximum": 7},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "noop": {}}
TURNS_SCHEMA = f"conv_id: long, turn: long, role: string, text: string, tool_calls: {TOOL_CALLS_SCHEMA}, tool_call_id: string"


def make_turn(conv_id, turn, role, text=None, calls=None, answers=None):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": role,
        "text": text,
        "tool_calls": calls,
        "tool_call_id": answers,
    }


def make_tool_call(call_id, *depends_on, name="noop", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def collect_transcripts(spark, rows, **options):
    conflicting_columns = dict.fromkeys(
        ["place", "message", "id", "conv", "call", "transcript"], lit(1)
    )
    transcripts_df = format_chats(
        literal_table(spark, rows, TURNS_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3),
        TOOLS,
        **options,
    )
    return {(row.conv_id, row.part): row for row in transcripts_df.collect()}


def get_message_contents(record):
    return [message["content"] for message in json.loads(record.transcript)["messages"]]


@pytest.fixture(scope="module")
def records(spark):
    weather_call = make_tool_call(
        "a", name="weather", arguments='{ "days": 2.0, "city": "Z\\u00fcrich" }'
    )
    invalid_calls = [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call(
            "c", "later", "nowhere", name="weather", arguments='{"days": 8, "hour": 1}'
        ),
        make_tool_call("d", name="teleport", arguments="{"),
        make_tool_call(None, None, name=None),
        None,
    ]
    rows = [
        make_turn(1, 0, "user", "Rain?"),
        make_turn(1, 1, "assistant", calls=[make_tool_call("b", "a"), weather_call]),
        make_turn(1, 2, "tool", "done", answers="b"),
        make_turn(1, 3, "user", "Well?"),
        *[make_turn(1, 4, "tool", 'say "no"\n', answers="a")] * 2,
        make_turn(2, 0, "assistant", "calls", invalid_calls),
        make_turn(2, 1, "tool", "first", answers="a"),
        make_turn(2, 2, "tool", "second", answers="a"),
        make_turn(
            2,
            3,
            "assistant",
            "again",
            [make_tool_call("later", "b"), make_tool_call("a")],
        ),
        make_turn(3, None, "user", "whenever"),
        make_turn(3, 0, "assistant", "x" * 300_000),
        *[make_turn(3, 0, "user", "tie")] * 2,
        make_turn(3, 1, None),
        make_turn(None, 0, "assistant", "lost", [make_tool_call("a")]),
        make_turn(None, 1, "tool", "found", answers="a"),
    ]
    return collect_transcripts(spark, rows)


def test_results_follow_their_calls_in_topological_order(records):
    record = records[1, 0]
    assert (record.n_messages, record.n_calls, record.n_results, record.problems) == (
        5,
        2,
        2,
        [],
    )
    assert record.transcript == (
        '{"messages":[{"content":"Rain?","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"city":"Zürich","days":2},"id":"a","name":"weather"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"noop"}]},'
        '{"content":"say \\"no\\"\\n","name":"weather","role":"tool","tool_call_id":"a"},'
        '{"content":"done","name":"noop","role":"tool","tool_call_id":"b"},{"content":"Well?","role":"user"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(records):
    record = records[2, 0]
    assert (get_message_contents(record), record.n_calls, record.n_results) == (
        ["calls", "first", "second", "again"],
        7,
        1,
    )
    assert set(record.problems) == {
        *[f"dependency_cycle: {call_id}" for call_id in "ab"],
        *[
            f"invalid_arguments: c {rule}"
            for rule in ("$ required", "$.days maximum", "$.hour unexpected")
        ],
        "malformed_arguments: d",
        *[
            f"missing_result: {call_id}"
            for call_id in ("a", "b", "c", "d", "later", None)
        ],
        "repeated_call_id: a",
        *[f"unknown_tool: {call_id}" for call_id in ("d", None)],
        "unlinked_result: a",
        *[f"unmet_dependency: {call_id}" for call_id in ("later", "nowhere")],
    }


def test_handles_nulls_duplicate_turns_and_long_texts(records):
    assert get_message_contents(records[3, 0]) == ["tie", "x" * 300_000, "", "whenever"]
    assert records[3, 0].problems == [
        "missing_turn",
        "repeated_turn: 0",
        "unknown_role: null",
    ]
    assert records[None, 0].problems == ["missing_result: a", "unlinked_result: a"]


def test_long_conversation_produces_single_ordered_transcript(spark):
    rows = [make_turn(1, turn, "user", f"turn {turn}") for turn in range(-7, 5000)]
    rows[4100:4101] = [
        make_turn(1, 4093, "assistant", "asks", [make_tool_call("a")]),
        make_turn(1, 9000, "tool", "late", answers="a"),
    ]
    [record] = collect_transcripts(spark, rows).values()
    assert (get_message_contents(record), record.problems) == (
        [row["text"] for row in rows],
        [],
    )


def test_oversized_conversation_splits_into_bounded_parts_that_reassemble(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "RUN_MESSAGES", 10)
    rows = [make_turn(None, turn, "user", f"turn {turn:03}") for turn in range(1, 96)]
    rows += [make_turn(None, 0, "user", f"stuck {i}") for i in range(300)]
    records = collect_transcripts(spark, rows, record_bytes=1000)
    parts = [records[None, part] for part in range(len(records))]
    assert max(part.n_messages for part in parts) < 40 and parts[0].problems == [
        "repeated_turn: 0"
    ]
    texts = [
        message["content"]
        for message in json.loads("".join(part.transcript for part in parts))[
            "messages"
        ]
    ]
    assert texts[300:] == sorted(texts[300:]) and sorted(texts) == sorted(
        row["text"] for row in rows
    )


def random_log(conv_id):
    """Generate a log with nested calls, forward and backward dependencies, cycles, and missing or duplicate call IDs."""
    rng, rows = random.Random(conv_id), []
    id_pool = [f"c{i}" for i in range(rng.choice([4, 12, 30]))]
    for turn in range(rng.randint(1, len(id_pool) + 4)):
        role = rng.choice(["user", "assistant", "tool", "tool"])
        call_ids = rng.sample(
            id_pool,
            0 if role == "user" else rng.choice([0, 0, 1, 2]) + (role == "assistant"),
        )
        calls = [
            make_tool_call(
                call_id,
                *set(rng.sample(id_pool, rng.choice([0, 0, 1]))) - set(call_ids),
            )
            for call_id in call_ids
        ]
        rows.append(
            make_turn(
                conv_id,
                turn,
                role,
                str(turn),
                calls,
                rng.choice(id_pool) if role == "tool" else None,
            )
        )
    return rows


def reference_turn_order(rows):
    """Return the turns in transcript order and the number of linked results, using linear scans."""

    def find_call_turn(call_id):
        return next(
            (
                row["turn"]
                for row in rows
                if call_id in [call["id"] for call in row["tool_calls"]]
            ),
            None,
        )

    def find_result_turn(call_id):
        return next(
            (row["turn"] for row in rows if row["tool_call_id"] == call_id), None
        )

    parents = {
        row["turn"]: find_call_turn(call_id)
        for row in rows
        if (call_id := row["tool_call_id"]) and find_result_turn(call_id) == row["turn"]
    }
    for turn in sorted(parents):
        ancestor = turn
        for _ in rows:
            if (ancestor := parents.get(ancestor)) == turn:
                parents[turn] = None

    def flatten_subtree(turn):
        result_turns = [
            find_result_turn(call["id"]) for call in rows[turn]["tool_calls"]
        ]
        return sum(
            (
                flatten_subtree(child)
                for child in result_turns
                if parents.get(child) == turn
            ),
            [turn],
        )

    subtrees = {
        turn: flatten_subtree(turn)
        for turn in range(len(rows))
        if parents.get(turn) is None
    }
    sort_keys = {}

    def get_dependencies(root):
        calls = [call for turn in subtrees[root] for call in rows[turn]["tool_calls"]]
        dependency_turns = {
            find_call_turn(call_id) for call in calls for call_id in call["depends_on"]
        }
        return {
            other
            for other, members in subtrees.items()
            if other != root and dependency_turns & set(members)
        }

    while pending := [root for root in subtrees if root not in sort_keys]:
        root = next(
            (root for root in pending if get_dependencies(root) <= sort_keys.keys()),
            pending[0],
        )
        sort_keys[root] = max(
            [
                root,
                *[
                    sort_keys[other]
                    for other in get_dependencies(root) & sort_keys.keys()
                ],
            ]
        )
    order = [
        str(turn)
        for root in sorted(sort_keys, key=sort_keys.get)
        for turn in subtrees[root]
    ]
    return order, len(rows) - len(sort_keys)


@pytest.mark.parametrize("run_messages", [chat.RUN_MESSAGES, 6])
def test_random_log_order_matches_reference(spark, monkeypatch, run_messages):
    monkeypatch.setattr(chat, "RUN_MESSAGES", run_messages)
    logs = [random_log(conv_id) for conv_id in range(150)]
    records = collect_transcripts(spark, sum(logs, []))
    assert {
        key: (get_message_contents(row), row.n_results) for key, row in records.items()
    } == {(conv_id, 0): reference_turn_order(log) for conv_id, log in enumerate(logs)}
    for conv_id, log in enumerate(logs):
        record, seen_ids = records[conv_id, 0], set()
        calls = [
            call
            for message in json.loads(record.transcript)["messages"]
            for call in message.get("tool_calls", ())
        ]
        assert (
            len(calls) == record.n_calls == sum(len(row["tool_calls"]) for row in log)
        )
        for call in calls:
            unmet_ids = set(call.get("depends_on", ())) - seen_ids
            assert {f"unmet_dependency: {call_id}" for call_id in unmet_ids} <= set(
                record.problems
            )
            seen_ids.add(call["id"])


def test_orders_nested_calls_and_forward_dependencies(spark):
    rows = [
        make_turn(1, 0, "assistant", "waits", [make_tool_call("late", "inner")]),
        make_turn(1, 1, "user", "meanwhile"),
        make_turn(1, 2, "assistant", "starts", [make_tool_call("outer")]),
        make_turn(1, 3, "tool", "inner done", answers="inner"),
        make_turn(1, 4, "tool", "delegates", [make_tool_call("inner")], "outer"),
        make_turn(1, 5, "tool", "late done", answers="late"),
    ]
    [record] = collect_transcripts(spark, rows).values()
    assert get_message_contents(record) == [
        "meanwhile",
        "starts",
        "delegates",
        "inner done",
        "waits",
        "late done",
    ]
    assert (record.n_calls, record.n_results, record.problems) == (3, 3, [])


def test_duplicate_rows_do_not_cause_repeated_id_errors_or_splits(spark):
    duplicate_rows = [
        make_turn(1, 0, "assistant", "asks", [make_tool_call("a")]),
        make_turn(1, 1, "tool", "answer", answers="a"),
    ] * 200
    repeated_id_rows = [
        make_turn(2, 0, "assistant", "asks", [make_tool_call("a"), make_tool_call("a")])
    ]
    records = collect_transcripts(spark, duplicate_rows + repeated_id_rows)
    assert records.keys() == {(1, 0), (2, 0)}
    assert (get_message_contents(records[1, 0]), records[1, 0].problems) == (
        ["asks", "answer"],
        [],
    )
    assert "repeated_call_id: a" in records[2, 0].problems


def test_handles_plain_chats_and_empty_input(spark, data_dir):
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    expected = (
        turns_df.toPandas()
        .sort_values("turn")
        .groupby("conv_id")["text"]
        .agg(list)
        .to_dict()
    )
    assert {
        record.conv_id: get_message_contents(record)
        for record in jobs.chat_transcripts(spark, data_dir).collect()
    } == expected
    assert collect_transcripts(spark, []) == {}


MALFORMED_JSON = [
    "",
    "NaN",
    "1e999",
    '{"a":1,"a":2}',
    '"\\ud800"',
    "[" * 200 + "]" * 200,
    "[" * 10**5,
]


@pytest.mark.parametrize("text", MALFORMED_JSON, ids=lambda text: text[:20])
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": "integer"}, 1, True),
        ({"type": ["null", "number"]}, 1.5, "1"),
        ({"enum": [1, "a"]}, 1, True),
        ({"const": None}, None, 0),
        ({"exclusiveMinimum": 0}, "not a number", 0),
        (
            {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^a"}]},
            "ab",
            "ba",
        ),
        ({"items": {"maxLength": 1}, "minItems": 1}, ["é"], ["é", "éé"]),
    ],
)
def test_enforces_schema_keywords(schema, good, bad):
    assert not any(json_values.iter_violations(good, schema)) and any(
        json_values.iter_violations(bad, schema)
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"properties": {"a": {"oneOf": []}}})
