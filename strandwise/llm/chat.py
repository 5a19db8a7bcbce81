"""Convert logged conversations with tool calls into canonical JSON transcripts.

Logs store tool results in arrival order. This module hash-joins results and dependencies to their calls by ID,
then topologically sorts each conversation's graph. These steps use only IDs. Message text is shuffled afterwards,
to the tasks that validate and serialize it.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from strandwise.llm import json_values
from strandwise.llm.components import connected_components
from strandwise.llm.texts import limit_arrow_batches
from strandwise.llm.tool_order import order_calls, place_messages
from strandwise.operators.distribution import (
    broadcast_if_small,
    hot_keys,
    add_row_number_per_key,
)
from strandwise.sources.workspace import scratch_table

# Maximum messages per run. Longer conversations are split into runs, and sorted and serialized across several tasks.
RUN_MESSAGES = 256
RECORD_BYTES = 32 << 20
ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_COUNT_COLUMNS = ("n_messages", "n_calls", "n_results")
_RUN_SCHEMA = (
    "body string, n_messages long, n_calls long, n_results long, problems array<string>"
)
_PLACEMENT_SCHEMA = """array<struct<place: binary, anchor: binary, step: long, answered: struct<name: string>,
                          problems: array<string>>>"""
_MESSAGE = ["conv", "place"]
_CALL = ["conv", "id"]
_USES_TOOLS = "message.role <=> 'tool' OR size(message.calls) > 0"


def format_chats(
    turns: DataFrame, tools: Mapping[str, dict], record_bytes: int = RECORD_BYTES
) -> DataFrame:
    """Return one record per conversation with its ``transcript``, message/call/linked-result counts and ``problems``.

    ``turns`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are ``tool_calls``, of type
    ``TOOL_CALLS_SCHEMA``, and ``tool_call_id``, for rows with role ``tool``; other columns are ignored. ``tools``
    maps each tool name to the JSON Schema of its arguments.

    Every message appears once, and validation errors are listed in ``problems``. A result is ordered after its call,
    even if another result made that call, and a call is ordered after its dependencies, even across messages.
    Identical rows are deduplicated, and distinct rows with the same turn are sorted by role, then by digest. A call
    is linked to its first result, a reused ID resolves to its first call, and other results keep their log position.
    Cycles are broken in log order. Null text is treated as empty, null arguments as ``{}``, and null turns sort last.
    Rows with a null ``conv_id`` form one conversation in which nothing is linked. Empty input gives empty output.

    ``part`` is 0 unless a transcript exceeds ``record_bytes``, in which case it is split into parts of about that
    size, each with its own counts and problems. Concatenating the parts in order gives the full JSON document.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    limit_arrow_batches(turns.sparkSession)
    messages = _prepare_messages(turns)
    tool_messages = (
        messages.where(_USES_TOOLS)
        .dropDuplicates(_MESSAGE)
        .join(_compute_placements(messages), _MESSAGE)
    )
    plain_messages = messages.where(f"NOT ({_USES_TOOLS})").selectExpr(
        "*", "place AS anchor", "0L AS step"
    )
    entries = tool_messages.unionByName(plain_messages, allowMissingColumns=True)

    long_convs = hot_keys(messages, ["conv"], RUN_MESSAGES)
    short_entries = (
        entries if long_convs is None else entries.join(long_convs, "conv", "left_anti")
    )
    short_runs = _build_runs(short_entries.withColumn("run", lit(0)), tools)
    records = short_runs.selectExpr("* EXCEPT (run)", "0L AS part", "true AS is_last")
    if long_convs is not None:
        records = records.unionByName(
            _build_long_records(
                entries.join(long_convs, "conv", "left_semi"), tools, record_bytes
            )
        )
    transcript_expr = """if(part = 0, '{"messages":[', ',') || body || if(is_last, ']}', '') AS transcript"""
    return records.selectExpr(
        "conv.conv_id", "part", transcript_expr, *_COUNT_COLUMNS, "problems"
    )


def _prepare_messages(turns: DataFrame) -> DataFrame:
    """Return ``conv``, ``message`` and ``place``, a binary key that sorts in log order and is unique per distinct row."""
    optional_cols = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    turns = turns.withColumns(
        {
            name: lit(None).cast(optional_cols[name])
            for name in optional_cols.keys() - set(turns.columns)
        }
    )
    calls_expr = "transform(array_compact(tool_calls), call -> struct(call.id, call.name, call.arguments, call.depends_on))"
    messages = turns.selectExpr(
        "struct(conv_id) AS conv",
        f"""struct(bigint(turn) AS turn, string(role) AS role, coalesce(text, '') AS text,
                   if(tool_calls IS NULL, array(), {calls_expr}) AS calls, string(tool_call_id) AS answers) AS message""",
    )
    turn_key = (
        "coalesce('00' || lpad(hex(message.turn ^ shiftleft(1L, 63)), 16, '0'), '01')"
    )
    role_key = (
        f"'0' || coalesce(nullif(array_position(array{ROLES}, message.role), 0), 9)"
    )
    sort_key = f"unhex({turn_key} || {role_key} || md5(to_json(struct(conv, message)))) AS place"
    return messages.selectExpr("conv", sort_key, "message")


def _compute_placements(messages: DataFrame) -> DataFrame:
    """Apply :func:`~strandwise.llm.tool_order.place_messages` to messages that use tools and return a lookup table."""
    tool_metadata = messages.where(_USES_TOOLS).selectExpr(
        *_MESSAGE,
        "if(message.role = 'tool', message.answers, NULL) AS answers",
        "transform(message.calls, call -> struct(call.id, call.name, call.depends_on)) AS calls",
    )
    tool_metadata = scratch_table(tool_metadata.distinct())
    placement_type = DataType.fromDDL(_PLACEMENT_SCHEMA)
    if tool_metadata.isEmpty():
        return tool_metadata.select(
            "conv", inline(lit(None).cast(placement_type))
        ).limit(0)

    @arrow_udf(placement_type)
    def order_threads(threads: pa.Array) -> pa.Array:
        return pa.array(
            (place_messages(thread.as_py()) for thread in threads),
            to_arrow_type(placement_type),
        )

    linked = scratch_table(_link_tool_calls(tool_metadata))
    thread_messages = collect_list(struct(*linked.columns)).alias("all")
    threads = _assign_threads(linked).groupBy("conv", "thread").agg(thread_messages)
    return broadcast_if_small(
        scratch_table(threads.select("conv", inline(order_threads("all"))))
    )


def _link_tool_calls(tool_metadata: DataFrame) -> DataFrame:
    """Add each message's ``caller``, its dependencies with their owning messages (``needs``) and its ``reused`` call IDs.

    Every join has one side that is unique on the join key.
    """
    calls = tool_metadata.selectExpr(*_MESSAGE, "posexplode(calls.id) AS (number, id)")
    is_reused = expr(
        "min(place) != max(place) OR min(number) != max(number) AS is_reused"
    )
    owners = calls.where("id IS NOT NULL AND conv.conv_id IS NOT NULL").groupBy(*_CALL)
    owners = scratch_table(owners.agg(F.min("place").alias("owner"), is_reused)).hint(
        "shuffle_hash"
    )

    results = tool_metadata.groupBy("conv", col("answers").alias("id")).agg(
        F.min("place").alias("place")
    )
    callers = results.join(owners, _CALL).selectExpr(*_MESSAGE, "owner AS caller")
    external_ids_expr = "explode(array_except(array_compact(flatten(array_compact(calls.depends_on))), calls.id)) AS id"
    dependencies = tool_metadata.selectExpr(*_MESSAGE, external_ids_expr).join(
        owners, _CALL, "left"
    )
    reused_ids = owners.where("is_reused").selectExpr(
        "conv", "owner AS place", "id AS reused"
    )
    return (
        tool_metadata.unionByName(callers, allowMissingColumns=True)
        .unionByName(
            dependencies.selectExpr(*_MESSAGE, "struct(id, owner) AS needs"),
            allowMissingColumns=True,
        )
        .unionByName(reused_ids, allowMissingColumns=True)
        .groupBy(*_MESSAGE)
        .agg(
            *[
                first(name, ignorenulls=True).alias(name)
                for name in ("answers", "calls", "caller")
            ],
            *[collect_list(name).alias(name) for name in ("needs", "reused")],
        )
    )


def _assign_threads(linked: DataFrame) -> DataFrame:
    """Add ``thread``, the unit sorted in one task: a short conversation, or a connected component of a long one."""
    long_convs = hot_keys(linked, ["conv"], RUN_MESSAGES)
    if long_convs is None:
        return linked.withColumn("thread", lit(0))
    endpoints = linked.join(long_convs, "conv").selectExpr(
        "place", "explode(array_append(needs.owner, caller)) AS other"
    )
    edges = endpoints.where("other != place").selectExpr(
        "greatest(place, other) AS node", "least(place, other) AS parent"
    )
    with_roots = linked.join(long_convs, "conv", "left").join(
        connected_components(edges).toDF("place", "root"), "place", "left"
    )
    return with_roots.withColumn(
        "thread", expr("if(salts IS NULL, NULL, coalesce(root, place))")
    )


def _build_runs(entries: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    """Return the ``_RUN_SCHEMA`` columns for each ``conv`` and ``run``. Rows are deduplicated before the shuffle."""
    run_type = DataType.fromDDL(_RUN_SCHEMA)

    @arrow_udf(run_type)
    def render_runs(runs: pa.Array) -> pa.Array:
        return pa.array(
            (_render_messages(run.as_py(), tools) for run in runs),
            to_arrow_type(run_type),
        )

    run_entries = collect_set(
        struct("anchor", "step", "answered", "problems", "message")
    )
    return (
        entries.groupBy("conv", "run")
        .agg(render_runs(run_entries).alias("written"))
        .select("conv", "run", "written.*")
    )


def _build_long_records(
    entries: DataFrame, tools: Mapping[str, dict], record_bytes: int
) -> DataFrame:
    """Split long conversations into runs by sorting only their keys, then group runs into parts using only their sizes."""
    sort_keys = scratch_table(
        entries.select(*_MESSAGE, "anchor", "step", "message.turn").distinct()
    )
    by_turn = sort_keys.where("turn IS NOT NULL").groupBy("conv", "turn")
    repeated_turns = by_turn.agg(F.min("place").alias("place"), F.count("*").alias("n"))
    repeated_turns = repeated_turns.where("n > 1").selectExpr(
        *_MESSAGE, "array('repeated_turn: ' || turn) AS repeats"
    )
    numbered = add_row_number_per_key(
        sort_keys, ["conv"], ["anchor", "step"], "number"
    ).join(repeated_turns, _MESSAGE, "left")
    run_ids = scratch_table(
        numbered.selectExpr(
            *_MESSAGE, f"(number - 1) div {RUN_MESSAGES} AS run", "repeats"
        )
    )
    problems = expr("flatten(array_compact(array(problems, repeats)))")
    runs = scratch_table(
        _build_runs(
            entries.join(broadcast_if_small(run_ids), _MESSAGE).withColumn(
                "problems", problems
            ),
            tools,
        )
    )

    size_expr = "octet_length(body)"
    parts = runs.selectExpr(
        "conv",
        "run",
        f"(sum({size_expr}) OVER (PARTITION BY conv ORDER BY run) - {size_expr}) div {record_bytes} AS part",
        "run = max(run) OVER (PARTITION BY conv) AS is_last",
    ).withColumn(
        "part", expr("bigint(dense_rank() OVER (PARTITION BY conv ORDER BY part) - 1)")
    )
    return (
        runs.join(broadcast_if_small(scratch_table(parts)), ["conv", "run"])
        .groupBy("conv", "part")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(run, body))).body, ',') AS body"
            ),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            expr(
                "sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"
            ),
            F.max("is_last").alias("is_last"),
        )
    )


def _render_messages(entries: list[dict], tools: Mapping[str, dict]) -> dict:
    entries.sort(key=lambda entry: (entry["anchor"], entry["step"]))
    turn_counts = Counter(entry["message"]["turn"] for entry in entries)
    problems = {
        f"repeated_turn: {turn}"
        for turn, count in turn_counts.items()
        if count > 1 and turn is not None
    }
    rendered = []
    for entry in entries:
        message = entry["message"]
        problems.update(
            entry["problems"] or (), _validate_message(message, entry["answered"])
        )
        fields = {"role": message["role"], "content": message["text"]}
        if message["role"] == "tool":
            fields |= {"tool_call_id": message["answers"]} | (entry["answered"] or {})
        if message["calls"]:
            ordered, cyclic = order_calls(message["calls"])
            problems.update(f"dependency_cycle: {call['id']}" for call in cyclic)
            fields["tool_calls"] = [
                _validate_tool_call(call, tools, problems) for call in ordered + cyclic
            ]
        rendered.append(fields)
    return {
        "body": json_values.canonical(rendered)[1:-1],
        "n_messages": len(entries),
        "n_calls": sum(len(entry["message"]["calls"]) for entry in entries),
        "n_results": sum(entry["answered"] is not None for entry in entries),
        "problems": sorted(problems),
    }


def _validate_message(message: dict, answered: dict | None) -> Iterator[str]:
    if message["turn"] is None:
        yield "missing_turn"
    if message["role"] not in ROLES:
        yield f"unknown_role: {json_values.canonical(message['role'])}"
    elif message["role"] == "tool" and answered is None:
        yield f"unlinked_result: {message['answers']}"


def _validate_tool_call(
    call: dict, tools: Mapping[str, dict], problems: set[str]
) -> dict:
    """Return the call in its output format and add any errors to ``problems``. Unparseable arguments stay a string."""
    rendered = {"id": call["id"], "name": call["name"], "arguments": call["arguments"]}
    if dependencies := sorted(set(call["depends_on"] or ()) - {None}):
        rendered["depends_on"] = dependencies
    if call["name"] not in tools:
        problems.add(f"unknown_tool: {call['id']}")
    try:
        rendered["arguments"] = json_values.parse(
            "{}" if call["arguments"] is None else call["arguments"]
        )
    except ValueError:
        problems.add(f"malformed_arguments: {call['id']}")
    else:
        violations = json_values.iter_violations(
            rendered["arguments"], tools.get(call["name"], True)
        )
        problems.update(
            f"invalid_arguments: {call['id']} {violation}" for violation in violations
        )
    return rendered
