"""Format tool-use conversations: link calls to results, then order, validate and serialize them as canonical JSON.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls`` (an array
of ``id``, ``name``, ``arguments`` as a JSON string and optional ``depends_on`` ids) and the ``tool_call_id`` that a
result refers to.

Conversations are routed by size. Small ones are collected into one row each in a single shuffle, and their calls and
results are joined with hash tables within the task. Large ones are never collected: Spark joins their ids and numbers
their messages across tasks, so they can be of any length. Both paths produce the same result.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from doorstep.llm.documents import materialize_lookup
from doorstep.llm.json_values import (
    Schema,
    canonical_json,
    conforms_to_schema,
    parse_json,
    require_supported_schema,
)
from doorstep.operators.joins import join_lookup
from doorstep.operators.ordering import with_preceding_aggregates
from doorstep.sources.workspace import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MAX_COLLECT_BYTES = 1 << 20
MESSAGES_PER_PART = 256

_STRING_LIST_TYPE = pa.list_(pa.string())
_OUTPUT_FIELDS = {
    "role": pa.string(),
    "json": pa.string(),
    "n_calls": pa.int32(),
    "problems": _STRING_LIST_TYPE,
}
_RENDERED_MESSAGE_TYPE = pa.struct(
    _OUTPUT_FIELDS | dict.fromkeys(("calls", "needs", "answers"), _STRING_LIST_TYPE)
)
_CONVERSATION_TYPE = pa.list_(pa.struct(_OUTPUT_FIELDS))
_LINK_ERROR_EXPR = """CASE
    WHEN kind = 'call' AND (call.at != at OR call.rank != rank) THEN 'duplicate_call'
    WHEN kind = 'call' AND result IS NULL THEN 'missing_result'
    WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
    WHEN kind = 'result' AND result != at THEN 'duplicate_result'
    WHEN kind = 'need' AND (call IS NULL OR call.at > at) THEN 'unmet_dependency'
END"""


def format_messages(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    gather_bytes: int = MAX_COLLECT_BYTES,
) -> DataFrame:
    """Return ``conv_id``, 0-based ``position``, ``role``, ``json``, ``n_calls`` and ``problems`` per distinct message.

    ``tools`` maps each tool name to the JSON schema of its arguments. Messages are ordered by turn, with two
    adjustments: the calls within a message are sorted topologically by their dependencies, and results are moved
    directly after the calling message, in call order. A reused id resolves to its first call and first result.

    Invalid messages are flagged, never dropped. The error codes in ``problems`` are ``unknown_tool``,
    ``malformed_arguments`` (kept as text), ``invalid_arguments``, ``missing_id``, ``duplicate_call``,
    ``missing_result``, ``cyclic_dependency`` (these calls sort last), ``unmet_dependency`` (no matching earlier call),
    ``orphan_result`` (left in place) and ``duplicate_result``.

    Identical rows are deduplicated. Ties on turn are broken by message hash, and null turns sort last. Null roles and
    texts become JSON nulls, texts are never truncated, and all null conversation ids form one conversation. Other
    columns are ignored regardless of name, and empty input returns no rows.

    ``gather_bytes`` is the maximum size of a conversation collected into a single task. It only affects performance.
    """
    small_df, large_df = _format_by_size(messages, dict(tools), gather_bytes)
    exploded = _explode_with_position(
        small_df, F.col("messages"), "position", "message"
    )
    formatted = exploded.select("conv_id", "position", "message.*")
    return formatted if large_df is None else formatted.unionByName(large_df)


def format_transcripts(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_part: int = MESSAGES_PER_PART,
    gather_bytes: int = MAX_COLLECT_BYTES,
) -> DataFrame:
    """Combine :func:`format_messages` and :func:`build_transcripts` without reshuffling small conversations."""
    small_df, large_df = _format_by_size(messages, dict(tools), gather_bytes)
    starts = F.sequence(F.lit(1), F.size("messages"), F.lit(messages_per_part))
    parts = F.transform(
        starts, lambda start: F.slice("messages", start, messages_per_part)
    )
    serialized = _serialize_transcripts(
        _explode_with_position(small_df, parts, "part", "messages")
    )
    return (
        serialized
        if large_df is None
        else serialized.unionByName(build_transcripts(large_df, messages_per_part))
    )


def build_transcripts(
    formatted: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group formatted messages into ``{"messages":[...]}`` documents, splitting long conversations by ``part``."""
    part = F.expr(f"position DIV {messages_per_part}").alias("part")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "n_calls", "problems"))
    )
    return _serialize_transcripts(
        formatted.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))
    )


def _serialize_transcripts(parts: DataFrame) -> DataFrame:
    serialized = parts.select(
        "conv_id",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.expr(
            "aggregate(messages.n_calls, 0L, (total, calls) -> total + calls)"
        ).alias("n_calls"),
        F.array_sort(F.array_distinct(F.flatten("messages.problems"))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
        ).alias("json"),
    )
    return serialized.withColumn("valid", F.size("problems") == 0)


def _explode_with_position(
    conversations: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    # With plain posexplode, the optimizer would infer a filter that formats each conversation a second time.
    exploded = conversations.select(
        "conv_id", F.posexplode_outer(items).alias(position_col, item_col)
    )
    return exploded.withColumn(position_col, F.col(position_col).cast("long"))


def _format_by_size(
    messages: DataFrame, tools: dict[str, Schema], gather_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return formatted small conversations (one row each) and large ones (one row per message, or None if absent)."""
    for schema in tools.values():
        require_supported_schema(schema)
    packed = _pack_messages(messages)
    sizes = packed.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(F.octet_length("content")).alias("size")
    )
    large_ids = materialize_lookup(
        sizes.where(F.col("size") > gather_bytes).select("long_id"),
        "long-conversations",
    )
    if large_ids.isEmpty():
        return _format_small_conversations(packed, tools), None
    small_df, large_df = (
        packed.join(large_ids, F.equal_null("conv_id", "long_id"), how)
        for how in ("anti", "semi")
    )
    return _format_small_conversations(small_df, tools), _format_large_conversations(
        large_df, tools
    )


def _pack_messages(messages: DataFrame) -> DataFrame:
    """Select ``conv_id`` and ``turn``, and serialize the other message fields into a JSON ``content`` column."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name) if name in messages.columns else F.lit(None).cast(data_type)
        ).alias(name)

    content = F.struct(
        "role",
        "text",
        col_or_null("tool_calls", TOOL_CALLS_SCHEMA),
        col_or_null("tool_call_id", "string"),
    )
    content_json = F.make_valid_utf8(F.to_json(content, {"ignoreNullFields": "false"}))
    return messages.select("conv_id", "turn", content_json.alias("content"))


def _message_sort_key(turn: Column, content: Column) -> Column:
    """Build the key that orders and identifies a message within its conversation."""
    return F.struct(
        turn.isNull().alias("undated"),
        turn.alias("turn"),
        F.xxhash64(content).alias("hash"),
    ).alias("at")


def _format_small_conversations(
    packed: DataFrame, tools: dict[str, Schema]
) -> DataFrame:
    """Format conversations of bounded size, returning one row each with ``messages`` in final order."""

    @F.arrow_udf(from_arrow_type(_CONVERSATION_TYPE))
    def link(conversations: pa.Array) -> pa.Array:
        rendered = (
            [_render_message(content, tools) for content in contents.as_py()]
            for contents in conversations
        )
        return pa.array(list(map(_link_conversation, rendered)), _CONVERSATION_TYPE)

    grouped = packed.groupBy("conv_id").agg(
        F.collect_set(F.struct("turn", "content")).alias("said")
    )
    keyed_messages = F.transform(
        "said",
        lambda msg: F.struct(
            _message_sort_key(msg.turn, msg.content), msg.content.alias("content")
        ),
    )
    return grouped.select(
        "conv_id", link(F.sort_array(keyed_messages)["content"]).alias("messages")
    )


def _format_large_conversations(
    packed: DataFrame, tools: dict[str, Schema]
) -> DataFrame:
    """Format conversations of any size by linking and ordering on keys alone, then joining the content back."""

    @F.arrow_udf(from_arrow_type(_RENDERED_MESSAGE_TYPE))
    def render(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_render_message(content.as_py(), tools) for content in contents],
            _RENDERED_MESSAGE_TYPE,
        )

    message_key = F.struct(
        "conv_id", _message_sort_key(F.col("turn"), F.col("content"))
    ).alias("message")
    rendered_structs = packed.select(message_key, render("content").alias("done"))
    rendered = materialize(rendered_structs.select("message", "done.*"), "messages")
    message_links = (
        rendered.select("message")
        .distinct()
        .join(_resolve_call_links(rendered), "message", "left")
    )
    sort_keys = message_links.select(
        "message",
        "message.conv_id",
        "link_problems",
        F.coalesce("call.at", "message.at").alias("follows"),
        F.coalesce("call.rank", F.lit(-1)).alias("rank"),
    )
    order_cols = ["follows", "rank", "message"]
    positions = with_preceding_aggregates(
        materialize(sort_keys, "outline"),
        ["conv_id"],
        order_cols,
        sums={"position": F.lit(1)},
    )

    errors = F.array_sort(
        F.array_union("problems", F.coalesce("link_problems", F.array()))
    ).alias("problems")
    joined = (
        rendered.select("message", *_OUTPUT_FIELDS)
        .dropDuplicates(["message"])
        .join(positions, "message")
    )
    return joined.select("conv_id", "position", "role", "json", "n_calls", errors)


def _resolve_call_links(rendered: DataFrame) -> DataFrame:
    """Return the link errors of each message that references a call id, plus the matching ``call`` for results."""
    unpivoted = rendered.selectExpr(
        "*", "stack(3, 'call', calls, 'need', needs, 'result', answers) AS (kind, ids)"
    )
    exploded = unpivoted.select(
        "message.*", "kind", F.posexplode("ids").alias("rank", "id")
    )
    join_key = F.struct("conv_id", "id").alias("link")
    references = exploded.where("id IS NOT NULL OR kind != 'call'").select(
        join_key, "at", "kind", "rank"
    )

    calls = (
        references.where("kind = 'call'")
        .groupBy("link")
        .agg(F.min(F.struct("at", "rank")).alias("call"))
    )
    results = (
        references.where("kind = 'result'")
        .groupBy("link")
        .agg(F.min("at").alias("result"))
    )
    links = calls.join(results.hint("shuffle_hash"), "link", "left")
    by_message = join_lookup(references, links, "link", "left").groupBy(
        F.struct("link.conv_id", "at").alias("message")
    )
    matched_call = F.min(F.when(F.col("kind") == "result", F.col("call")))
    return by_message.agg(
        F.collect_set(F.expr(_LINK_ERROR_EXPR)).alias("link_problems"),
        matched_call.alias("call"),
    )


def _link_conversation(messages: list[dict]) -> list[dict]:
    """Add link errors to a conversation's rendered messages and return them in final order. Expects turn order."""
    calls, results = {}, {}
    for index, message in enumerate(messages):
        for rank, call_id in enumerate(message["calls"]):
            if call_id is not None:
                calls.setdefault(call_id, (index, rank))
        for call_id in message["answers"]:
            results.setdefault(call_id, index)

    by_sort_key = {}
    for index, message in enumerate(messages):
        target_position = next(
            (calls[call_id] for call_id in message["answers"] if call_id in calls),
            (index, -1),
        )
        errors = {
            *message["problems"],
            *_find_link_errors(message, index, calls, results),
        }
        by_sort_key[target_position, index] = message | {"problems": sorted(errors)}
    return [by_sort_key[key] for key in sorted(by_sort_key)]


def _find_link_errors(
    message: dict,
    index: int,
    calls: dict[str, tuple[int, int]],
    results: dict[str, int],
) -> Iterator[str]:
    """Yield a message's link errors, given the positions of the first call and first result for each id."""
    for rank, call_id in enumerate(message["calls"]):
        if call_id is None:
            continue
        if calls[call_id] != (index, rank):
            yield "duplicate_call"
        elif call_id not in results:
            yield "missing_result"
    for call_id in message["answers"]:
        if call_id not in calls:
            yield "orphan_result"
        elif results[call_id] != index:
            yield "duplicate_result"
    if any(
        dep_id not in calls or calls[dep_id][0] > index for dep_id in message["needs"]
    ):
        yield "unmet_dependency"


def _render_message(content: str, tools: dict[str, Schema]) -> dict:
    """Return a message's canonical JSON, its message-level errors, and its call, dependency and result ids."""
    message = json.loads(content)
    calls, is_acyclic = _sort_calls_topologically(
        [call or {} for call in message["tool_calls"] or ()]
    )
    validated = [_validate_call(call, tools) for call in calls]
    document = {"role": message["role"], "content": message["text"]}
    if calls:
        document["tool_calls"] = [normalized for normalized, _ in validated]
    if message["tool_call_id"] is not None:
        document["tool_call_id"] = message["tool_call_id"]

    call_ids = [call.get("id") for call in calls]
    external_deps = {
        dep_id for call in calls for dep_id in _get_dependencies(call)
    }.difference(call_ids)
    errors = {error for _, error in validated if error}
    if None in call_ids:
        errors.add("missing_id")
    if not is_acyclic:
        errors.add("cyclic_dependency")
    is_result = message["role"] == "tool" or message["tool_call_id"] is not None
    return {
        "role": message["role"],
        "json": canonical_json(document),
        "n_calls": len(call_ids),
        "problems": sorted(errors),
        "calls": call_ids,
        "needs": sorted(external_deps),
        "answers": [message["tool_call_id"]] if is_result else [],
    }


def _sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], bool]:
    """Return the calls sorted by dependency level, then input order, and whether the dependency graph is acyclic."""
    index_by_id = {
        call.get("id"): index for index, call in reversed(list(enumerate(calls)))
    }
    predecessors = (
        [
            index_by_id[dep_id]
            for dep_id in _get_dependencies(call)
            if dep_id in index_by_id
        ]
        for call in calls
    )
    sorter, order = TopologicalSorter(dict(enumerate(predecessors))), []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked_by_cycle = sorted(set(range(len(calls))).difference(order))
    return [calls[index] for index in order + blocked_by_cycle], not blocked_by_cycle


def _validate_call(call: dict, tools: dict[str, Schema]) -> tuple[dict, str | None]:
    """Return the call normalized for output and its error code, or None as the code if it is valid."""
    normalized = {field: call.get(field) for field in ("id", "name", "arguments")}
    if dependencies := _get_dependencies(call):
        normalized["depends_on"] = dependencies
    try:
        normalized["arguments"] = parse_json(normalized["arguments"] or "{}")
    except ValueError:
        return normalized, "malformed_arguments"
    if normalized["name"] not in tools:
        return normalized, "unknown_tool"
    return normalized, (
        None
        if conforms_to_schema(normalized["arguments"], tools[normalized["name"]])
        else "invalid_arguments"
    )


def _get_dependencies(call: dict) -> list[str]:
    return sorted(set(call.get("depends_on") or ()) - {None})
