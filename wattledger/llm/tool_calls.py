"""Convert chat logs with tool calls to canonical JSON transcripts, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import (
    with_columns,
    running_total,
    aggregate_by,
    union_all,
)
from wattledger.llm.common.expressions import let
from wattledger.llm.common.workspace import Workspace, persist_result
from wattledger.llm.json_schema import (
    parse_canonical_json,
    combinator_count,
    schema_violations,
)

# Roughly 250,000 tokens.
PART_BYTES = 2**20
_CALL_DDL = (
    "STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>"
)
MESSAGES_DDL = f"conv_id bigint, turn bigint, role string, text string, tool_calls ARRAY<{_CALL_DDL}>, tool_call_id string"
TOOLS_DDL = "name string, parameters string"

_MESSAGE_KEYS = ["conv_id", "turn", "role", "message_key"]
_SORT_COLUMNS = ["turn", "is_stray", "json"]
_IS_RESULT = "role <=> 'tool'"
_HAS_CALLS = "nvl(array_size(tool_calls), 0) > 0"
_CALL_POSITION = "struct(turn, message_key, step)"


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format each conversation as a canonical JSON ``transcript``.

    The output also includes ``n_messages``, ``n_calls``, ``n_linked`` and ``problems``. See ``link_tool_calls`` for
    the inputs. Messages are sorted by turn, nulls first. Within a turn they are sorted by their JSON, with unmatched
    results last. Duplicate rows are removed.

    To bound row size, conversations are split into parts. A message's ``part`` is its byte offset in the JSON divided
    by ``part_bytes``, and tool results stay with the calling message. Concatenating the messages of all parts in order
    gives the full conversation. A typical conversation is a single row, with ``part`` 0 and ``is_last`` true.
    """
    with Workspace(messages.sparkSession) as workspace:
        entries = workspace.keep(
            with_columns(
                _entries(messages, tools, workspace), bytes="bigint(octet_length(json))"
            )
        )
        parts = aggregate_by(
            _assign_parts(entries, part_bytes, workspace),
            ["conv_id", "part"],
            is_last="any(is_last)",
            entries=f"sort_array(collect_set(struct({', '.join(_SORT_COLUMNS)}, n_calls, n_linked, problems)))",
        )
        sum_entries = "aggregate(entries, 0L, (total, entry) -> total + {})".format
        transcripts = parts.selectExpr(
            "conv_id",
            "part",
            "is_last",
            """'{"messages":[' || array_join(entries.json, ',') || ']}' AS transcript""",
            f"{sum_entries('1 + entry.n_linked')} AS n_messages",
            f"{sum_entries('entry.n_calls')} AS n_calls",
            f"{sum_entries('entry.n_linked')} AS n_linked",
            "flatten(entries.problems) AS problems",
        )
        return persist_result(transcripts)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call, with its ``step`` in the message, canonical ``arguments``, ``result`` and ``problems``.

    ``messages`` has the ``MESSAGES_DDL`` schema. A row with the role ``tool`` is the result of the call identified by
    its ``tool_call_id``, regardless of its position in the conversation. ``tools`` has a ``name`` and the JSON Schema
    of its ``parameters``. If a name has several schemas, the lexicographically greatest is used.

    A message's calls are sorted topologically: first those that depend on none of the others, in input order, then
    those that depend only on these, and so on. Canonical JSON has sorted keys, no extra whitespace, and normalized
    numbers. Invalid calls are kept, and ``problems`` reports:

    * ``cycle``: the call is part of a dependency cycle, or depends on one. These calls are sorted last;
    * ``unknown dependency``: it depends on a call that is not in the same message or an earlier turn;
    * ``unknown tool``, ``invalid schema`` and ``invalid JSON``. Unparseable arguments are kept as a string;
    * each schema keyword that the arguments violate, or that could not be validated;
    * ``no result``, which includes a null id, and ``repeated id``: only an id's first call and first result are linked.

    Rows with a null ``conv_id`` form one conversation, and duplicate rows are removed.
    """
    with Workspace(messages.sparkSession) as workspace:
        calls = _link_and_validate_calls(
            messages, tools, _build_call_index(messages), workspace
        )
        call_columns = [
            "step",
            "id AS call_id",
            "name",
            "to_json(parsed) AS arguments",
            "result.text AS result",
            "problems",
        ]
        return persist_result(
            calls.selectExpr(*_MESSAGE_KEYS, *call_columns)
            .distinct()
            .drop("message_key")
        )


def _assign_parts(
    entries: DataFrame, part_bytes: int, workspace: Workspace
) -> DataFrame:
    """Add the ``part`` and ``is_last`` columns to the materialized entries.

    Only conversations larger than ``part_bytes`` need byte offsets. Their entries are range-partitioned across tasks,
    and each partition's running total is offset by the total of the preceding partitions.
    """
    sizes = aggregate_by(entries, ["conv_id"], total="sum(bytes)").filter(
        f"total > {part_bytes}"
    )
    long_ids = workspace.lookup(sizes.selectExpr("conv_id AS long_id"))
    is_long = F.expr("conv_id <=> long_id")
    single_part_entries = with_columns(
        entries.join(long_ids, is_long, "left_anti"), part="0L", is_last="true"
    )
    if long_ids.isEmpty():
        return single_part_entries

    multipart_entries = (
        entries.join(long_ids, is_long, "left_semi")
        .distinct()
        .repartitionByRange("conv_id", *_SORT_COLUMNS)
    )
    partitioned_entries = workspace.keep(
        with_columns(multipart_entries, range="spark_partition_id()")
    )
    partition_offsets = aggregate_by(
        partitioned_entries, ["conv_id", "range"], bytes="sum(bytes)"
    ).selectExpr(
        "conv_id AS long_id",
        "range AS long_range",
        f"{running_total('bytes', ['conv_id'], 'range')} - bytes AS earlier",
        "sum(bytes) OVER (PARTITION BY conv_id) AS total",
    )
    entries_with_offsets = with_columns(
        partitioned_entries.join(
            partition_offsets, is_long & F.expr("range = long_range")
        ),
        end=f"earlier + {running_total('bytes', ['conv_id', 'range'], ', '.join([*_SORT_COLUMNS, 'problems']))}",
    )
    entries_with_parts = with_columns(
        entries_with_offsets,
        part=f"(end - bytes) DIV {part_bytes}",
        is_last="end = total",
    )
    return single_part_entries.unionByName(
        entries_with_parts.select(*single_part_entries.columns)
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, numbered in topological order. Only a message's first call includes its text."""
    dependencies_expr = "sort_array(array_distinct(filter(nvl(given.depends_on, array()), needed -> needed IS NOT NULL)))"
    call_fields = f"given.id AS id, given.name AS name, given.arguments AS arguments, {dependencies_expr} AS depends_on"
    ranked_call_expr = f"struct(levels[at] IS NULL AS in_cycle, levels[at] AS level, at AS place, {call_fields})"
    sorted_calls_expr = let(
        f"sort_array(transform(tool_calls, (given, at) -> {ranked_call_expr}))",
        levels=_dependency_depths_expr(),
    )
    call_messages = messages.filter(f"{_HAS_CALLS} AND NOT {_IS_RESULT}").selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        "xxhash64(to_json(struct(role, text, tool_calls))) AS message_key",
        "tool_calls.id AS ids",
        f"{sorted_calls_expr} AS calls",
    )
    return call_messages.selectExpr("*", "posexplode(calls) AS (step, one)").selectExpr(
        *_MESSAGE_KEYS,
        "IF(step = 0, text, NULL) AS text",
        "step",
        "one.*",
        "array_except(one.depends_on, ids) AS outside",
    )


def _dependency_depths_expr() -> str:
    """Return a SQL expression for the length of each call's longest dependency chain within its message.

    The depth is null if the call is in a cycle or depends on one. Dependencies are resolved to array indices once, so
    computing each level takes a single pass over them.
    """
    indices_expr = "transform(nvl(given.depends_on, array()), needed -> int(array_position(ids, needed)) - 1)"
    is_ready = "forall(waits[at], place -> found.levels[place] IS NOT NULL)"
    next_levels_expr = f"transform(found.levels, (known, at) -> IF(known IS NULL AND {is_ready}, level, known))"
    make_state = (
        "CAST(struct({}) AS STRUCT<levels: ARRAY<INT>, goes_on: BOOLEAN>)".format
    )
    next_state_expr = let(
        make_state("raised, array_max(raised) <=> level"), raised=next_levels_expr
    )
    merge_expr = f"(found, level) -> IF(found.goes_on, {next_state_expr}, found)"
    return let(
        f"aggregate(sequence(0, size(ids) - 1), {make_state('array_repeat(NULL, size(ids)), true')}, {merge_expr}).levels",
        ids="tool_calls.id",
        waits=f"transform(tool_calls, given -> filter({indices_expr}, place -> place >= 0))",
    )


def _extract_results(messages: DataFrame) -> DataFrame:
    return messages.filter(_IS_RESULT).selectExpr(
        "conv_id", "tool_call_id AS id", "struct(turn, text) AS result"
    )


def _build_call_index(messages: DataFrame) -> DataFrame:
    """Return the first call and first result per conversation and id. The key is unique, so joins cannot fan out."""
    calls = _explode_calls(messages).selectExpr(
        "conv_id", "id", f"{_CALL_POSITION} AS made"
    )
    calls_and_results = calls.unionByName(
        _extract_results(messages), allowMissingColumns=True
    ).filter("id IS NOT NULL")
    call_index = aggregate_by(
        calls_and_results,
        ["conv_id", "id"],
        first_call="min(made)",
        first_result="min(result)",
    )
    return call_index.withColumnsRenamed(
        {"conv_id": "ledger_conv_id", "id": "ledger_id"}
    )


def _join_call_index(df: DataFrame, call_index: DataFrame) -> DataFrame:
    return df.join(
        call_index.hint("shuffle_hash"),
        F.expr("conv_id <=> ledger_conv_id AND id = ledger_id"),
        "left",
    )


def _link_and_validate_calls(
    messages: DataFrame, tools: DataFrame, call_index: DataFrame, workspace: Workspace
) -> DataFrame:
    calls = with_columns(
        _explode_calls(messages), call_key=f"struct(conv_id, {_CALL_POSITION})"
    )
    external_deps = _join_call_index(
        calls.selectExpr("call_key", "conv_id", "turn", "explode(outside) AS id"),
        call_index,
    )
    unmet_deps = (
        external_deps.filter("NOT nvl(first_call.turn < turn, false)")
        .selectExpr("call_key", "true AS is_unmet")
        .distinct()
    )
    unmet_deps = workspace.lookup(unmet_deps)
    schemas = aggregate_by(tools, ["name"], parameters="nvl(max(parameters), '{}')")
    schemas = with_columns(schemas, schema=parse_canonical_json("parameters"))
    schemas = workspace.lookup(
        with_columns(schemas, n_combinators=combinator_count("schema"))
    )

    linked_calls = with_columns(
        _join_call_index(calls, call_index)
        .join(unmet_deps, "call_key", "left")
        .join(schemas, "name", "left"),
        is_repeat=f"nvl(first_call != {_CALL_POSITION}, false)",
        result=f"IF(first_call = {_CALL_POSITION}, first_result, NULL)",
        valid=parse_canonical_json("arguments"),
    )
    problem_conditions = {
        "cycle": "in_cycle",
        "unknown dependency": "is_unmet",
        "unknown tool": "parameters IS NULL",
        "invalid schema": "parameters IS NOT NULL AND schema IS NULL",
        "invalid JSON": "valid IS NULL",
        "no result": "result IS NULL AND NOT is_repeat",
        "repeated id": "is_repeat",
    }
    problem_exprs = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in problem_conditions.items()
    )
    return with_columns(
        linked_calls,
        parsed="nvl(valid, CAST(arguments AS VARIANT))",
        problems=f"concat(array_compact(array({problem_exprs})), {schema_violations('valid', 'schema', 'n_combinators')})",
    )


def _entries(messages: DataFrame, tools: DataFrame, workspace: Workspace) -> DataFrame:
    """Serialize each message, followed by its tool results, to ``json``. Unmatched results get their own rows."""
    call_index = _build_call_index(messages)
    calls = with_columns(
        _link_and_validate_calls(messages, tools, call_index, workspace),
        request=_json_object_expr(
            arguments="parsed", depends_on="depends_on", id="id", name="name"
        ),
        response=f"IF(result IS NULL, NULL, {_result_json()})",
        problems="transform(problems, problem -> concat_ws(': ', id, problem))",
    )
    steps_expr = (
        "sort_array(collect_set(struct(step, request, response, problems, text)))"
    )
    json_prefix_expr = let(
        "left(whole, length(whole) - 1)",
        whole=_json_object_expr(content="steps[0].text", role="role"),
    )
    request_expr = f"""{json_prefix_expr} || ',"tool_calls":[' || array_join(steps.request, ',') || ']}}'"""
    call_messages = with_columns(
        aggregate_by(calls, _MESSAGE_KEYS, steps=steps_expr),
        json=f"concat_ws(',', {request_expr}, steps.response)",
        n_calls="size(steps)",
        n_linked="size(array_compact(steps.response))",
        problems="flatten(steps.problems)",
    )

    unmatched_results = _join_call_index(_extract_results(messages), call_index).filter(
        "first_call IS NULL OR result != first_result"
    )
    problem_expr = "concat_ws(': ', id, IF(first_call IS NULL, 'result without a call', 'repeated result'))"
    unmatched_results = with_columns(
        unmatched_results,
        turn="result.turn",
        json=_result_json(),
        problems=f"array({problem_expr})",
    )
    text_messages = messages.filter(f"NOT ({_HAS_CALLS} OR {_IS_RESULT})").select(
        "conv_id", "turn", "role", "text"
    )
    text_messages = with_columns(
        text_messages,
        json=_json_object_expr(content="text", role="role"),
        problems="CAST(array() AS ARRAY<STRING>)",
    )

    common_columns = ["conv_id", "turn", "json", "problems"]
    zero_counts = ["0 AS n_calls", "0 AS n_linked"]
    return union_all(
        [
            call_messages.selectExpr(
                *common_columns, "false AS is_stray", "n_calls", "n_linked"
            ),
            unmatched_results.selectExpr(
                *common_columns, "true AS is_stray", *zero_counts
            ),
            text_messages.selectExpr(
                *common_columns, "false AS is_stray", *zero_counts
            ),
        ]
    )


def _result_json() -> str:
    return _json_object_expr(content="result.text", role="'tool'", tool_call_id="id")


def _json_object_expr(**fields: str) -> str:
    """Return a SQL expression that serializes ``fields`` as a JSON object with sorted keys, including null values."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in sorted(fields.items()))
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
