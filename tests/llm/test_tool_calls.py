"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
from graphlib import TopologicalSorter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from wattledger.llm import queries
from wattledger.llm.json_schema import parse_canonical_json, schema_violations
from wattledger.llm.tool_calls import (
    MESSAGES_DDL,
    TOOLS_DDL,
    format_conversations,
    link_tool_calls,
)

TRIP_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "class": {"enum": ["first", 2, None]},
        "note": {"type": ["string", "null"], "minLength": 1, "maxLength": 2},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["city"], "properties": {"city": {"type": "string"}}},
        },
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("any", None),
        (None, "{}"),
    ]
    return with_conflicting_columns(table(spark, rows, TOOLS_DDL))


def create_messages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, MESSAGES_DDL).repartition(3))


def call(call_id, *depends_on, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def result(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def violations_by_text(spark, schema: dict, texts) -> dict[str, list[str]]:
    input_df = table(
        spark,
        [(text, json.dumps(schema)) for text in texts],
        "text string, rules string",
    )
    parsed_df = input_df.selectExpr(
        "text", "parse_json(text) AS given", "parse_json(rules) AS wanted"
    )
    return dict(
        parsed_df.selectExpr("text", schema_violations("given", "wanted")).collect()
    )


def test_validates_schema_keywords_at_every_depth(spark):
    cases = {
        '{"stops": [{"city": "Oslo"}], "seats": 2.0, "class": null, "note": null}': [],
        '{"stops": [], "class": 2, "note": "😀é"}': [],
        '{"seats": "2", "class": "2"}': [
            "$.class: enum",
            "$.seats: type",
            "$.stops: required",
        ],
        '{"stops": [{}, {"city": 5}, 7]}': [
            "$.stops: maxItems",
            "$.stops[0].city: required",
            "$.stops[1].city: type",
        ],
        '{"stops": {}, "seats": 0.5}': [
            "$.seats: minimum",
            "$.seats: type",
            "$.stops: type",
        ],
        '{"stops": null, "note": "", "pets": null}': [
            "$.note: minLength",
            "$.pets: not allowed",
            "$.stops: type",
        ],
        '{"stops": [], "seats": 10, "note": "abc"}': [
            "$.note: maxLength",
            "$.seats: maximum",
        ],
        "[]": ["$: type"],
    }
    assert violations_by_text(spark, TRIP_SCHEMA, cases) == cases


def test_validates_const_exclusive_bounds_multiple_of_and_unique_items(spark):
    properties = {
        "unit": {"const": "kg"},
        "none": {"const": None},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.1},
        "old": {"exclusiveMinimum": True, "multipleOf": 0},
        "tags": {"uniqueItems": True},
    }
    cases = {
        '{"unit": "kg", "share": 0.3}': [],
        '{"none": null, "old": 0.5}': [],
        '{"share": "0.25", "tags": [1, "1", null]}': [],
        '{"unit": "g", "share": 0}': ["$.share: exclusiveMinimum", "$.unit: const"],
        '{"none": 0, "share": 1.0}': ["$.none: const", "$.share: exclusiveMaximum"],
        '{"share": 0.25}': ["$.share: multipleOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': ["$.tags: uniqueItems"],
        "{}": ["$: minProperties"],
        '{"a": 1, "b": 2, "c": 3}': ["$: maxProperties"],
    }
    assert (
        violations_by_text(
            spark,
            {"properties": properties, "minProperties": 1, "maxProperties": 2},
            cases,
        )
        == cases
    )


def test_resolves_recursive_refs_to_full_value_depth(spark):
    tree_schema = {"type": ["array", "integer"], "items": {"$ref": "#/$defs/a~1tree"}}
    properties = {
        "tree": {"$ref": "#/$defs/a~1tree"},
        "again": {"$ref": "#"},
        "circle": {"$ref": "#/properties/circle"},
        "lost": {"$ref": "#/$defs/lost"},
        "foreign": {"$ref": "other.json#/$defs/a~1tree"},
    }
    cases = {
        '{"tree": [1, [2, []]], "circle": 1, "lost": 1, "foreign": "leaf"}': [
            f"$.{name}: unchecked $ref" for name in ("circle", "foreign", "lost")
        ],
        '{"again": {"again": {"tree": "leaf"}}}': ["$.again.again.tree: type"],
        '{"tree": '
        + "[" * 30
        + '"leaf"'
        + "]" * 30
        + "}": ["$.tree" + "[0]" * 30 + ": type"],
    }
    assert (
        violations_by_text(
            spark, {"$defs": {"a/tree": tree_schema}, "properties": properties}, cases
        )
        == cases
    )
    root_ref_schema = {
        "$ref": "#/definitions/trip",
        "definitions": {"trip": TRIP_SCHEMA},
    }
    assert violations_by_text(spark, root_ref_schema, ["{}", None]) == {
        "{}": ["$.stops: required"],
        None: [],
    }


def test_validates_nested_combinators_and_reports_unchecked_keywords(spark):
    number_schema = {"type": "number"}
    even_schema = {"multipleOf": 2}
    properties = {
        "optional": {
            "anyOf": [{"type": "string", "pattern": "^[a-z]+$"}, {"type": "null"}]
        },
        "both": {"allOf": [number_schema, even_schema, {"minimum": 0}]},
        "either": {"oneOf": [even_schema, {"multipleOf": 3}]},
        "odd": {"not": {"anyOf": [even_schema, {"not": number_schema}]}},
        "tree": {"$ref": "#/$defs/tree"},
        "code": {"pattern": r"\d{3}"},
        "malformed": {"pattern": "(["},
        "circular": {"anyOf": [{"$ref": "#/properties/circular"}]},
        "tagged": {
            "patternProperties": {"^x-": number_schema},
            "additionalProperties": False,
        },
    }
    tree_schema = {
        "oneOf": [number_schema, {"type": "array", "items": {"$ref": "#/$defs/tree"}}]
    }
    cases = {
        '{"optional": null, "both": 4, "either": 9, "odd": 3, "tree": [1, [[2]]], "code": "a123", "circular": 1}': [],
        '{"optional": "abc", "either": 4, "tree": [], "code": 12}': [],
        '{"optional": "aBc", "both": -1}': [
            "$.both: minimum",
            "$.both: multipleOf",
            "$.optional: anyOf",
        ],
        '{"optional": 1, "either": 6, "odd": 4}': [
            "$.either: oneOf",
            "$.odd: not",
            "$.optional: anyOf",
        ],
        '{"either": 5, "odd": "3", "tree": [1, [["leaf"]]]}': [
            "$.either: oneOf",
            "$.odd: not",
            "$.tree: oneOf",
        ],
        '{"code": "12", "malformed": "x"}': [
            "$.code: pattern",
            "$.malformed: unchecked pattern",
        ],
        '{"tagged": {"x-a": 1}}': ["$.tagged: unchecked patternProperties"],
    }
    assert (
        violations_by_text(
            spark, {"$defs": {"tree": tree_schema}, "properties": properties}, cases
        )
        == cases
    )


def test_equal_numbers_serialize_identically(spark):
    cases = {
        "[100, 1e2, 100.0, 1.0E+2, 10000e-2]": "[100,100,100,100,100]",
        "[1e21, -1.5e-7, -0.00000015, 0e0]": f"[{10**21},-0.00000015,-0.00000015,0]",
        r'{"1e2": "say \"1.0E21\"", "E": [true, 25e-1]}': r'{"1e2":"say \"1.0E21\"","E":[true,2.5]}',
        "[1e2": None,
    }
    texts_df = table(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.selectExpr(
                "text", f"to_json({parse_canonical_json('text')})"
            ).collect()
        )
        == cases
    )


def test_transcript_is_canonical_with_unordered_and_duplicate_rows(spark, tools):
    booking = call(
        "b",
        "a",
        "a",
        name="trip",
        arguments='{ "stops": [{"zip": 1.50, "city": "Åre"}], "seats": 2.0 }',
    )
    rows = [
        result(1, 2, "b", "booked"),
        (1, 4, "assistant", "All set."),
        (1, 1, "assistant", None, [booking, call("a")]),
        result(1, 3, "a", None),
        (1, 0, "user", 'Book "Åre"\n' + "x" * 200_000),
    ]
    (row,) = format_conversations(create_messages_df(spark, rows * 2), tools).collect()
    stops = [{"zip": 1.5, "city": "Åre"}]
    calls = [
        {"id": "a", "name": "any", "arguments": {}, "depends_on": []},
        {
            "id": "b",
            "name": "trip",
            "arguments": {"stops": stops, "seats": 2},
            "depends_on": ["a"],
        },
    ]
    messages = [
        {"role": "user", "content": rows[-1][3]},
        {"role": "assistant", "content": None, "tool_calls": calls},
        {"role": "tool", "content": None, "tool_call_id": "a"},
        {"role": "tool", "content": "booked", "tool_call_id": "b"},
        {"role": "assistant", "content": "All set."},
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert tuple(row) == (1, 0, True, canonical_json, 5, 2, 2, [])


def test_calls_are_ordered_by_topological_level(spark, tools):
    rng, rows, expected = Random(8), [], []
    for conv_id in range(20):
        call_ids = [f"call-{i}" for i in range(rng.randint(1, 12))]
        dependencies = {
            call_id: rng.sample(call_ids[:i], min(i, rng.randint(0, 2)))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            (
                conv_id,
                0,
                "assistant",
                "",
                [call(call_id, *dependencies[call_id]) for call_id in call_ids],
            )
        )
        sorter = TopologicalSorter(dependencies)
        sorter.prepare()
        while ready := sorter.get_ready():
            expected += [(conv_id, call_id) for call_id in call_ids if call_id in ready]
            sorter.done(*ready)
    linked_df = link_tool_calls(create_messages_df(spark, rows), tools).orderBy(
        "conv_id", "step"
    )
    assert linked_df.select("conv_id", "call_id").collect() == expected


def test_reports_validation_errors_without_dropping_messages(spark, tools):
    def assistant_row(conv_id, turn, *calls) -> tuple:
        return conv_id, turn, "assistant", "", list(calls)

    rows = [
        *[
            assistant_row(1, 0, call("a", "b"), call("b", "a"), call("c")),
            *(result(1, 1, call_id) for call_id in "abc"),
        ],
        *[
            assistant_row(2, 0, call("a", "b")),
            assistant_row(2, 2, call("b", "a")),
            *(result(2, 3, call_id) for call_id in "ab"),
        ],
        *[
            assistant_row(
                3,
                0,
                call("a", name="fly"),
                call("b", name="trip"),
                call("c", arguments="{"),
            ),
            result(3, 1, "a"),
        ],
        *[
            assistant_row(4, 0, call("a")),
            assistant_row(4, 2, call("a")),
            result(4, 1, "a"),
            result(4, 3, "a"),
            result(4, 4, "z"),
        ],
        *[
            assistant_row(None, None, call("a", None), None),
            result(None, None, "a"),
            result(None, None, None),
            (None,),
        ],
    ]
    conversations = {
        row.conv_id: row
        for row in format_conversations(
            create_messages_df(spark, rows), tools
        ).collect()
    }
    assert {conv_id: row.problems for conv_id, row in conversations.items()} == {
        1: ["a: cycle", "b: cycle"],
        2: ["a: unknown dependency"],
        3: [
            "a: unknown tool",
            "b: no result",
            "b: $.stops: required",
            "c: invalid JSON",
            "c: no result",
        ],
        4: ["a: repeated id", "a: repeated result", "z: result without a call"],
        None: ["unknown tool", "invalid JSON", "no result", "result without a call"],
    }
    for conv_id, row in conversations.items():
        input_count = [message[0] for message in rows].count(conv_id)
        assert (
            len(json.loads(row.transcript)["messages"]) == row.n_messages == input_count
        )


def test_conversation_parts_reassemble_into_full_transcript(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows, expected = [], {1: [], None: [], 3: []}
    for turn in range(900):
        call_ids = [f"{turn}.{step}" for step in range(4)]
        rows += [
            (1, turn, "assistant", "", list(map(call, call_ids))),
            *(result(1, turn, call_id) for call_id in call_ids),
        ]
        calls = [
            {"id": call_id, "name": "any", "arguments": {}, "depends_on": []}
            for call_id in call_ids
        ]
        expected[1].append({"role": "assistant", "content": "", "tool_calls": calls})
        expected[1] += [
            {"role": "tool", "content": "done", "tool_call_id": call_id}
            for call_id in call_ids
        ]
    for conv_id, turn, text in [
        *((None, 0, f"{n:0300}") for n in range(500)),
        (3, 999, "Hi"),
        (3, 1000, "Bye"),
    ]:
        rows += [(conv_id, turn, "user", text)] * (1_500 if conv_id == 3 else 2)
        expected[conv_id].append({"role": "user", "content": text})

    messages_df = create_messages_df(session, Random(1).sample(rows, len(rows)))
    parts = format_conversations(
        messages_df, table(session, [("any", "{}")], TOOLS_DDL), part_bytes=50_000
    ).collect()
    for conv_id, expected_messages in expected.items():
        conv_parts = sorted(
            (row for row in parts if row.conv_id == conv_id), key=lambda row: row.part
        )
        assert [
            message
            for row in conv_parts
            for message in json.loads(row.transcript)["messages"]
        ] == expected_messages
        assert [(row.part, row.is_last) for row in conv_parts] == [
            (part, part == len(conv_parts) - 1) for part in range(len(conv_parts))
        ]
        assert sum(row.n_messages for row in conv_parts) == len(expected_messages) and (
            len(conv_parts) == 1
        ) == (conv_id == 3)
    assert all(len(row.transcript) < 51_000 and not row.problems for row in parts)


def test_sorts_long_dependency_chain(spark, tools):
    chain = [call(str(step), *[str(step - 1)] * (step > 0)) for step in range(2_000)]
    linked_df = link_tool_calls(
        create_messages_df(spark, [(1, 0, "assistant", "", chain[::-1])]), tools
    )
    assert sorted(linked_df.select("step", "call_id").collect()) == [
        (step, str(step)) for step in range(2_000)
    ]


def test_query_formats_conversations_without_tool_columns(spark, sample_dir):
    expected = {}
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected.setdefault(row["conv_id"], []).append(
            {"role": row["role"], "content": row["text"]}
        )
    transcripts = queries.tool_transcripts(spark, sample_dir).collect()
    assert (
        {row.conv_id: json.loads(row.transcript)["messages"] for row in transcripts}
        == expected
        != {}
    )
    assert all(
        row[-4:] == (len(expected[row.conv_id]), 0, 0, []) for row in transcripts
    )


def test_empty_input_returns_no_rows(spark, tools):
    assert format_conversations(
        create_messages_df(spark, []), tools.filter("false")
    ).isEmpty()
