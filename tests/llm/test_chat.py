"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random

import pytest

from firmsift.llm.chat import link_tool_calls, build_transcripts
from firmsift.llm.json_values import canonical, parse, check_schema, find_violations
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, largest_partition_share

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "x": {"type": "integer", "minimum": 0},
        "tags": {"items": {"enum": ["a", 1]}, "maxItems": 2},
    },
    "required": ["x"],
    "additionalProperties": False,
}
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_tool_call(call_id, x=1, name="add"):
    x = {"$ref": x} if isinstance(x, str) else x
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'x': x}})}</tool_call>"


def make_tool_responses(*call_ids):
    return "".join(
        f'<tool_response>{{"id": "{call_id}", "content": 2.0}}</tool_response>'
        for call_id in call_ids
    )


def link_messages(spark, messages):
    return link_tool_calls(
        with_clashing_columns(spark.createDataFrame(messages, SCHEMA)),
        {"add": ADD_TOOL_SCHEMA},
    )


def summarize_items(items_df):
    return [
        f"{row.kind[5:]} {row.call_id} {' '.join(row.problems)}".strip()
        for row in items_df.sort("place").collect()
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    messages = [
        (1, 3, "tool", make_tool_responses("a")),
        (1, 0, "user", "Hé"),
        (1, 0, "user", "Hé"),
        (
            1,
            1,
            "assistant",
            "Wait. "
            + make_tool_call("c", "b")
            + make_tool_call("b", "a")
            + make_tool_call("a")
            + make_tool_call("d"),
        ),
        (1, 2, "tool", make_tool_responses("d", "c", "b")),
        (2, 0, "assistant", make_tool_call("a")),
    ]
    first, second = sorted(build_transcripts(link_messages(spark, messages)).collect())
    items = json.loads(first.json)["items"]
    order = [
        item.get("id", item["content"] if "role" in item else None)
        + "!" * ("name" in item)
        for item in items
    ]
    assert order == ["Hé", "Wait.", "a!", "d!", "a", "d", "b!", "b", "c!", "c"]
    assert (
        first.json == canonical({"items": items})
        and '{"content":2,"id":"a","type":"tool_result"}' in first.json
    )
    assert (first.problems, second.problems) == ([], ["missing_result"])


def test_reports_all_problems_without_dropping_items(spark):
    messages = [
        (1, 0, "tool", make_tool_responses("early", "nobody") + "<tool_response>[]"),
        (
            1,
            1,
            "assistant",
            make_tool_call("early", -1)
            + make_tool_call("p", "q")
            + make_tool_call("q", "p")
            + make_tool_call("f", "late")
            + "<tool_call>{",
        ),
        (
            1,
            2,
            "assistant",
            make_tool_call("late", name="other") + make_tool_call("late"),
        ),
        (1, 3, "tool", make_tool_responses("late", "p", "q", "late")),
    ]
    assert summarize_items(link_messages(spark, messages)) == [
        "result nobody orphan_result",
        "result None malformed_result",
        "call early invalid_argument $.x minimum",
        "call f missing_result unmet_dependency",
        "call None malformed_call",
        "result early result_before_call",
        "call p cycle unmet_dependency",
        "call q cycle",
        "result p",
        "result q",
        "call late unknown_tool",
        "call late duplicate_call",
        "result late",
        "result late duplicate_result",
    ]


def test_preserves_all_fields_and_ignores_closing_tags_in_strings(spark):
    tool_call = {
        "id": "a",
        "name": "add",
        "arguments": {"x": 1},
        "type": "function",
        "note": 'say "</tool_call>"',
    }
    error_result = {"id": "a", "is_error": True, "error": "timeout"}
    messages = [
        (1, 0, "assistant", f"<tool_call>{json.dumps(tool_call)}</tool_call>"),
        (1, 1, "tool", f"<tool_response>{json.dumps(error_result)}</tool_response>"),
    ]
    assert [
        (json.loads(row.json), row.problems)
        for row in link_messages(spark, messages).sort("place").collect()
    ] == [
        (tool_call | {"type": "tool_call", "stated_type": "function"}, []),
        (error_result | {"type": "tool_result", "content": None}, ["tool_error"]),
    ]


def link_with_reference(calls, results):
    """Return the problems and (earlier, later) pairs for calls (turn, id, dependency id) and results (turn, id)."""

    def resolve_call(turn, call_id):
        turns = [t for t, candidate_id, _ in calls if candidate_id == call_id]
        return (
            max((t for t in turns if t <= turn), default=min(turns, default=None)),
            call_id,
        )

    first_results = {
        resolve_call(*result): result for result in sorted(results, reverse=True)
    }
    problems = {}
    ordered_pairs = []
    for turn, call_id, dependency_id in calls:
        resolved_call = resolve_call(turn, dependency_id)
        is_met = (
            resolved_call[0] is not None
            and resolved_call[0] <= turn
            and resolved_call in first_results
        )
        flags = {
            "missing_result": (turn, call_id) not in first_results,
            "unmet_dependency": dependency_id and not is_met,
        }
        problems[turn, call_id] = tuple(filter(flags.get, flags))
        ordered_pairs += [(first_results.get(resolved_call), (turn, call_id))] * is_met
    for result in results:
        resolved_call = resolve_call(*result)
        is_paired = (
            first_results[resolved_call] == result and resolved_call[0] is not None
        )
        flags = {
            "duplicate_result": first_results[resolved_call] != result,
            "orphan_result": resolved_call[0] is None,
        }
        flags["result_before_call"] = is_paired and result < resolved_call
        problems[result] = tuple(filter(flags.get, flags))
        ordered_pairs += [(resolved_call, result)] * is_paired
    return problems, ordered_pairs


def test_reused_ids_and_cross_message_dependencies_match_reference(spark):
    rng, messages, expected, ordered_pairs = random.Random(0), [], [], []
    for conv_id in range(60):
        turns = sorted(rng.sample([-(2**50), 0, 2, 4, 2**22, 2**23, 2**45], 4))
        calls = [
            (t, call_id, rng.choice([None, *"abcd".split(call_id)[0]]))
            for t in turns
            for call_id in rng.sample("abcd", 3)
        ]
        results = [
            (turn + 1, call_id) for turn in turns for call_id in rng.sample("abcde", 4)
        ]
        for turn, call_id, dependency_id in calls:
            messages.append(
                (
                    conv_id,
                    turn,
                    "assistant",
                    make_tool_call(call_id, dependency_id or 1).replace(
                        "{", f'{{"at": {turn}, ', 1
                    ),
                )
            )
        messages += [
            (
                conv_id,
                turn,
                "tool",
                make_tool_responses(call_id).replace("{", f'{{"at": {turn}, '),
            )
            for turn, call_id in results
        ]
        problems, conv_pairs = link_with_reference(calls, results)
        expected += [(conv_id, *item) for item in problems.items()]
        ordered_pairs += [(conv_id, *pair) for pair in conv_pairs]
    rows = link_messages(spark, messages).sort("place").collect()
    actual = [
        (row.conv_id, (json.loads(row.json)["at"], row.call_id), tuple(row.problems))
        for row in rows
    ]
    assert_same_rows(actual, expected)
    positions = {row[:2]: position for position, row in enumerate(actual)}
    assert all(
        positions[conv_id, earlier] < positions[conv_id, later]
        for conv_id, earlier, later in ordered_pairs
    )


def test_detects_dependency_cycle_across_messages(spark):
    rows = link_messages(
        spark,
        [
            (1, None, "assistant", make_tool_call("p", "q")),
            (1, None, "assistant", make_tool_call("q", "p")),
        ],
    ).collect()
    assert ["cycle" in row.problems for row in rows] == [True, True]


def test_handles_nulls_long_texts_and_empty_input(spark):
    messages = [
        (None, None, None, None),
        (None, 1, "assistant", make_tool_call("a")),
        (None, 1, "user", "x" * 3_000_000),
    ]
    [transcript] = build_transcripts(
        link_messages(
            spark, [*messages, (None, None, "tool", make_tool_responses("a"))]
        )
    ).collect()
    assert (transcript.conv_id, transcript.n_items, transcript.problems) == (
        None,
        4,
        ["unknown_role"],
    )
    assert (
        transcript.json.startswith(
            '{"items":[{"content":"","role":"","type":"message"},'
        )
        and len(transcript.json) > 3_000_000
    )
    assert build_transcripts(link_messages(spark, [])).collect() == []


@pytest.mark.usefixtures("many_partitions")
def test_large_conversation_with_one_call_id_avoids_skew_and_splits_into_parts(spark):
    items_df = link_messages(
        spark,
        [(1, turn, "assistant", make_tool_call("same", turn)) for turn in range(1000)],
    )
    assert largest_partition_share(items_df) < 0.3
    parts = sorted(build_transcripts(items_df, max_items=300).collect())
    assert [part.n_items for part in parts] == [300, 300, 300, 100]
    assert [
        item["arguments"]["x"]
        for part in parts
        for item in json.loads(part.json)["items"]
    ] == list(range(1000))


@pytest.mark.parametrize(
    "arguments, broken",
    [
        ('{"x": 1.0, "tags": ["a", 1]}', []),
        ('{"x": true}', ["$.x type"]),
        (
            '{"y": 1, "tags": [true, 1, 1]}',
            ["$ required", "$.tags maxItems", "$.tags[0] enum", "$.y unexpected"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(find_violations(parse(arguments), ADD_TOOL_SCHEMA)) == broken


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '"\\ud800"', "[" * 100_000],
    ids=["nan", "huge", "half", "deep"],
)
def test_parse_rejects_values_that_cannot_round_trip(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    "schema, good, bad, broken",
    [
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0.5, 1, "$ exclusiveMaximum"),
        ({"multipleOf": 0.01}, 19.99, 0.015, "$ multipleOf"),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$ uniqueItems",
        ),
        ({"minProperties": 1, "maxProperties": 1}, {"a": 1}, {}, "$ minProperties"),
        (
            {"dependentRequired": {"a": ["b"]}},
            {"b": 1},
            {"a": 1},
            "$ dependentRequired",
        ),
        ({"anyOf": [{"type": "string"}, {"type": "null"}]}, None, 3, "$ anyOf"),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 1, 3, "$ oneOf"),
        ({"allOf": [{"minimum": 1}, {"minimum": 2}]}, 2, 0, "$ minimum"),
        ({"not": {"const": "root"}}, "guest", "root", "$ not"),
        (
            {
                "if": {"type": "string"},
                "then": {"minLength": 2},
                "else": {"minimum": 5},
            },
            "ab",
            4,
            "$ minimum",
        ),
        ({"contains": {"const": 1}}, [0, 1], [], "$ contains"),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1] unexpected",
        ),
        (
            {"patternProperties": {"^x": True}, "additionalProperties": False},
            {"x1": 1},
            {"y": 1},
            "$.y unexpected",
        ),
        (
            {"propertyNames": {"maxLength": 1}},
            {"a": 1},
            {"ab": 1},
            "$.ab name maxLength",
        ),
        (
            {"$defs": {"a/b": {"type": "null"}}, "items": {"$ref": "#/$defs/a~1b"}},
            [None],
            [0],
            "$[0] type",
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[], [[]]],
            [[], [[1]]],
            "$[1][0][0] type",
        ),
    ],
)
def test_schema_keywords_accept_valid_and_report_invalid_values(
    schema, good, bad, broken
):
    check_schema(schema)
    assert (find_violations(good, schema), find_violations(bad, schema)) == (
        [],
        [broken],
    )


def test_reference_to_pending_result_causes_no_violations():
    string_schema, number_schema = (
        {"properties": {"x": {"type": json_type}}} for json_type in ("string", "number")
    )
    schema = {
        "oneOf": [string_schema, number_schema],
        "not": string_schema,
        "if": string_schema,
        "then": False,
    }
    assert find_violations({"x": {"$ref": "a"}}, schema) == []
    assert find_violations({"x": "a"}, schema) == ["$ not", "$ unexpected"]


def test_recursive_schema_reports_excessive_depth_without_raising():
    nested = []
    for _ in range(100_000):
        nested = [nested]
    assert find_violations(nested, {"items": {"$ref": "#"}}) == ["$ depth"]


@pytest.mark.parametrize(
    "schema, reason",
    [
        (
            {"properties": {"x": {"anyOf": [{"unevaluatedItems": False}]}}},
            "unevaluatedItems",
        ),
        ({"items": [{"type": "string"}]}, "not a schema"),
        ({"$ref": "#/$defs/absent"}, "no part"),
        ({"$ref": "https://example.com/schema"}, "no part"),
        ({"anyOf": [{"$ref": "#"}]}, "circle"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(schema, reason):
    with pytest.raises(ValueError, match=reason):
        check_schema(schema)
