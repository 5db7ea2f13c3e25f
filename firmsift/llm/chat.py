"""Format tool-use conversations: link calls to their results, then order, validate and serialize them.

Assistant messages may contain calls, and messages with the 'tool' role contain results:

    <tool_call>{"id": "b", "name": "translate", "arguments": {"text": {"$ref": "a"}}}</tool_call>
    <tool_response>{"id": "b", "content": "..."}</tool_response>

The argument {"$ref": "a"} references the result of call 'a', which must therefore come first.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions.expressions import named_struct
from firmsift.functions.text import null_to_empty
from firmsift.llm.json_values import (
    canonical,
    parse,
    placeholder_ids,
    check_schema,
    find_violations,
)
from firmsift.llm.tasks import sanitize_utf8, row_udf
from firmsift.operators.joins import KeyFilter, lookup_join
from firmsift.operators.numbering import number_rows
from firmsift.operators.rows import union_by_name
from firmsift.sources.scratch import materialize, stage_to_parquet

ROLES = frozenset({"system", "user", "assistant", "tool"})
_TOOL_TAG_BY_ROLE = {"assistant": "tool_call", "tool": "tool_response"}
# Matches a JSON payload between tags: string literals, which may contain tags, and anything but '<' outside them.
_JSON_TEXT = re.compile(r'(?:"(?:[^"\\]++|\\.)*+"|[^"<]++)*+')
_TURN_BITS_PER_WINDOW = 22
_STRING_LIST_TYPE = pa.list_(pa.string())
_ITEMS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "json": pa.string(),
            "problems": _STRING_LIST_TYPE,
            "call_id": pa.string(),
            "needs": _STRING_LIST_TYPE,
        }
        | {"wave": pa.int32(), "number": pa.int32()}
    )
)
# Call/result validation rules, as SQL predicates on an item joined with the aggregates for its `link` key.
_LINK_CHECKS = {
    "duplicate_call": "kind = 'tool_call' AND place != call_place",
    "missing_result": "kind = 'tool_call' AND result_place IS NULL",
    "unmet_dependency": "place = call_place AND place = unmet_place",
    "duplicate_result": "kind = 'tool_result' AND place != result_place",
    "orphan_result": "kind = 'tool_result' AND call_place IS NULL",
    "result_before_call": "place = result_place AND result_place.turn < call_place.turn",
}


class _Item(NamedTuple):
    kind: str
    json: str
    problems: list[str]
    call_id: str | None = None
    needs: tuple[
        str, ...
    ] = ()  # IDs of the calls whose results the arguments reference.
    wave: int = 0
    number: int = 0


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Explode messages (`conv_id`, `turn`, `role`, `text`) into one row per text, tool call and tool result.

    Each row has `conv_id`, `kind`, `call_id`, canonical `json`, a list of `problems`, and a `place` sort key that
    orders the conversation topologically: a turn's texts, its independent calls, their results, the calls that
    depend only on those, and so on. `tools` maps each tool name to the JSON Schema of its arguments.

    Validation never drops an item or field. An ID reused in a later turn refers to the most recent call. The first
    call with a given ID in a turn is paired with its first result; duplicates and orphan results keep their original
    positions. Rows are joined by call ID, never by conversation alone, so conversations and texts can be any length.

    Duplicate rows are removed, and a hash breaks ties between independent messages in the same turn. Null text is
    treated as empty, a null role is unknown, a null turn sorts first, and rows with a null `conv_id` form one
    conversation. Empty input returns no rows, and extra columns are ignored.
    """
    for schema in tools.values():
        check_schema(schema)
    parsed_items = row_udf(
        partial(_parse_message, dict(tools)), _ITEMS_TYPE, "role", "text"
    )
    deduplicated = messages.select(
        "conv_id",
        "turn",
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    ).distinct()
    items = deduplicated.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("tie"),
        F.inline(parsed_items),
    )
    sort_key = F.struct(
        "turn",
        "wave",
        (F.col("kind") == "tool_result").alias("is_result"),
        "tie",
        "number",
    )
    join_key = named_struct(conv_id=F.col("conv_id"), call_id=F.col("call_id"))
    items = stage_to_parquet(
        items.select(
            join_key.alias("link"),
            sort_key.alias("place"),
            "kind",
            "json",
            "problems",
            "needs",
        )
    )

    with_id = items.filter("link.call_id IS NOT NULL")
    without_id = items.filter("link.call_id IS NULL")
    id_scopes = _find_reused_id_scopes(with_id)
    with_id = _disambiguate_reused_ids(_resolve_cross_message_order(with_id), id_scopes)
    dependencies = _disambiguate_reused_ids(_extract_dependencies(with_id), id_scopes)
    link_problems = F.array_compact(
        F.array(
            *(
                F.when(F.expr(predicate), name)
                for name, predicate in _LINK_CHECKS.items()
            )
        )
    )
    result_sort_key = F.when(
        F.expr("place = result_place"),
        F.col("call_place").withField("is_result", F.lit(True)),
    )
    linked = lookup_join(
        with_id, _aggregate_links(with_id, dependencies).hint("shuffle_hash"), "link"
    ).withColumns(
        {
            "problems": F.concat("problems", link_problems),
            "place": F.coalesce(result_sort_key, "place"),
        }
    )
    columns = "link.conv_id", "place", "kind", "link.call_id", "json", "problems"
    return stage_to_parquet(linked.select(*columns)).unionByName(
        without_id.select(*columns)
    )


def build_transcripts(items: DataFrame, max_items: int = 1024) -> DataFrame:
    """Aggregate `link_tool_calls` output into canonical `json`, `n_items` and distinct `problems` per conversation.

    Conversations longer than `max_items` are split into multiple rows, indexed by a 0-based `part`. Only these need
    a global sort; the rest are shuffled once.
    """
    keyed = items.withColumn(
        "conversation", null_to_empty(F.col("conv_id").cast("string"))
    )
    item_counts = keyed.groupBy("conversation").count()
    oversized_filter = KeyFilter(
        materialize(item_counts.filter(F.col("count") > max_items)), "conversation"
    )
    numbered = number_rows(oversized_filter.keep(keyed), ["conversation", "place"])
    first_rows = numbered.groupBy("conversation").agg(
        F.min("row_no").alias("first_row")
    )
    part = F.expr(f"(row_no - first_row) div {max_items:d}")
    chunked = lookup_join(numbered, first_rows, "conversation").withColumn("part", part)

    sorted_items = F.sort_array(
        F.collect_list(F.struct("place", "json", "problems"))
    ).alias("items")
    parts = (
        union_by_name(
            chunked, oversized_filter.others(keyed).withColumn("part", F.lit(0))
        )
        .groupBy("conv_id", "part")
        .agg(sorted_items)
    )
    return parts.select(
        "conv_id",
        "part",
        F.concat(
            F.lit('{"items":['), F.array_join("items.json", ","), F.lit("]}")
        ).alias("json"),
        F.array_size("items").alias("n_items"),
        F.sort_array(F.array_distinct(F.flatten("items.problems"))).alias("problems"),
    )


def _extract_dependencies(items: DataFrame) -> DataFrame:
    """Return one row per argument reference: the dependent call's key (`user`), its `place` and the target `link`."""
    dependencies = items.selectExpr(
        "link AS user", "place", "explode(needs) AS call_id"
    )
    return dependencies.selectExpr(
        "user", "place", "struct(user.conv_id, call_id) AS link"
    )


def _resolve_cross_message_order(items: DataFrame) -> DataFrame:
    """Recompute topological levels (`wave`) for turns with cross-message dependencies, using one pass per level."""
    turn = F.struct("link.conv_id", "place.turn").alias("turn")
    node = F.struct("link.conv_id", "place").alias("node")
    calls = items.filter("kind = 'tool_call'").select("*", turn, node)
    first_calls = calls.groupBy(F.struct("link", "place.turn").alias("key")).agg(
        F.min("node").alias("needed")
    )
    dependencies = _extract_dependencies(calls).select(
        F.struct("link", "place.turn").alias("key"), turn, node
    )
    edges = lookup_join(dependencies, first_calls, "key", "inner")
    affected_turns = stage_to_parquet(
        edges.filter("node.place.tie != needed.place.tie").select("turn").distinct()
    )
    if affected_turns.isEmpty():
        return items

    edges = stage_to_parquet(
        lookup_join(edges, affected_turns, "turn", "left_semi").select("node", "needed")
    )
    pending = stage_to_parquet(
        lookup_join(calls, affected_turns, "turn", "left_semi").select("node")
    )
    levels = []
    while not (
        ready := stage_to_parquet(pending.join(edges, "node", "left_anti"))
    ).isEmpty():
        levels.append(ready.withColumn("wave", F.lit(len(levels) + 1)))
        pending = stage_to_parquet(pending.join(ready, "node", "left_anti"))
        edges = stage_to_parquet(
            lookup_join(edges, ready.toDF("needed"), "needed", "left_anti")
        )
    blocked_by_cycle = pending.withColumns(
        {"wave": F.lit(len(levels) + 1), "cycle": F.lit(["cycle"])}
    )
    renumbered = items.select("*", node).join(
        union_by_name(*levels, blocked_by_cycle), "node", "left"
    )
    sort_key = F.col("place").withField("wave", F.coalesce("wave", "place.wave"))
    problems = F.coalesce(F.array_union("problems", "cycle"), "problems")
    return stage_to_parquet(
        renumbered.withColumns({"place": sort_key, "problems": problems}).select(
            *items.columns
        )
    )


def _find_reused_id_scopes(items: DataFrame) -> DataFrame | None:
    """Map each `mention` of a call ID reused across turns to the turn of the call it refers to (`since`).

    Return None if no ID is reused.
    """
    direct_mentions = items.select(
        "link", "place", (F.col("kind") == "tool_call").alias("is_call")
    )
    mentions = union_by_name(direct_mentions, _extract_dependencies(items)).select(
        "link",
        _turn_sort_key(),
        F.when(F.col("is_call"), _turn_sort_key()).alias("since"),
    )
    turn_bounds = mentions.groupBy("link").agg(
        F.min("since").alias("first"), F.max("since").alias("last")
    )
    reused_ids = stage_to_parquet(turn_bounds.filter("first < last"))
    if reused_ids.isEmpty():
        return None
    turns = lookup_join(mentions, reused_ids, "link", "inner").groupBy("link", "turn")
    id_scopes = _forward_fill(
        stage_to_parquet(turns.agg(F.max(F.coalesce("since", "first")).alias("since")))
    )
    return stage_to_parquet(
        id_scopes.select(F.struct("link", "turn").alias("mention"), "since")
    )


def _forward_fill(turns: DataFrame, n_bits: int = 64) -> DataFrame:
    """Compute the running maximum of `since` over each link's distinct turns, in blocks to bound the window size."""
    if n_bits <= _TURN_BITS_PER_WINDOW:
        return turns.withColumn(
            "since", F.max("since").over(Window.partitionBy("link").orderBy("turn"))
        )
    with_block = turns.withColumn("block", F.shiftright("turn", _TURN_BITS_PER_WINDOW))
    keys = ["link", "block"]
    # Emit a placeholder at each block's index for the join, and carry its maximum forward from the next index.
    blocks = with_block.selectExpr(
        "link", "stack(2, block, bigint(NULL), block + 1, since) AS (turn, since)"
    )
    blocks = blocks.groupBy("link", "turn").agg(F.max("since").alias("since"))
    prior_blocks_max = _forward_fill(blocks, n_bits - _TURN_BITS_PER_WINDOW).toDF(
        *keys, "earlier"
    )
    in_block_max = with_block.withColumn(
        "since", F.max("since").over(Window.partitionBy(*keys).orderBy("turn"))
    )
    return in_block_max.join(prior_blocks_max, keys).select(
        "link", "turn", F.greatest("since", "earlier").alias("since")
    )


def _disambiguate_reused_ids(df: DataFrame, id_scopes: DataFrame | None) -> DataFrame:
    """Add `since` to `link` so that each scope of a reused ID has a distinct join key."""
    if id_scopes is None:
        return df
    scoped = lookup_join(
        df.withColumn("mention", F.struct("link", _turn_sort_key())),
        id_scopes,
        "mention",
    )
    return stage_to_parquet(
        scoped.withColumn(
            "link", F.col("link").withField("since", F.col("since"))
        ).select(*df.columns)
    )


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("place.turn").cast("bigint"), F.lit(-(2**63))).alias("turn")


def _aggregate_links(items: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the positions of the first call, first result and first call with an unmet dependency per `link`.

    A dependency is unmet if the referenced call is missing, does not come earlier, or has no result.
    """
    calls = (
        items.filter("kind = 'tool_call'")
        .groupBy("link")
        .agg(F.min("place").alias("call_place"))
    )
    results = (
        items.filter("kind = 'tool_result'")
        .groupBy("link")
        .agg(F.min("place").alias("result_place"))
    )
    pairs = stage_to_parquet(calls.join(results.hint("shuffle_hash"), "link", "full"))

    unmet = lookup_join(dependencies, pairs, "link").filter(
        "call_place IS NULL OR call_place >= place OR result_place IS NULL"
    )
    return pairs.join(
        unmet.groupBy("user").agg(F.min("place")).toDF("link", "unmet_place"),
        "link",
        "left",
    )


def _split_on_tag(text: str, tag: str) -> Iterator[str]:
    """Yield alternating segments outside and inside the tags, ignoring end tags within strings of a valid payload."""
    start_tag = f"<{tag}>"
    end_tag = f"</{tag}>"
    position = 0
    while (start := text.find(start_tag, position)) >= 0:
        yield text[position:start]
        start += len(start_tag)
        end = _JSON_TEXT.match(text, start).end()
        nearest_end = index if (index := text.find(end_tag, start)) >= 0 else len(text)
        if (
            end <= nearest_end
            or text[end : end + len(end_tag)] not in (end_tag, "")
            or _parse_payload(text[start:end]) is None
        ):
            end = nearest_end
        yield text[start:end]
        position = end + len(end_tag)
    yield text[position:]


def _parse_message(tools: Mapping[str, Mapping], role: str, text: str) -> list[_Item]:
    segments = (
        list(_split_on_tag(text, _TOOL_TAG_BY_ROLE[role]))
        if role in _TOOL_TAG_BY_ROLE
        else [text]
    )
    parse_item = (
        partial(_parse_tool_call, tools) if role == "assistant" else _parse_tool_result
    )
    items = _assign_topological_levels(
        [
            parse_item(payload)._replace(number=index)
            for index, payload in enumerate(segments[1::2])
        ]
    )
    content = "".join(segments[0::2]).strip() if items else text
    if content or not items:
        message = canonical({"type": "message", "role": role, "content": content})
        items.append(
            _Item("message", message, [] if role in ROLES else ["unknown_role"])
        )
    return items


def _parse_tool_call(tools: Mapping[str, Mapping], payload: str) -> _Item:
    call = _parse_payload(payload)
    if call is None or not isinstance(call.get("name"), str):
        return _Item(
            "tool_call",
            canonical({"type": "tool_call", "raw": payload}),
            ["malformed_call"],
        )
    arguments = call.get("arguments", {})
    if isinstance(arguments, str):
        with suppress(
            ValueError
        ):  # Some models emit the arguments as a JSON-encoded string.
            arguments = parse(arguments)
    if call["name"] in tools:
        problems = [
            f"invalid_argument {violation}"
            for violation in find_violations(arguments, tools[call["name"]])
        ]
    else:
        problems = ["unknown_tool"]
    serialized = _serialize_item("tool_call", call | {"arguments": arguments})
    return _Item(
        "tool_call", serialized, problems, call["id"], placeholder_ids(arguments)
    )


def _parse_tool_result(payload: str) -> _Item:
    result = _parse_payload(payload)
    if result is None:
        return _Item(
            "tool_result",
            canonical({"type": "tool_result", "raw": payload}),
            ["malformed_result"],
        )
    problems = ["tool_error"] if result.get("is_error") or result.get("error") else []
    return _Item(
        "tool_result",
        _serialize_item("tool_result", {"content": None} | result),
        problems,
        result["id"],
    )


def _serialize_item(kind: str, fields: dict[str, Any]) -> str:
    """Serialize fields to canonical JSON with `type` set to `kind`, preserving a conflicting type as `stated_type`."""
    if fields.get("type", kind) != kind:
        fields = {"stated_type": fields["type"]} | fields
    return canonical(fields | {"type": kind})


def _parse_payload(text: str) -> dict | None:
    """Parse the text as a JSON object, returning None if it is invalid or has no string `id`."""
    try:
        value = parse(text)
    except ValueError:
        return None
    return (
        value if isinstance(value, dict) and isinstance(value.get("id"), str) else None
    )


def _assign_topological_levels(items: list[_Item]) -> list[_Item]:
    """Assign each call in a message a 1-based topological level (`wave`). Calls blocked by a cycle come last."""
    index_by_id = {item.call_id: item.number for item in reversed(items)}
    sorter = TopologicalSorter()
    for item in items:
        sorter.add(
            item.number,
            *(index_by_id[dep_id] for dep_id in item.needs if dep_id in index_by_id),
        )
    with suppress(
        CycleError
    ):  # Calls that are not blocked by a cycle can still be sorted.
        sorter.prepare()
    levels = {}
    for level in itertools.count(1):
        if not (ready := sorter.get_ready()):
            break
        levels |= dict.fromkeys(ready, level)
        sorter.done(*ready)
    return [
        (
            item._replace(wave=levels[item.number])
            if item.number in levels
            else item._replace(wave=level, problems=[*item.problems, "cycle"])
        )
        for item in items
    ]
