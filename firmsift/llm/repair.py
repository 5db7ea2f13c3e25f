"""Repair conversations so that user and assistant messages alternate after an optional system message.

Conversations are processed in parts of bounded size. Most fit in one part and need a single shuffle. For longer ones,
each part is first summarized as the cost and rank of its best edit path between each pair of states. A tree reduction
over these summaries resolves the state at every part boundary, and each part is then repaired independently. The
repair UDFs receive role initials and fault codes, never message text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmsift.llm import edit_paths as paths
from firmsift.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from firmsift.llm.edit_paths import STATES, EditCosts, EditPaths
from firmsift.llm.tasks import sanitize_utf8, row_udf
from firmsift.operators.joins import KeyFilter, lookup_join
from firmsift.operators.numbering import number_rows
from firmsift.operators.rows import compute_once, union_by_name
from firmsift.sources.scratch import stage_to_parquet

METRIC_COLUMNS = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".", "!", "?"
_VALID_ROLE_TRANSITIONS = "su", "ua", "au"
_PARTS_PER_BATCH = 256
_PATH_SUMMARY_TYPE = pa.struct(
    {"costs": pa.list_(pa.float64()), "ranks": pa.list_(pa.int64())}
    | {"borders": pa.list_(pa.list_(pa.int32())), "best_exit": pa.int32()}
)


def repair_conversations(
    messages: DataFrame,
    prices: EditCosts = EditCosts(),
    rows_per_part: int = 256,
    fan_in: int = 64,
) -> DataFrame:
    """Apply minimum-cost edits to (`conv_id`, `turn`, `role`, `text`) rows so role initials match `(s?(ua)+)?`.

    Each message is assigned the first fault that applies: blank, duplicate (same role and text as an earlier message),
    or truncated (no sentence-ending punctuation). The edit operations are Keep, Relabel as user or assistant, Delete,
    and Insert an empty message. Blank and duplicate messages are always deleted. Cost ties are broken by the
    lexicographic order of the operations' initials.

    Returns one row per part. A conversation has `n_parts` parts of up to `rows_per_part` input messages, indexed by a
    0-based `part_no`. Each row holds the repaired `messages`, an `audit` string of operation initials, and
    `METRIC_COLUMNS`, which are additive across parts: missing turns, the three fault counts, invalid role transitions,
    and edit cost. A task merges at most `fan_in` parts. Neither `rows_per_part` nor `fan_in` affects the chosen edits.

    Messages are ordered by turn (nulls first), role and text. A null role or text is treated as empty, and long texts
    are compared in full. Repeated rows count as duplicates, and rows with a null `conv_id` form one conversation. Gap
    counts are null on int64 overflow. Empty input returns no rows, and other columns are ignored.
    """
    if rows_per_part < 1 or fan_in < 2:
        raise ValueError("part_rows must be positive and fan_in at least 2")
    text_cols = (sanitize_utf8(name).alias(name) for name in ("role", "text"))
    df = messages.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *text_cols,
        F.xxhash64("conv_id").alias("key"),
    )
    oversized_keys = stage_to_parquet(
        df.groupBy("key").count().filter(F.col("count") > rows_per_part)
    )
    if oversized_keys.isEmpty():
        return _apply_repairs(_group_as_single_part(df), prices)
    oversized_filter = KeyFilter(oversized_keys, "key")
    multi_part = _with_boundary_states(
        _split_into_parts(oversized_filter.keep(df), rows_per_part), prices, fan_in
    )
    return _apply_repairs(
        union_by_name(_group_as_single_part(oversized_filter.others(df)), multi_part),
        prices,
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Aggregate the output of `repair_conversations` to one row per conversation.

    Each row holds the summed `METRIC_COLUMNS`, the full `audit`, and `repaired_sha256`, a hash of the `role:text`
    lines. Hashing is sequential, so the parts of a long conversation are streamed in order and only their audit
    strings are buffered.
    """
    lines = F.expr(
        "transform(messages, message -> concat(message.role, ':', message.text))"
    )
    single_part = parts.filter("n_parts = 1").withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)
    )
    single_part = single_part.select(
        "conv_id", *METRIC_COLUMNS, "audit", "repaired_sha256"
    )
    multi_part = parts.filter("n_parts > 1").select(
        "conv_id", *METRIC_COLUMNS, "audit", "part_no", lines.alias("lines")
    )
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part_no"
    )
    return single_part.union(
        sorted_parts.mapInArrow(_aggregate_reports, single_part.schema.toNullable())
    )


def _collect_sorted_messages() -> Column:
    return F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "is_repeat"))
    ).alias("messages")


def _group_as_single_part(df: DataFrame) -> DataFrame:
    """Group each conversation into a single part with an unresolved (null) exit state."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = df.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    return (
        flagged.groupBy("conv_id")
        .agg(_collect_sorted_messages())
        .selectExpr(
            *(
                "*",
                "0L AS part_no",
                "1L AS n_parts",
                f"{paths.START} AS entry",
                "int(NULL) AS exit",
            ),
            "bigint(NULL) AS previous_turn",
            "string(NULL) AS previous_role",
        )
    )


def _split_into_parts(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Split conversations of any length into parts. The partition id breaks ties so identical rows can be split too."""
    numbered = number_rows(
        df.withColumn("tie", F.spark_partition_id()),
        ["conv_id", "turn", "role", "text", "tie"],
    )
    # Wrap the id in a struct to make the join key null-safe.
    positions = numbered.select("row_no", F.struct("conv_id").alias("conversation"))
    row_ranges = positions.groupBy("conversation").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("n_rows")
    )
    first_seen = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("row_no").alias("original")
    )
    positions = lookup_join(positions, row_ranges, "conversation").join(
        first_seen, F.expr("row_no = original"), "left"
    )
    positions = positions.selectExpr(
        *("row_no", "conversation", "original IS NULL AS is_repeat"),
        f"(row_no - first_row) div {rows_per_part:d} AS part_no",
        f"(n_rows - 1) div {rows_per_part:d} + 1 AS n_parts",
    )
    return stage_to_parquet(
        numbered.join(positions, "row_no")
        .groupBy("conversation", "part_no", "n_parts")
        .agg(_collect_sorted_messages())
    )


def _with_boundary_states(
    parts: DataFrame, prices: EditCosts, fan_in: int
) -> DataFrame:
    """Add each part's entry and exit states on the best path, and the turn and role of the preceding message."""

    def summarize_paths(initials: pa.Array, faults: pa.Array) -> pa.Array:
        best_paths = _build_edit_paths(initials, faults, prices)
        offsets = np.arange(len(initials) + 1) * len(STATES) ** 2
        matrices = [
            to_list_array(matrix.ravel(), offsets)
            for matrix in (best_paths.costs, best_paths.ranks)
        ]
        return pa.StructArray.from_arrays(matrices, ["costs", "ranks"])

    summary = _apply_batched_udf(
        summarize_paths,
        "struct<costs: array<double>, ranks: array<bigint>>",
        _role_initials(),
        _detect_faults(),
    )
    summaries = parts.withColumn("summary", summary).select(
        "conversation", "part_no", "n_parts", "summary.*"
    )
    prev_exprs = (
        f"element_at(messages, -1).{name} AS previous_{name}"
        for name in ("turn", "role")
    )
    prev_messages = parts.selectExpr(
        "conversation", "part_no + 1 AS part_no", *prev_exprs
    )
    join_keys = ["conversation", "part_no"]
    boundaries = _compute_boundary_states(summaries, prices, fan_in).join(
        prev_messages, join_keys, "left"
    )
    return (
        parts.join(boundaries, join_keys)
        .withColumn("conv_id", F.col("conversation.conv_id"))
        .drop("conversation")
    )


def _compute_boundary_states(
    summaries: DataFrame, prices: EditCosts, fan_in: int
) -> DataFrame:
    """Compute each part's `entry` and `exit` by recursively merging groups of `fan_in` parts until one remains."""
    groups = summaries.selectExpr(
        "conversation",
        "struct(part_no, costs, ranks) AS summary",
        f"part_no div {fan_in:d} AS part_no",
        f"(n_parts - 1) div {fan_in:d} + 1 AS n_parts",
    )
    groups = groups.groupBy("conversation", "part_no", "n_parts").agg(
        F.expr("sort_array(collect_list(summary)) AS run")
    )
    groups = groups.withColumn(
        "chain",
        row_udf(
            partial(_merge_path_summaries, prices),
            _PATH_SUMMARY_TYPE,
            "run.costs",
            "run.ranks",
        ),
    )
    groups = stage_to_parquet(
        groups.select("conversation", "part_no", "n_parts", "chain.*")
    )

    resolved = groups.filter("n_parts = 1").selectExpr(
        "*", f"{paths.START} AS entry", "best_exit AS exit"
    )
    if not (pending := groups.filter("n_parts > 1")).isEmpty():
        resolved = resolved.unionByName(
            pending.join(
                _compute_boundary_states(pending, prices, fan_in),
                ["conversation", "part_no"],
            )
        )
    resolved = resolved.withColumn(
        "states", F.expr(f"borders[entry * {len(STATES)} + exit]")
    )
    return resolved.withColumn(
        "i", F.expr("explode(sequence(0, size(states) - 2))")
    ).selectExpr(
        "conversation",
        f"part_no * {fan_in:d} + i AS part_no",
        "states[i] AS entry",
        "states[i + 1] AS exit",
    )


def _merge_path_summaries(
    prices: EditCosts, costs: list[list[float]], ranks: list[list[int]]
) -> tuple:
    """Merge the summaries of consecutive parts, recording the boundary states for each (entry, exit) pair.

    Paths are compared by cost and then by per-part rank, which matches the sort order of their audit strings.
    """
    state_pairs = list(product(STATES, STATES))
    best = {(a, b): (0 if a == b else np.inf, (), (b,)) for a, b in state_pairs}
    for cost, rank in (
        (dict(zip(state_pairs, matrix)) for matrix in matrices)
        for matrices in zip(costs, ranks)
    ):
        best = {
            (a, c): min(
                (
                    best[a, b][0] + cost[b, c],
                    (*best[a, b][1], rank[b, c]),
                    (*best[a, b][2], c),
                )
                for b in STATES
            )
            for a, c in state_pairs
        }
    total_costs, rank_sequences, boundaries = zip(*best.values())
    merged_ranks = list(map(sorted(rank_sequences).index, rank_sequences))
    matrices = (
        np.reshape(matrix, (1, len(STATES), len(STATES)))
        for matrix in (total_costs, merged_ranks)
    )
    return (
        total_costs,
        merged_ranks,
        boundaries,
        int(paths.best_exit_states(*matrices, prices)[0]),
    )


def _apply_repairs(parts: DataFrame, prices: EditCosts) -> DataFrame:
    def count_true(flags: Column) -> Column:
        return F.array_size(F.filter(flags, lambda flag: flag)).cast("bigint")

    def pair_with_previous(name: str) -> tuple[Column, Column]:
        return F.concat(F.array(f"previous_{name}"), f"messages.{name}"), F.col(
            f"messages.{name}"
        )

    def is_invalid_transition(prev_role: Column, role: Column) -> Column:
        return ~F.concat(F.substring(prev_role, 1, 1), F.substring(role, 1, 1)).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    def count_missing_turns(prev_turn: Column, turn: Column) -> Column:
        return F.when(prev_turn < turn, F.try_subtract(turn - 1, prev_turn)).otherwise(
            0
        )

    def apply_edit(edit: Column) -> Column:
        source = F.get("messages", edit["source"])
        role = F.coalesce(edit["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    plan_type = "struct<cost: bigint, audit: string, edits: array<struct<source: int, role: string>>>"
    is_last = F.expr("part_no = n_parts - 1")
    faults = (paths.BLANK, paths.DUPLICATE, paths.TRUNCATED)
    plan = _apply_batched_udf(
        partial(_build_repair_plans, prices),
        plan_type,
        _role_initials(),
        "faults",
        "entry",
        "exit",
        is_last,
    )
    metrics = [
        F.aggregate(
            F.zip_with(*pair_with_previous("turn"), count_missing_turns),
            F.lit(0).cast("bigint"),
            F.try_add,
        ),
        *(
            F.expr(f"bigint(size(faults) - size(array_remove(faults, {fault})))")
            for fault in faults
        ),
        count_true(F.zip_with(*pair_with_previous("role"), is_invalid_transition)),
        F.col("plan.cost"),
    ]
    return (
        compute_once(parts, faults=_detect_faults())
        .withColumn("plan", plan)
        .select(
            *("conv_id", "part_no", "n_parts"),
            *(
                value.alias(name)
                for name, value in zip(METRIC_COLUMNS, metrics, strict=True)
            ),
            "plan.audit",
            F.transform("plan.edits", apply_edit).alias("messages"),
        )
    )


def _role_initials() -> Column:
    return F.transform("messages.role", lambda role: F.ascii(role))


def _detect_faults() -> Column:
    def classify_message(message: Column) -> Column:
        last_char = F.right(F.rtrim(message["text"], F.lit(_WHITE_SPACE)), F.lit(1))
        first_fault = F.when(last_char == "", paths.BLANK).when(
            message["is_repeat"], paths.DUPLICATE
        )
        return first_fault.when(last_char.isin(*_SENTENCE_ENDS), paths.SOUND).otherwise(
            paths.TRUNCATED
        )

    return F.transform("messages", classify_message)


def _apply_batched_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF, limiting the parts per call so their edit graph nodes fit in memory."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        starts = range(0, len(arrays[0]), _PARTS_PER_BATCH)
        return pa.concat_arrays(
            [
                func(*(array.slice(start, _PARTS_PER_BATCH) for array in arrays))
                for start in starts
            ]
        )

    return F.arrow_udf(apply_in_batches, result_type)(*columns)


def _build_edit_paths(
    initials: pa.Array, faults: pa.Array, prices: EditCosts
) -> EditPaths:
    offsets = lengths_to_offsets(initials.value_lengths().to_numpy())
    return EditPaths(
        initials.flatten().to_numpy(), faults.flatten().to_numpy(), offsets, prices
    )


def _build_repair_plans(
    prices: EditCosts,
    initials: pa.Array,
    faults: pa.Array,
    entries: pa.Array,
    exits: pa.Array,
    is_last: pa.Array,
) -> pa.Array:
    """Return each part's cost and audit string, plus the source index and any new role of each output message."""
    best_paths, entries, exits = (
        _build_edit_paths(initials, faults, prices),
        entries.to_numpy(),
        exits.fill_null(-1).to_numpy(),
    )
    exits, part_idx = np.where(
        exits < 0,
        paths.best_exit_states(best_paths.costs, best_paths.ranks, prices),
        exits,
    ), np.arange(len(exits))
    n_missing = paths.N_MISSING[exits] * is_last.to_numpy(zero_copy_only=False)
    insert_parts = part_idx.repeat(n_missing)
    insert_states = exits.repeat(n_missing)
    insert_states = np.where(
        concat_ranges(0, n_missing),
        paths.STATE_AFTER_EXPECTED[insert_states],
        insert_states,
    )
    final_inserts = (
        insert_parts,
        np.full_like(insert_parts, paths.INSERT),
        np.zeros_like(insert_parts),
        insert_states,
    )
    steps = np.concatenate([best_paths.steps(entries, exits), final_inserts], axis=1)
    step_parts, edit_ops, source_idx, states = steps[
        :, np.argsort(steps[0], kind="stable")
    ]

    in_output = edit_ops != paths.DELETE
    sources = pa.array(source_idx, pa.int32(), mask=edit_ops == paths.INSERT)
    roles = pa.array(paths.EXPECTED_ROLES).take(
        pa.array(states, mask=edit_ops == paths.KEEP)
    )
    edits = pa.StructArray.from_arrays([sources, roles], ["source", "role"]).filter(
        in_output
    )
    audit_offsets, edit_offsets = (
        lengths_to_offsets(np.bincount(idx, minlength=len(exits)))
        for idx in (step_parts, step_parts[in_output])
    )
    audits = pa.LargeStringArray.from_buffers(
        len(exits),
        pa.py_buffer(audit_offsets),
        pa.py_buffer(paths.EDIT_OP_CODES[edit_ops]),
    )
    costs = (
        best_paths.costs[part_idx, entries, exits].astype(np.int64)
        + n_missing * prices.insert
    )
    columns = [costs, audits.cast(pa.string()), to_list_array(edits, edit_offsets)]
    return pa.StructArray.from_arrays(columns, ["cost", "audit", "edits"])


def _aggregate_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for _, parts in groupby(rows, itemgetter("conv_id")):
        digest, separator, audits, totals = (
            hashlib.sha256(),
            b"",
            [],
            dict.fromkeys(METRIC_COLUMNS, 0),
        )
        for row in parts:
            [part] = row.to_pylist()
            audits.append(part["audit"])
            totals = {
                name: _try_add_int64(total, part[name])
                for name, total in totals.items()
            }
            for line in part["lines"]:
                digest.update(separator + line.encode())
                separator = b"\n"
        report = {"conv_id": row["conv_id"]} | {
            name: pa.array([total], pa.int64()) for name, total in totals.items()
        }
        yield pa.record_batch(
            report
            | {"audit": ["".join(audits)], "repaired_sha256": [digest.hexdigest()]}
        )


def _try_add_int64(a: int | None, b: int | None) -> int | None:
    return None if a is None or b is None or a + b >= 2**63 else a + b
