"""Parse and serialize lookup checkpoints. Each checkpoint is a single JSON object mapping tax codes to results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import group_items
from firmsift.operators.lookups import RESULT_COLUMNS
from firmsift.operators.rows import compute_once

_ENTRY_TYPE = f"struct<{', '.join(f'{name}: string' for name in RESULT_COLUMNS)}>"
_ENVELOPE_SCHEMA = f"document map<string, {_ENTRY_TYPE}>, seal string, broken string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_ENTRY_EXPR = (
    "struct("
    + ", ".join(f"coalesce({name}, '') AS {name}" for name in RESULT_COLUMNS)
    + ")"
)


def parse_checkpoints(files: DataFrame) -> DataFrame:
    """Add `entries`, the key-value pairs in `content`, or null unless it is exactly one JSON object of objects."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the document in an envelope
    # ending with a checksum (`seal`), which the parser only reaches if nothing follows the document.
    checksum = F.hex(F.xxhash64("content"))
    envelope = F.concat(
        F.lit('{"document":'), "content", F.lit(',"seal":"'), checksum, F.lit('"}')
    )
    parsed = compute_once(
        files,
        seal=checksum,
        envelope=F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return parsed.selectExpr(
        *files.columns,
        """if(envelope.broken IS NULL AND envelope.seal = seal
              AND forall(map_values(envelope.document), entry -> entry IS NOT NULL),
              map_entries(envelope.document), NULL) AS entries""",
    )


def read_checkpoints(files: DataFrame) -> DataFrame:
    """Parse checkpoint files into `entries`, keeping the raw `content` only for malformed files."""
    return parse_checkpoints(files).selectExpr(
        "* EXCEPT (content)", "nvl2(entries, NULL, content) AS content"
    )


def explode_checkpoint_entries(
    checkpoints: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per valid checkpoint and tax code. Duplicate tax codes within a file keep the last value."""
    indexed_entries = F.expr(
        "transform(entries, (entry, i) -> struct(entry.key AS mst, i AS place, entry.value AS result))"
    )
    deduplicated = F.transform(
        group_items(indexed_entries, "mst"), lambda group: F.element_at(group, -1)
    )
    return checkpoints.select(*passthrough_cols, F.inline(deduplicated)).selectExpr(
        *passthrough_cols,
        "mst",
        *(f"coalesce(result.{name}, '') AS {name}" for name in RESULT_COLUMNS),
    )


def unreadable_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the checkpoints that could not be read or parsed, with a `reason`."""
    return (
        checkpoints.filter("entries IS NULL")
        .drop("entries")
        .withColumn(
            "reason", F.expr("nvl2(content, 'not_an_object_of_results', 'not_read')")
        )
    )


def build_checkpoint_documents(results: DataFrame, n_documents: int) -> DataFrame:
    """Hash-partition results into at most `n_documents` JSON documents of similar size, in the `content` column."""
    document = F.expr(
        f"to_json(map_from_entries(sort_array(collect_list(struct(mst, {_ENTRY_EXPR}))))) AS content"
    )
    return (
        results.groupBy(F.pmod(F.xxhash64("mst"), F.lit(n_documents)))
        .agg(document)
        .select("content")
    )


def entries_as_json(results: DataFrame) -> DataFrame:
    """Return each tax code with its result serialized as compact JSON, in the checkpoint format."""
    return results.selectExpr("mst", f"to_json({_ENTRY_EXPR}) AS entry_json")
