"""Document DataFrame builders and helpers for the corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

# Edge-case inputs that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "42 !?",
    "\u0301",
    "É\u00a0İß 😀 中文\x00\x01",
    "<|endoftext|> it's",
    "a" * 5000,
]
# Output and intermediate column names used by the operators.
CLASHING_NAMES = "score spans lines kept key data found node digest fingerprint component_id terms ids label n".split()


def make_documents(spark, texts, ids=None, langs=None):
    """Build a multi-partition documents DataFrame with clashing extra columns. IDs start at 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)).coalesce(2))


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b"], F.lit("extra")))


def read_dataset_rows(dataset, table_name):
    return pq.read_table(f"{dataset.folder}/{table_name}.parquet").to_pylist()


def list_staged_files(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("staged-*/*.parquet"))


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def inject_task_failure(df):
    """Return the same rows, but fail each task's first attempt after one batch to force a retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
