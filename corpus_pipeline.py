"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
return only the columns of `documents`. Each result is materialized in shared scratch storage, so executor loss never
triggers recomputation of an earlier stage. Texts are never truncated, and empty input produces empty output at every
stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.functions.expressions import named_struct
from firmsift.functions.text import has_text, matches
from firmsift.llm.decontamination import find_contamination
from firmsift.llm.language import fit_language_model, identify_languages
from firmsift.llm.packing import assemble_sequences, pack_documents
from firmsift.llm.repeats import PASSAGE_BYTES, remove_repeats
from firmsift.llm.simhash import find_near_duplicate_groups
from firmsift.llm.tables import BENCHMARK, DOCUMENTS
from firmsift.operators.joins import KeyFilter
from firmsift.operators.rows import top_row_per_key
from firmsift.session import build_session
from firmsift.sources.scratch import stage_to_parquet, stage_with_cleanup
from firmsift.sources.sinks import write_table
from firmsift.sources.tables import repartition_small_scan

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the corpus's languages with a probability above `MIN_LANGUAGE_SCORE`.

    The model is trained on the nullable `lang` column, which is left unchanged. Texts that are null, contain no letters,
    are junk or are in an unknown language are dropped. If no row has a language label, every text containing a letter
    is kept. Duplicate rows are either all kept or all dropped.
    """
    docs = _prepare_documents(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(matches("text", r"\p{L}"))
    return (
        identify_languages(docs, model)
        .filter(f"is_known AND score > {MIN_LANGUAGE_SCORE}")
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest `doc_id` in each near-duplicate group.

    Null and empty texts form one group. Null IDs sort last, and a hash breaks ties between equal IDs. Dissimilar texts
    are kept even if they share an ID.
    """
    key = named_struct(
        lacks_id=F.isnull("doc_id"), doc_id=F.col("doc_id"), checksum=F.xxhash64("text")
    )
    # Staged keys are read back with nullable fields; a join key type mismatch would shuffle the texts a second time.
    keyed_docs = _prepare_documents(docs).withColumn(
        "key", key.cast("struct<lacks_id: boolean, doc_id: bigint, checksum: bigint>")
    )
    groups = find_near_duplicate_groups(keyed_docs.selectExpr("key AS doc_id", "text"))
    canonical_keys = groups.filter("doc_id = component_id").selectExpr("doc_id AS key")
    return (
        top_row_per_key(keyed_docs, ["key"], [F.xxhash64(*COLUMNS)])
        .join(canonical_keys, "key", "left_semi")
        .select(*COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicated passage and recompute `n_chars` for the modified documents.

    Documents left blank by the removal, such as duplicate rows, are dropped. Texts without duplicated passages,
    including null and empty texts, are unchanged.
    """
    cleaned = remove_repeats(
        _prepare_documents(docs), PASSAGE_BYTES, whole_characters=True
    )
    has_repeats = F.array_size("spans") > 0
    remaining_text = F.col("kept").cast("string")
    column_updates = {"text": remaining_text, "n_chars": F.length(remaining_text)}
    updated = cleaned.withColumns(
        {
            name: F.when(has_repeats, value).otherwise(F.col(name))
            for name, value in column_updates.items()
        }
    )
    # Filter with a generator to prevent predicate pushdown, which would evaluate the removal twice for every text.
    return updated.select(
        F.inline(F.when(~has_repeats | has_text("text"), F.array(F.struct(*COLUMNS))))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose own text contains a `benchmark` item, even if its `doc_id` is null or not unique.

    Null and empty texts never match, and duplicate rows are either all kept or all dropped. The texts are shuffled only
    if there are too many contaminated keys to broadcast.
    """
    keyed_docs = _prepare_documents(docs).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    contamination = find_contamination(
        keyed_docs.selectExpr("key AS doc_id", "text"), BENCHMARK.read(spark, sf_dir)
    )
    contaminated_keys = stage_to_parquet(
        contamination.filter("contaminated").selectExpr("doc_id AS key").distinct()
    )
    return KeyFilter(contaminated_keys, "key").others(keyed_docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences. See `pack_documents` for the output format."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks. Each completed stage cleans up its staged inputs."""

    def run_stages(stages: list[tuple]) -> DataFrame:
        if not stages:
            return DOCUMENTS.read(spark, sf_dir)
        *upstream_stages, (_, last_stage) = stages
        return stage_with_cleanup(
            lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="folder for the sequences")
    args = parser.parse_args()
    print(write_table(assemble_sequences(run(build_session(), args.data)), args.output))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*COLUMNS), "doc_id")


if __name__ == "__main__":
    main()
