"""Predefined corpus queries. Each takes a SparkSession and a data directory, and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.functions.expressions import typed_lit
from firmsift.llm.decontamination import find_contamination
from firmsift.llm.language import fit_language_model, identify_languages
from firmsift.llm.main_text import extract_main_text
from firmsift.llm.minhash import minhash_groups
from firmsift.llm.packing import pack_documents
from firmsift.llm.quality import fit_quality_model, score_quality
from firmsift.llm.repeats import PASSAGE_BYTES, remove_repeats
from firmsift.llm.shingles import MinHashScheme
from firmsift.llm.simhash import find_near_duplicate_groups
from firmsift.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from firmsift.llm.toxicity import fit_toxicity, tag_toxicity
from firmsift.llm.whitening import fit_whitening, identity_error, is_finite, whiten
from firmsift.operators.rows import compute_once
from firmsift.sources.scratch import stage_to_parquet
from firmsift.sources.tables import PAGES

DECISION_THRESHOLD = 0.3
MIN_REPEAT_BYTES = 400
# Embeddings are quantized in steps of 1/64, with an offset that keeps the quantized values positive.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(DOCUMENTS.read(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(PAGES.read_spread(spark, data_dir, "page_id"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 25% of the labels from training."""
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir).filter(~held_out)
    )
    return _select_predictions(
        tag_toxicity(_read_documents(spark, data_dir), model, DECISION_THRESHOLD),
        held_out,
        F.col("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and bad line numbers, holding out 20% of the labels from training."""
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir).filter(~held_out)
    )
    bad_lines = F.filter("lines", lambda line: line["p_good"] < DECISION_THRESHOLD)[
        "line_no"
    ].alias("bad_lines")
    return _select_predictions(
        score_quality(_read_documents(spark, data_dir), model), held_out, bad_lines
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining text.

    A 50-word passage can be shorter than that, so duplicate `passages` of at least 250 bytes are also reported. These
    contain every longer duplicate, so the second pass only searches texts with a sufficiently long passage.
    """
    span_bytes_sql = "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
    with_passages = remove_repeats(
        _read_documents(spark, data_dir), PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "sha2(coalesce(text, ''), 256) AS whole_sha256",
        "spans AS passages",
        f"if(exists(spans, span -> span.end - span.start >= {MIN_REPEAT_BYTES}), text, NULL) AS text",
    )
    return remove_repeats(stage_to_parquet(with_passages), MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        f"{span_bytes_sql.format('spans')} AS n_removed",
        "bigint(array_size(spans)) AS n_spans",
        "nvl2(text, sha2(kept, 256), whole_sha256) AS kept_sha256",
        "array_size(passages) > 0 AS has_repeated_passage",
        f"{span_bytes_sql.format('passages')} AS n_repeated_bytes",
        "passages",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids, and maximum item overlap ratio."""
    return find_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(matches.overlap), 0D) AS overlap",
        "matches.item_id AS item_ids",
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their 4-word shingles, and flag one per group to keep."""
    return minhash_groups(
        _read_documents(spark, data_dir), MinHashScheme(shingle_words=4)
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each embedding, with explained variance and whitening error.

    Embeddings are first quantized to integers so that duplicates can be detected and sums are exact. The model is fit
    on the `n` distinct quantized vectors. `deviation` is a vector's exact squared distance from their mean, multiplied
    by `n` squared, or null on int64 overflow. Vectors are dropped if `whiten` rejects them or quantization overflows
    int64.
    """

    def quantize(value: Column) -> Column:
        return F.when(
            F.abs(value) * GRID_STEPS < 2.0**62,
            F.floor(value * GRID_STEPS) + GRID_OFFSET,
        )

    finite_vectors = EMBEDDINGS.read(spark, data_dir).filter(is_finite("embedding"))
    quantized = compute_once(finite_vectors, codes=F.transform("embedding", quantize))
    distinct_vectors = stage_to_parquet(
        quantized.select("codes").filter(is_finite("codes")).distinct()
    )
    model = fit_whitening(distinct_vectors, "codes")
    train_vectors = distinct_vectors.filter(F.array_size("codes") == len(model.mean))
    sums_by_dimension = (
        train_vectors.select(F.posexplode("codes")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = typed_lit(
        [total for _, total in sorted(sums_by_dimension.collect())], "array<bigint>"
    )

    n = F.lit(model.count).cast("bigint")
    scaled_diffs = F.zip_with(
        "codes",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        0 * n,
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = compute_once(whiten(quantized, model, "codes"), deviation=deviation)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(typed_lit(model.explained.tolist(), "array<double>"), "index").alias(
            "explained"
        ),
        F.lit(
            identity_error(whiten(train_vectors, model, "codes"), len(model.variances))
        ).alias("identity_error"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds` deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read_spread(spark, data_dir, "doc_id")


def _select_predictions(
    scored: DataFrame, held_out: Column, evidence: Column
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        evidence,
    )
