"""Sample a size-bounded set of labelled texts for training a classifier."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.llm.tasks import sanitize_utf8

# Nominal minimum size of a text, so that the byte budget also caps the number of examples.
_MIN_BYTES = 1024
_BYTES_PER_ANNOTATION = 16


class Examples(NamedTuple):
    texts: pa.Array
    labels: np.ndarray
    places: list[
        list | None
    ]  # annotations within each text; None if it only has a document-level label


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    bytes_per_label: int,
    annotations_col: Column | None = None,
) -> Examples:
    """Sample full texts and their 0/1 labels by hash, up to a budget of `bytes_per_label` for each label.

    `annotations_col` is an array column in `labels` of in-text annotations, such as spans. It counts towards the budget.

    Texts are deduplicated. Empty texts, other label values, labels without a document and texts that would use more
    than a quarter of the budget are dropped. A text with both labels is labelled 1, and a text with several annotation
    arrays gets the one that sorts last.
    """
    digest = F.xxhash64("text").alias("digest")
    sizes = documents.select(
        "doc_id", digest, F.octet_length("text").alias("n_bytes")
    ).filter("n_bytes > 0")
    annotations_col = F.max(
        F.lit(None).cast("array<int>") if annotations_col is None else annotations_col
    ).alias("places")
    doc_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"), annotations_col)
    )
    n_bytes = F.expr(
        f"n_bytes + {_BYTES_PER_ANNOTATION}L * coalesce(array_size(places), 0)"
    )
    labelled = (
        sizes.join(doc_labels, "doc_id")
        .filter(n_bytes <= bytes_per_label // 4)
        .withColumn("n_bytes", n_bytes)
    )
    deduped = labelled.groupBy("digest").agg(
        *(F.max(name).alias(name) for name in ("label", "n_bytes", "places"))
    )

    label_by_digest, deduped = {}, deduped.persist()
    for label in (0, 1):
        remaining_bytes = bytes_per_label
        candidates = deduped.filter(F.col("label") == label).orderBy("digest")
        for key, size in candidates.select("digest", "n_bytes").take(
            bytes_per_label // _MIN_BYTES
        ):
            if size <= remaining_bytes:
                label_by_digest[key], remaining_bytes = label, remaining_bytes - size
    sampled_digests = documents.sparkSession.createDataFrame(
        pa.table({"digest": pa.array(list(label_by_digest), pa.int64())})
    )
    annotated = deduped.filter("places IS NOT NULL").join(
        F.broadcast(sampled_digests), "digest", "left_semi"
    )
    annotations_by_digest = dict(annotated.select("digest", "places").collect())
    deduped.unpersist()

    sampled_texts = (
        documents.select(digest, "text")
        .join(F.broadcast(sampled_digests), "digest", "left_semi")
        .distinct()
    )
    sample = (
        sampled_texts.select("digest", sanitize_utf8("text").alias("text"))
        .toArrow()
        .sort_by("digest")
    )
    keys = sample["digest"].to_pylist()
    texts = sample["text"].combine_chunks()
    return Examples(
        texts,
        np.array([label_by_digest[key] for key in keys], bool),
        [annotations_by_digest.get(key) for key in keys],
    )
