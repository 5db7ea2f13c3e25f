"""Corpus table schemas and path resolution for public tokenizer vocabularies."""

from __future__ import annotations

import os

from firmsift.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
