"""Corpus table schemas and tokenizer path resolution."""

from __future__ import annotations

import os

from shelfline.schema import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
