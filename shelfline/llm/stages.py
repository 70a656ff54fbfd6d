"""Pipeline stages from raw documents to packed training sequences, with production settings.

All stages except `pack_corpus` preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, struct

from shelfline.llm.language import fit_prototypes, with_language
from shelfline.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from shelfline.llm.packing import tokenize_and_split, pack_pieces
from shelfline.llm.secret_scan import redact
from shelfline.llm.tables import resolve_tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def filter_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents that have no letters or score below chance for every labelled language.

    If no document is labelled, languages cannot be identified, so all documents containing a
    letter are kept.
    """
    prototypes = fit_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = with_language(_wrap_row_in_struct(docs), prototypes)
    return scored.filter(col("score") >= prototypes.chance_score).select("document.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact secrets and update `n_chars` for the affected rows. No rows are dropped."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_secrets > 0, length(text), document.n_chars)")
        document = document.withField("n_chars", n_chars)
    redacted = redact(_wrap_row_in_struct(docs))
    return redacted.select(document.alias("document")).select("document.*")


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Compute how many times each document is sampled; see `plan_mix`."""
    return plan_mix(docs, assign_cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Resample documents according to the mix plan. Copies keep the original document ID."""
    return apply_mix(docs, plan_source_mix(docs))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece with its position in the packed sequences, its `ids` and their checksum."""
    return pack_pieces(build_token_pieces(docs, tokenizer_dir))


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the pieces to pack (see `tokenize_and_split`) and add the `ids_crc32` checksum."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the full row as a struct, plus `text`, to avoid collisions with operator columns."""
    return docs.select(struct("*").alias("document"), "text")
