"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    transform,
)

from shelfline.llm import stages
from shelfline.llm.embedding_dedup import cluster_similar_embeddings
from shelfline.llm.jaccard_join import jaccard_join
from shelfline.llm.language import fit_prototypes, with_language
from shelfline.llm.main_text import extract_main_text
from shelfline.llm.packing import pack_pieces
from shelfline.llm.quality import classify_quality
from shelfline.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, with_secrets
from shelfline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, resolve_tokenizer_path
from shelfline.llm.token_counts import with_token_counts
from shelfline.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    classify_urls,
    build_rule_table,
)
from shelfline.schema import PAGES
from shelfline.sources.archive import Archive

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def pack_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    return pack_pieces(
        stages.build_token_pieces(_read_documents(spark, corpus_dir)).drop("ids")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the source mix."""
    plan = stages.plan_source_mix(_read_documents(spark, corpus_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked using `URL_RULES` and the pages' aliases."""
    pages = Archive(spark, corpus_dir).read(PAGES)
    return classify_urls(
        pages, build_rule_table(spark, URL_RULES), extract_url_aliases(pages)
    ).drop("url")


def find_secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a hash of pattern-matched spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return with_secrets(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and its rule-based and isolation forest results."""
    classified = classify_quality(
        _read_documents(spark, corpus_dir), Archive(spark, corpus_dir).read(LABELS)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *metric_cols, "base_failed", "kept", "anomaly")


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and links (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard_join(_read_documents(spark, corpus_dir))


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's cluster and links within its label (cosine threshold 0.98)."""
    return cluster_similar_embeddings(Archive(spark, corpus_dir).read(EMBEDDINGS))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts = with_token_counts(
        _read_documents(spark, corpus_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit)


def predict_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted without the 25% `held_out` split."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = _read_documents(spark, corpus_dir).withColumn("held_out", held_out)
    predictions = with_language(docs, fit_prototypes(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(Archive(spark, corpus_dir).read_for_parsing(PAGES))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return Archive(spark, corpus_dir).read_for_parsing(DOCUMENTS)
