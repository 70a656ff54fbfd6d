"""Extract the main text of web pages by removing boilerplate repeated across a host's pages."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, lower, regexp_extract

from shelfline.llm.arrays import (
    lengths_to_offsets,
    estimate_shuffle_partitions,
    with_text_metrics,
)
from shelfline.llm.host_repeats import (
    SHARD_KEY,
    TokenStream,
    find_frequent_ngrams,
    map_shards,
)
from shelfline.llm.page_blocks import content_blocks
from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import Scratch, materialize

SHARD_BYTES = 4 << 20


class TemplateThresholds(NamedTuple):
    """Thresholds for classifying repeated text as part of a host's template."""

    # Minimum n-gram length in tokens. Tokens are words plus each block's start and end markers.
    min_run: int = 8
    # Fraction of the host's distinct pages that must contain the n-gram; at least two pages.
    page_share: float = 0.4
    # Minimum page fraction and page count for articles, which may legitimately quote or copy others.
    article_share: float = 0.9
    article_pages: int = 5
    # Fraction of a block's words that such n-grams must cover for the block to be removed.
    coverage: float = 0.8


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `page_id`, `url` and `text` (the remaining blocks, newline-joined) for each page.

    Menus, ads, comments and similar elements are removed first based on markup, since they often
    differ between pages. Blocks that match the host's template under `thresholds` are removed next.
    Duplicate pages count once, so they aren't mistaken for a template, and an article is never
    removed entirely.

    Each host is split into shards of about `shard_bytes` of HTML, each with its own suffix array.
    N-grams are counted across the host (see `find_frequent_ngrams`), so the result doesn't depend
    on sharding. Pages are parsed once, and their text is shuffled once.

    Null or empty HTML yields empty text. Pages whose URL has no host are not compared with others.
    Duplicate rows are preserved. Other columns are ignored.
    """
    shards = _parse_and_shard_pages(pages, shard_bytes)
    ngrams = find_frequent_ngrams(
        shards, thresholds.min_run, min(thresholds.page_share, thresholds.article_share)
    )
    output_schema = shards.select("page_id", "url", "text").schema
    return map_shards(shards, ngrams, partial(_clean_shard, thresholds), output_schema)


def _parse_and_shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Derive each page's `text` and `in_article` from markup alone and partition by `SHARD_KEY`."""
    host = lower(regexp_extract(coalesce("url", lit("")), "://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    host_sizes = pages.groupBy("host").agg(
        expr("sum(nvl(octet_length(html), 0) + 64) AS n_bytes")
    )
    with Scratch(pages.sparkSession) as scratch:
        host_sizes = scratch.materialize(host_sizes)
        n_bytes = host_sizes.agg(F.sum("n_bytes")).first()[0] or 0
        hosts = host_sizes.selectExpr(
            "host", f"ceil(n_bytes / {shard_bytes}) AS n_shards"
        )
        large_hosts = materialize(hosts.filter("n_shards > 1"))

    def parse_html(htmls: pa.Array) -> tuple[list[str], tuple[bool, ...]]:
        blocks_per_page, in_article = zip(*map(content_blocks, htmls.to_pylist()))
        return ["\n".join(blocks) for blocks in blocks_per_page], in_article

    schema = pa.struct({"text": pa.string(), "in_article": pa.bool_()})
    parsed = with_text_metrics(pages, "html", parse_html, schema).drop("html")
    shard = expr("pmod(xxhash64(page_id, url, text), nvl(n_shards, 1))")
    shards = lookup_join(parsed, large_hosts, ["host"], "left").withColumn(
        "shard", shard
    )
    return shards.drop("n_shards").repartition(
        estimate_shuffle_partitions(pages, n_bytes), *SHARD_KEY
    )


def _clean_shard(
    thresholds: TemplateThresholds, shard: pa.Table, frequent_ngrams: pa.Table
) -> pa.Table:
    if not len(frequent_ngrams):
        return shard.select(["page_id", "url", "text"])
    texts = shard["text"].combine_chunks()
    encoded = texts.dictionary_encode()
    stream = TokenStream(encoded.dictionary)
    page_counts = _compute_word_page_counts(stream, frequent_ngrams, thresholds.min_run)
    n_pages = frequent_ngrams["n_pages"][0].as_py()

    def strip_template(min_share: float, min_pages: int) -> pa.Array:
        is_repeated = page_counts >= max(min_pages, math.ceil(min_share * n_pages))
        n_repeated = np.bincount(stream.words.owners, is_repeated, len(stream.blocks))
        keep_mask = n_repeated < thresholds.coverage * stream.words.counts
        offsets = lengths_to_offsets(
            np.bincount(
                stream.block_pages[keep_mask], minlength=len(encoded.dictionary)
            )
        )
        blocks = pa.LargeListArray.from_arrays(offsets, stream.blocks.filter(keep_mask))
        return pc.binary_join(blocks, "\n").take(encoded.indices)

    def fill_empty(text: pa.Array, fallback: pa.Array) -> pa.Array:
        return pc.if_else(pc.equal(text, ""), fallback, text)

    # A page that ends up empty is a near-duplicate, so remove only what nearly all pages share.
    page_text = fill_empty(
        strip_template(thresholds.page_share, 2),
        strip_template(thresholds.article_share, 2),
    )
    article_text = fill_empty(
        strip_template(thresholds.article_share, thresholds.article_pages), texts
    )
    cleaned = pc.if_else(shard["in_article"], article_text, page_text)
    return shard.select(["page_id", "url"]).append_column("text", cleaned)


def _compute_word_page_counts(
    stream: TokenStream, frequent_ngrams: pa.Table, ngram_size: int
) -> np.ndarray:
    """Return, per word, the highest page count of any frequent n-gram covering it, or 0 if none."""
    ngrams = pa.array(stream.runs_at(np.arange(len(stream.tokens)), ngram_size))
    indices = pc.index_in(ngrams, frequent_ngrams["runs"][0].values)
    ngram_counts = (
        frequent_ngrams["counts"][0].values.take(indices).fill_null(0).to_numpy()
    )
    max_counts = ngram_counts.copy()
    for shift in range(1, ngram_size):
        np.maximum(max_counts[shift:], ngram_counts[:-shift], out=max_counts[shift:])
    return max_counts[stream.word_places]
