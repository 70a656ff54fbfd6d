"""Detect credentials in text using known patterns and randomness tests."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    regexp_extract_all,
)

from shelfline.llm.arrays import with_text_metrics
from shelfline.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value

# Secret kind -> (regex, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
RANDOM_KIND = "random"

# Tokens that cannot encode this many bits are too short to be keys.
MIN_KEY_BITS = 80

_TOKEN_PATTERN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
# Candidate p-value cutoffs. Tokens above the last one are assumed to be truly random.
_P_VALUE_CUTOFFS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_TOKEN_SCORE_TYPE = pa.struct({"stratum": pa.string(), "p_value": pa.float64()})

Span = tuple[str, int, int]


def with_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans in code points, sorted by start.

    Every match of `SECRET_PATTERNS` is reported, and spans of different kinds may overlap. Other
    tokens are reported if they pass the randomness tests at the corpus-level cutoffs from
    `compute_randomness_cutoffs`. Null or empty text has no spans. Duplicate rows get identical
    results.
    """
    cutoffs = compute_randomness_cutoffs(docs, false_discovery_rate)

    def scan_batch(texts: pa.Array) -> list:
        return [[_find_secrets(text, cutoffs) for text in texts.to_pylist()]]

    return with_text_metrics(
        docs, "text", scan_batch, pa.struct({"secrets": pa.list_(_SPAN_TYPE)})
    )


def redact(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace secrets in `text` with `placeholder` and add their count as `n_secrets`.

    Secrets are detected as in `with_secrets`. Overlapping spans share one placeholder. Text without
    secrets, including null, is left unchanged and is not serialized back from the Python worker.
    """
    cutoffs = compute_randomness_cutoffs(docs, false_discovery_rate)

    def redact_text(text: str) -> tuple[int, str | None]:
        spans = _find_secrets(text, cutoffs)
        return len(spans), (
            placeholder.join(_iter_text_outside_spans(text, spans)) if spans else None
        )

    def redact_batch(texts: pa.Array) -> list:
        return list(zip(*map(redact_text, texts.to_pylist())))

    redacted_col = f"changed_{uuid4().hex}"
    schema = pa.struct({"n_secrets": pa.int64(), redacted_col: pa.string()})
    scanned = with_text_metrics(docs, "text", redact_batch, schema)
    return scanned.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def compute_randomness_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Compute the minimum p-value for reporting a token, per encoding and length bucket.

    Random tokens have uniformly distributed p-values, so the count above 0.5 estimates how many lie
    above any cutoff (Storey, 2002). Any excess over that estimate counts as false discoveries. The
    tests have less power on short tokens, so more non-random ones pass and their cutoff is higher.
    All distinct tokens in the corpus are used, but only a few counts per bucket reach the driver.
    """

    def score_batch(tokens: pa.Array) -> Sequence:
        return list(
            zip(*(_score_token(token) or (None, None) for token in tokens.to_pylist()))
        )

    matches = regexp_extract_all("text", lit(_TOKEN_PATTERN.pattern), 0)
    tokens = docs.select(explode(matches).alias("token")).distinct()
    strata = with_text_metrics(tokens, "token", score_batch, _TOKEN_SCORE_TYPE).groupBy(
        "stratum"
    )
    counts = strata.agg(
        *(count_if(col("p_value") >= cutoff) for cutoff in _P_VALUE_CUTOFFS)
    )
    return {
        stratum: _select_lowest_cutoff(pass_counts, false_discovery_rate)
        for stratum, *pass_counts in counts.collect()
        if stratum is not None
    }


def _select_lowest_cutoff(
    pass_counts: Sequence[int], false_discovery_rate: float
) -> float:
    # Add two standard deviations so that sampling noise does not raise a small stratum's cutoff.
    n_random = (pass_counts[-1] + 1 + 2 * math.sqrt(pass_counts[-1] + 1)) / (
        1 - _P_VALUE_CUTOFFS[-1]
    )
    return next(
        cutoff
        for cutoff, n_reported in zip(_P_VALUE_CUTOFFS, pass_counts)
        if n_reported - n_random * (1 - cutoff) <= false_discovery_rate * n_reported
    )


def _score_token(token: str) -> tuple[str, float] | None:
    """Return the token's stratum and p-value, or None if it cannot be a key."""
    encoding = infer_encoding(token)
    if (
        encoding is None
        or len(token) * math.log2(len(ALPHABETS[encoding])) < MIN_KEY_BITS
    ):
        return None
    return f"{encoding}/{int(2 * math.log2(len(token)))}", randomness_p_value(
        token, encoding
    )


def _find_secrets(text: str, cutoffs: Mapping[str, float]) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                spans.append((kind, *match.span()))
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for match in _TOKEN_PATTERN.finditer(text):
        if covered.find(0, *match.span()) >= 0 and (score := _score_token(match[0])):
            stratum, p_value = score
            if p_value >= cutoffs.get(stratum, _P_VALUE_CUTOFFS[0]):
                spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]
