"""Statistical tests for whether a token's symbols are uniformly distributed and independent."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, ordered from smallest to largest.
ALPHABETS = {
    "decimal": digits,
    "hex_lower": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36_lower": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest matching alphabet, or None for a plain word or no match."""
    if token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    return next(
        (name for name, symbols in ALPHABETS.items() if not token.strip(symbols)), None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that the token is random.

    Names and ordinary numbers score near 0. The tests are combined with Simes' method, which
    allows for positive dependence between them.
    """
    alphabet = ALPHABETS[encoding]
    midpoint = (len(alphabet) - 1) / 2
    centered = [alphabet.index(symbol) - midpoint for symbol in token]
    lag_products = [a * b for a, b in zip(centered, centered[1:])]
    p_values = [
        uniformity_p_value(token, alphabet),
        uniformity_p_value(list(map(_kind, token)), list(map(_kind, alphabet))),
        _runs_p_value(lag_products),
        _serial_correlation_p_value(lag_products, len(alphabet)),
    ]
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))


def uniformity_p_value(sample: Sequence, population: Sequence) -> float:
    """Return Pearson's chi-squared p-value for `sample` being drawn uniformly from `population`."""
    observed = Counter(sample)
    scale = len(sample) / len(population)
    expected = {cell: count * scale for cell, count in Counter(population).items()}
    statistic = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    return chi_squared_tail(statistic, len(expected) - 1)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at `statistic` with `dof` degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (n / 2 for n in range(dof % 2, dof - 1, 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, sum(terms) + dof % 2 * math.erfc(math.sqrt(half)))


def _runs_p_value(lag_products: list[float]) -> float:
    """Return the runs test p-value.

    Under the null hypothesis, each step crosses the alphabet midpoint and starts a new run with
    probability 0.5.
    """
    crossings = sum(product < 0 for product in lag_products)
    return _two_sided_p_value(
        (2 * crossings - len(lag_products)) / math.sqrt(len(lag_products))
    )


def _serial_correlation_p_value(lag_products: list[float], n_symbols: int) -> float:
    variance = (n_symbols**2 - 1) / 12
    return _two_sided_p_value(
        sum(lag_products) / variance / math.sqrt(len(lag_products))
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _kind(symbol: str) -> tuple[bool, bool]:
    return symbol.islower(), symbol.isupper()
