"""Tests for schema conformance, batch validation and merging."""

from __future__ import annotations

from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfline.operators.batches import get_accepted_rows, apply_loads, validate_batches
from shelfline.operators.constraints import (
    conform_to_schema,
    find_key_violations,
    find_length_violations,
)
from shelfline.schema import BATCH_ROWS, BATCHES, BOOKS
from tests.shop import make_batch, make_book, make_scraped_row
from tests.support import assert_rows_equal, timestamp_at, make_df, table

TARGET_SCHEMA = (
    "upc string, price double, stock int, created timestamp_ntz, updated timestamp_ntz"
)

codes = st.sampled_from(["a", "a ", "A", "", "é"])
prices = st.sampled_from([None, 1.0, 2.5])
stocks = st.sampled_from([None, 0, 3])
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def test_amount_strings_must_be_plain_finite_decimals(spark):
    valid_cases = {" 4.25\n": 4.25, "4": 4.0, "-0.5": -0.5, None: None}
    invalid_cases = [
        "",
        "12,50",
        "n/a",
        "1.5f",
        "1e3",
        ".5",
        "5.",
        "+5",
        "NaN",
        "٣",
        "9" * 40,
    ]
    df = table(
        spark,
        "raw string, tax string",
        [(text, text) for text in [*valid_cases, *invalid_cases]],
    )
    expected = [(*pair, None) for pair in valid_cases.items()] + [
        (text, None, "tax") for text in invalid_cases
    ]
    assert_rows_equal(conform_to_schema(df, keep=["raw"]), expected)


def test_matches_columns_by_name_and_reports_invalid_fields_in_schema_order(spark):
    rows = [
        (2**31, inf, "😀" * 25 + "  "),
        (-(2**31), 0.5, "x" * 25 + "\t"),
        (None, nan, " a "),
    ]
    conformed_df = conform_to_schema(
        table(spark, "stock bigint, price double, upc string", rows)
    )
    assert conformed_df.dtypes[:3] == [
        ("upc", "string"),
        ("price", "float"),
        ("stock", "int"),
    ]
    assert_rows_equal(
        conformed_df,
        [
            ("😀" * 25, None, None, "price,stock"),
            (None, 0.5, -(2**31), "upc"),
            (" a ", None, None, "price"),
        ],
    )


def test_finds_key_and_length_violations(spark):
    upcs = [None, "", "", "a", "a ", " " + "x" * 25, "x" * 25 + " "]
    df = table(spark, "n int, upc string", enumerate(upcs))
    assert_rows_equal(
        find_key_violations(df), [(None, "null_key", 1), ("", "repeated_key", 2)]
    )
    assert_rows_equal(find_length_violations(df, ["n"]), [(5, "upc", 26, 25)])


def test_first_matching_validation_rule_takes_precedence(spark):
    batches = [make_batch(1, carried=["colour"]), make_batch(2, carried=["upc", "upc"])]
    batches += [
        make_batch(3),
        make_batch(4),
        make_batch(5),
        make_batch(6, carried=["stock", "upc"]),
    ]
    rows = [
        make_scraped_row(1, 2, None),
        *(make_scraped_row(2, 3, None), make_scraped_row(3, 3, "a", tax="?")),
        *(make_scraped_row(4, 4, None), make_scraped_row(5, 4, None)),
        *(make_scraped_row(6, 5, "x" * 25), make_scraped_row(7, 5, "x" * 25 + " ")),
        *(make_scraped_row(8, 6, "a", tax="not carried"), make_scraped_row(9, 6, "a ")),
        make_scraped_row(10, 7, "no such batch"),
    ]
    validated_df = validate_batches(
        make_df(spark, BATCHES, batches), make_df(spark, BATCH_ROWS, rows)
    )
    assert_rows_equal(
        validated_df.select("batch_id", "verdict", "bad_fields"),
        [
            (1, "empty", None),
            (2, "bad_columns", None),
            (3, "bad_value", "tax"),
            (4, "null_key", None),
            (5, "repeated_key", None),
            (6, "accepted", None),
        ],
    )


loads = st.tuples(
    st.integers(0, 2),
    st.sampled_from([("price",), ("stock",), ("price", "stock"), ()]),
    st.dictionaries(
        codes, st.fixed_dictionaries({"price": prices, "stock": stocks}), min_size=1
    ),
)


@few_examples
@given(st.sets(codes), st.lists(loads, min_size=3, max_size=8))
def test_bulk_merge_matches_sequential_upserts(spark, existing_upcs, load_specs):
    expected = {upc: make_book(upc) for upc in existing_upcs}
    books_df = make_df(spark, BOOKS, list(expected.values()))
    for day, columns, records in sorted(load_specs, key=lambda load: load[0]):
        for upc, values in records.items():
            new_row = dict.fromkeys(BOOKS.columns) | dict(
                upc=upc, created=timestamp_at(day), updated=timestamp_at(day)
            )
            expected[upc] = expected.get(upc, new_row) | {
                name: values[name] for name in columns
            }

    batches = [
        make_batch(n, day, ["upc", *names])
        for n, (day, names, _) in enumerate(load_specs)
    ]
    rows = [
        make_scraped_row(0, n, upc, **values)
        for n, (_, _, records) in enumerate(load_specs)
        for upc, values in records.items()
    ]
    rows = make_df(spark, BATCH_ROWS, rows)
    accepted_df = get_accepted_rows(
        validate_batches(make_df(spark, BATCHES, batches), rows), rows
    )
    assert_rows_equal(
        apply_loads(books_df, accepted_df), [row.values() for row in expected.values()]
    )
