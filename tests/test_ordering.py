"""Test sorting, row numbering, as-of joins, pagination and medians against plain Python."""

from collections import Counter, defaultdict
from decimal import Decimal
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit, struct

from tallyfold.operators import ordering
from tallyfold.operators.groups import cogroup
from tallyfold.operators.medians import lower_medians
from tallyfold.plans import combining
from tallyfold.schemas import (
    INVOICE_CHANGES_SCHEMA,
    INVOICES_SCHEMA,
    LEDGER_ENTRIES_SCHEMA,
)
from tests.support import assert_rows_equal, table, write_parquet

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", None]


def generate_random_rows(seed: int, num_rows: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (rng.choice(SKEWED_KEYS), rng.choice([None, 5, 5, *range(12)]))
        for _ in range(num_rows)
    ]


def nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def test_text_sorts_by_code_point_with_nulls_last(spark):
    expected = ["", " a", "Z", "a", "é", "\uff5e", "\U00020bb7", None]
    df = table(spark, "text string", [(text,) for text in reversed(expected)])
    assert [row.text for row in ordering.sort_rows(df, ["text"]).collect()] == expected


def test_number_rows_assigns_global_row_numbers(spark, at_any_size):
    rows = generate_random_rows(1, 600)
    numbered_df = ordering.number_rows(
        table(spark, "k string, n int", rows), ["k", "n"]
    )
    assert_rows_equal(
        numbered_df,
        [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_last), 1)],
    )


def test_number_within_assigns_row_numbers_per_key(spark, at_any_size):
    rows = generate_random_rows(2, 600)
    key_counts = Counter()
    expected = []
    for key, value in sorted(rows, key=nulls_last):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    numbered_df = ordering.number_within(
        table(spark, "k string, n int", rows), ["k"], ["n"], "turn"
    )
    assert_rows_equal(numbered_df, expected)


def test_as_of_join_matches_latest_effective_version(spark, at_any_size):
    events = [row for row in generate_random_rows(3, 400) if row[1] is not None] + [
        ("unknown", 3)
    ]
    versions = [
        (key, valid_from, version_number, [None, "x", "y"][version_number % 3])
        for version_number, (key, valid_from) in enumerate(generate_random_rows(4, 25))
    ]

    def get_version_as_of(key, event_time):
        candidates = [
            v[1:]
            for v in versions
            if v[0] == key and (v[1] is None or v[1] <= event_time)
        ]
        return max(
            candidates, key=lambda v: (-1 if v[0] is None else v[0], v[1]), default=None
        )

    joined_df = ordering.as_of_join(
        table(spark, "k string, time int", events),
        table(spark, "k string, since int, number int, label string", versions),
        ["k"],
        "time",
        ["since", "number"],
        "version",
    )
    assert_rows_equal(
        joined_df, [(*event, get_version_as_of(*event)) for event in events]
    )


def test_paginated_cogroup_preserves_rows_and_order(spark, at_any_size):
    rows_by_side = {
        "ours": generate_random_rows(5, 200),
        "theirs": [*generate_random_rows(6, 100), ("only theirs", 1)],
    }
    tables = {
        name: table(spark, "k string, n int", rows)
        for name, rows in rows_by_side.items()
    }
    rows_by_key = defaultdict(lambda: ([], []))
    for page in cogroup(tables, ["k"], page_rows=16).orderBy("page").collect():
        assert 1 <= len(page.ours) + len(page.theirs) <= 16
        rows_by_key[page.k][0].extend(page.ours)
        rows_by_key[page.k][1].extend(page.theirs)
    assert_rows_equal(
        cogroup(tables, ["k"]), [(key, *arrays) for key, arrays in rows_by_key.items()]
    )
    assert rows_by_key["only theirs"] == ([], [(1,)])


def test_weighted_medians_preserve_decimal_precision(spark, at_any_size):
    rng = Random(7)
    cents_samplers = {
        "wide": lambda: rng.choice([-1, 1, 1])
        * rng.randrange(10 ** rng.randint(1, 18)),
        "crowded at the top": lambda: 10**18 - 1 - rng.randrange(10**7),
        "negative": lambda: -rng.randrange(10**6, 10**6 + 500),
        None: lambda: 7,
    }
    rows = [
        (key, Decimal(sample_cents()).scaleb(-2), rng.randint(1, 3))
        for key, sample_cents in cents_samplers.items()
        for _ in range(150)
    ]
    rows += [
        ("even", Decimal(2), 1),
        ("even", Decimal(1), 1),
        ("even", None, 9),
        ("none", None, 1),
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            values_by_key[key] += [value] * weight

    source_df = table(spark, "k string, v decimal(18,2), w long", rows)
    medians_df = lower_medians(source_df, ["k"], "v", col("w"), "median")
    assert_rows_equal(
        medians_df, [(key, median_low(values)) for key, values in values_by_key.items()]
    )


def test_medians_reject_floating_point_columns(spark):
    with pytest.raises(TypeError):
        lower_medians(table(spark, "k int, v double", []), ["k"], "v", lit(1), "median")


@pytest.mark.parametrize(
    ("query", "lists"),
    [
        (combining.cogroup, ["invoice_rows", "ledger_rows"]),
        (combining.group_collect, ["changes"]),
    ],
)
def test_concatenated_pages_match_unpaginated_result(
    spark, as_if_large, tmp_path, query, lists
):
    rows = [
        (n if n % 3 else None, "L1", f"C{n % 7}", 1, "ARAP", n % 5) for n in range(300)
    ]
    changes = [
        (n, "update", row[0] or 0, *row[1:], None, None) for n, row in enumerate(rows)
    ]
    write_parquet(tmp_path / "invoices.parquet", INVOICES_SCHEMA, rows[1::3])
    write_parquet(tmp_path / "ledger_entries.parquet", LEDGER_ENTRIES_SCHEMA, rows)
    write_parquet(tmp_path / "invoice_changes.parquet", INVOICE_CHANGES_SCHEMA, changes)

    rows_by_invoice = defaultdict(lambda: {column: [] for column in lists})
    for page in query(spark, str(tmp_path), page_rows=8).orderBy("page").collect():
        assert sum(len(page[column]) for column in lists) <= 8
        for column in lists:
            rows_by_invoice[page.invoice_id][column] += page[column]
    assert_rows_equal(
        query(spark, str(tmp_path)).select("invoice_id", struct(*lists)),
        rows_by_invoice.items(),
    )
