"""Tests for column transformations."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tallyfold.operators import columns
from tallyfold.plans import reshaping
from tests.support import assert_rows_equal, table, with_settings, write_parquet

SPECIAL_CHARS_COLUMN_NAME = "sum(v.x where `s`=A)"


@pytest.fixture
def pair(spark):
    return table(spark, "a int, b string", [(1, "x")])


def test_rename_handles_overwrites_swaps_and_special_characters(pair):
    assert columns.rename_column(pair, "b", "a").first().asDict() == {"a": "x"}
    assert columns.rename_column(pair, "a", "a").first().asDict() == {"a": 1, "b": "x"}
    assert columns.rename_columns(pair, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": "x",
    }
    renamed_df = columns.rename_column(pair, "a", SPECIAL_CHARS_COLUMN_NAME)
    assert columns.project(
        renamed_df, [SPECIAL_CHARS_COLUMN_NAME]
    ).first().asDict() == {SPECIAL_CHARS_COLUMN_NAME: 1}


def test_missing_or_conflicting_column_names_raise(pair):
    for invalid_call in (
        lambda: columns.rename_column(pair, "missing", "c"),
        lambda: columns.rename_columns(pair, {"a": "c", "b": "c"}),
        lambda: columns.project(pair, ["a", "missing"]),
        lambda: columns.fill_null(pair, {"missing": 1}),
        lambda: columns.union_tagged({"one": pair}, tag="a"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_conform_adds_missing_columns_unless_strict(pair):
    target_schema = (
        StructType().add("extra", "double").add(SPECIAL_CHARS_COLUMN_NAME, "long")
    )
    conformed_df = columns.conform(
        pair, target_schema, {"a": SPECIAL_CHARS_COLUMN_NAME, "absent": "extra"}
    )
    assert conformed_df.dtypes == [
        ("extra", "double"),
        (SPECIAL_CHARS_COLUMN_NAME, "bigint"),
    ]
    assert_rows_equal(conformed_df, [(None, 1)])
    with pytest.raises(ValueError, match="extra"):
        columns.conform(
            pair, target_schema, {"a": SPECIAL_CHARS_COLUMN_NAME}, strict=True
        )


def test_fill_null_and_fill_falsy_differ_on_zero_empty_string_and_nan(spark):
    rows = [
        (None, None, None),
        (0.0, "", False),
        (math.nan, " ", True),
        (2.0, "0", True),
    ]
    source_df = table(spark, "number double, text string, flag boolean", rows)
    defaults = {"number": 9, "text": "?", "flag": True}
    assert_rows_equal(
        columns.fill_null(source_df, defaults),
        [(9, "?", True), (0, "", False), (9, " ", True), (2, "0", True)],
    )
    assert_rows_equal(
        columns.fill_falsy(source_df, {**defaults, "new": 7}),
        [
            (9, "?", True, 7),
            (9, "?", True, 7),
            (math.nan, " ", True, 7),
            (2, "0", True, 7),
        ],
    )


@pytest.mark.parametrize("fill", [columns.fill_null, columns.fill_falsy])
@pytest.mark.parametrize(
    ("data_type", "default"),
    [
        ("int", "1"),
        ("int", 1.5),
        ("int", 2**31),
        ("int", True),
        ("string", 0),
        ("string", None),
        ("decimal(4,2)", 100),
        ("decimal(4,2)", Decimal("0.001")),
        ("decimal(4,2)", math.inf),
    ],
)
def test_fill_rejects_default_incompatible_with_column_type(
    spark, fill, data_type, default
):
    with pytest.raises(TypeError, match="does not fit"):
        fill(table(spark, f"a {data_type}", []), {"a": default})


@pytest.mark.parametrize("ansi", [True, False])
def test_cast_raises_on_invalid_value(spark, ansi):
    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_df = columns.cast_columns(
            table(spark, "a string", [("7",), (None,)]), {"a": "int"}
        )
        assert_rows_equal(valid_df, [(7,), (None,)])
        with pytest.raises(Exception, match="Cannot convert a: seven"):
            columns.cast_columns(
                table(spark, "a string", [("seven",)]), {"a": "int"}
            ).collect()


def test_add_constant_overwrites_and_key_by_defaults_to_full_row(pair):
    assert_rows_equal(columns.add_constant(pair, "b", "Total"), [(1, "Total")])
    assert_rows_equal(columns.key_by(pair, ["b"]), [(("x",), (1, "x"))])


def test_numeric_columns_are_parsed_independently(spark):
    cases = {
        (" +07\t", "-.5E1"): (7, -5.0, []),
        ("4.0", "1e999"): (None, math.inf, ["n"]),
        ("-2147483648", "-NaN"): (-(2**31), math.nan, []),
        ("2147483648", "-Infinity"): (None, -math.inf, ["n"]),
        ("", "1d"): (None, None, ["n", "x"]),
        (None, "0x1p3"): (None, None, ["x"]),
    }
    raw_df = table(spark, "n string, x string", cases)
    types = {"n": IntegerType(), "x": DoubleType()}
    assert_rows_equal(columns.parse_numeric_columns(raw_df, types), cases.values())
    assert_rows_equal(
        columns.parse_numeric_columns(raw_df.limit(1), types, strict=True),
        [(7, -5.0, [])],
    )
    with pytest.raises(Exception, match="Cannot convert n: 4.0"):
        columns.parse_numeric_columns(raw_df.limit(2), types, strict=True).collect()


def test_cast_flags_unparseable_invoice_file_lines(spark, tmp_path):
    # Synthetic invoice file with malformed lines.
    content = "header\n1,L,C,3,ARAP,2.5\n2,L,C,high,ARAP,4\n3,L,C,5,ARAP,n/a\n4,L"
    schema = StructType.fromDDL("file_id long, delivered_at timestamp, content string")
    write_parquet(tmp_path / "invoice_files.parquet", schema, [(1, None, content)])
    assert_rows_equal(
        reshaping.cast_columns(spark, str(tmp_path)).drop("file_id"),
        [
            (2, 3, 2.5, True),
            (3, None, 4, False),
            (4, 5, None, False),
            (5, None, None, False),
        ],
    )
