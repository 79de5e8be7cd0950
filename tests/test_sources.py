"""Test the input file readers. All malformed lines here are synthetic."""

import gzip
import re
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, spark_partition_id, substring_index
from pyspark.sql.types import StructType

from tallyfold import settings
from tallyfold.functions.text import BYTE_ORDER_MARK
from tallyfold.schemas import INVOICE_FILE_SCHEMA
from tallyfold.sources import delimited, files
from tallyfold.sources.lines import read_lines
from tallyfold.sources.tables import read_csv
from tests.support import assert_rows_equal, with_settings, write_files

NAME_AMOUNT_SCHEMA = "name string, amount decimal(18,2)"


def file_name():
    return substring_index("file", "/", -1)


def test_read_lines_numbers_lines_with_mixed_line_endings(spark, at_any_size, tmp_path):
    rng = Random(0)
    long_text = "".join(
        rng.choice(["", "é\N{LINE SEPARATOR}x", str(n)])
        + rng.choice(["\n", "\r", "\r\n"])
        for n in range(9000)
    )
    contents = {
        "long.csv": f"{BYTE_ORDER_MARK}head\r\n{long_text}",
        "sub/open end+ü%20[1].csv": "first\rsecond",
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    expected = []
    for name, text in contents.items():
        lines = re.findall(
            r"(?=[\s\S])([^\r\n]*)(?:\r\n|\r|\n)?", text.lstrip(BYTE_ORDER_MARK)
        )
        expected += [
            (name.split("/")[-1], lines[0], *numbered_line)
            for numbered_line in enumerate(lines, 1)
        ]

    lines = read_lines(
        spark, write_files(tmp_path, contents), lambda first_line: first_line
    )
    assert_rows_equal(lines.select(file_name(), "header", "line_no", "line"), expected)


def test_line_numbers_are_stable_when_cluster_is_resized(spark, as_if_large, tmp_path):
    contents = {
        f"{size}.csv": "\n".join(map(str, range(1, size))) for size in (300, 310, 5000)
    }
    with with_settings(spark, {"spark.sql.files.maxPartitionNum": 2}):
        lines_df = read_lines(spark, write_files(tmp_path, contents))
    resized_conf = {
        "spark.sql.files.minPartitionNum": 37,
        "spark.sql.files.openCostInBytes": 0,
    }
    with with_settings(spark, resized_conf):
        match_counts_df = lines_df.groupBy(expr("line_no = int(line)")).count()
        assert_rows_equal(match_counts_df, [(True, 299 + 309 + 4999)])
    assert (
        SparkSession.getActiveSession().conf.get(
            "spark.sql.files.openCostInBytes", None
        )
        is None
    )


def test_read_lines_supports_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\rtwo\r\n"))
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).drop("file"), [(1, "one"), (2, "two")]
    )


def test_read_by_position_parses_valid_lines_and_rejects_malformed(spark, tmp_path):
    expected_by_line = {
        "1, L1 ,,+5,ARAP,-0.5,surplus": (
            None,
            "1",
            " L1 ",
            "",
            5,
            "ARAP",
            Decimal("-0.5"),
        ),
        '2,"L,1",5,ARAP,1': (None, "2", '"L', '1"', 5, "ARAP", 1),
        "": "empty",
        "3,L1,C1,5,ARAP": "short",
        "4,L1,C1,,ARAP,x": "bad_rating",
        "5,L1,C1,1234567890,ARAP,1": "bad_rating",
        "6,L1,C1,5,ARAP,1.234": "bad_value",
        "7,L1,C1,5,ARAP,1\N{LINE SEPARATOR}": "bad_value",
    }
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join(["any header", *expected_by_line])}
    )
    parsed_df = delimited.read_by_position(spark, input_dir, INVOICE_FILE_SCHEMA)
    assert_rows_equal(
        parsed_df.select("reason", *INVOICE_FILE_SCHEMA.names),
        [
            (result, *[None] * 6) if isinstance(result, str) else result
            for result in expected_by_line.values()
        ],
    )


def test_read_by_header_parses_valid_lines_and_rejects_malformed(spark, tmp_path):
    contents = {
        "moved": f'{BYTE_ORDER_MARK}"amount",note,name,name\n"1.5",x," a,""b"" ",y\n\n,,""\n2\n',
        "lacking": "Amount,name\nx,NA\n",
        "faulty": 'name,amount\n"open,1\nmid"dle,1\n"shut"x,1\na,1,\na, 1\n',
        "headless": "\nname,amount\n",
    }
    parsed_df = delimited.read_by_header(
        spark, write_files(tmp_path, contents), StructType.fromDDL(NAME_AMOUNT_SCHEMA)
    )
    assert_rows_equal(
        delimited.get_accepted_rows(parsed_df).select(file_name(), "name", "amount"),
        [
            ("moved", ' a,"b" ', Decimal("1.5")),
            ("moved", None, None),
            ("moved", None, 2),
            ("lacking", "NA", None),
        ],
    )
    assert_rows_equal(
        delimited.get_rejected_lines(parsed_df).select(
            file_name(), "line_no", "reason"
        ),
        [
            *[("faulty", line_no, "bad_quoting") for line_no in (2, 3, 4)],
            ("faulty", 5, "surplus_fields"),
            ("faulty", 6, "bad_amount"),
            ("headless", 2, "bad_header"),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    name = 'ab,"' * 100_000
    line = '"{}",1'.format(name.replace('"', '""'))
    input_dir = write_files(tmp_path, {"a.csv": f"name,amount\n{line}\n{line[:-3]}"})
    parsed_df = delimited.read_by_header(
        spark, input_dir, StructType.fromDDL(NAME_AMOUNT_SCHEMA)
    )
    assert_rows_equal(
        parsed_df.select("reason", "name"), [(None, name), ("bad_quoting", None)]
    )


def test_unsupported_schemas_are_rejected(spark, tmp_path):
    with pytest.raises(TypeError, match="date"):
        delimited.read_by_position(spark, str(tmp_path), StructType.fromDDL("day date"))
    with pytest.raises(ValueError, match="reserved"):
        delimited.read_by_position(
            spark, str(tmp_path), StructType.fromDDL("line string")
        )


def test_read_csv_infers_types_and_fails_fast_on_schema_mismatch(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": 'id,name,amount\r\n1,"x\ny",2.5\r\n2,,3\r\n'}
    )
    inferred_df = read_csv(spark, input_dir)
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("name", "string"),
        ("amount", "double"),
    ]
    assert_rows_equal(inferred_df, [(1, "x\ny", 2.5), (2, None, 3.0)])
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, input_dir, "id int, name int, amount double").collect()


@pytest.mark.parametrize(
    "header, records, is_split",
    [
        (f"{BYTE_ORDER_MARK}a,b\r\n", 'a,b\r\n" x,""y""",\r\n#é,""\r\n\\, \r\n', True),
        ("a,b\n", '1,"x\n2,y\nz"\n', False),
        ("a\n", 'x\n \n""\n', False),
    ],
    ids=["a record per line", "line breaks in values", "blank values"],
)
def test_large_csv_is_split_only_when_rows_are_preserved(
    spark, tmp_path, header, records, is_split
):
    input_dir = write_files(tmp_path, {"a.csv": header + records * 200})
    expected_df = read_csv(spark, input_dir)
    expected_rows = expected_df.collect()
    small_block_conf = {
        settings.BLOCK_BYTES.key: 1000,
        "spark.sql.files.maxPartitionBytes": 1000,
    }
    with with_settings(spark, small_block_conf):
        actual_df = read_csv(spark, input_dir, expected_df.schema)
        assert_rows_equal(actual_df, expected_rows)
        assert (
            actual_df.select(spark_partition_id()).distinct().count() > 1
        ) == is_split


def test_normalize_folder_changes_only_line_endings(spark, tmp_path, monkeypatch):
    # Use chunks small enough to split a CRLF across a chunk boundary.
    monkeypatch.setattr(files, "_CHUNK_BYTES", 2)
    original = {
        "a.csv": f'{BYTE_ORDER_MARK}\r\n"x\ry"\r\r\n\n é',
        "sub/b c.csv": "b\r",
        "empty": "",
    }
    normalized = {
        "a.csv": f'{BYTE_ORDER_MARK}\n"x\ny"\n\n\n é',
        "sub/b c.csv": "b\n",
        "empty": "",
    }
    files.normalize_folder(
        spark, write_files(tmp_path / "in", original), str(tmp_path / "out put")
    )
    for directory, expected in [
        (tmp_path / "in", original),
        (tmp_path / "out put", normalized),
    ]:
        file_paths = [path for path in directory.rglob("*") if path.is_file()]
        assert {
            str(p.relative_to(directory)): p.read_bytes().decode() for p in file_paths
        } == expected
