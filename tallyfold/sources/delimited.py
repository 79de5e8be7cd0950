"""Parse CSV input files into typed rows, recording a reason for each rejected line.

Spark's CSV reader applies one file's header to all files, silently repairs malformed quoting and
cannot report the position of a bad line. These readers instead parse numbered lines using column
expressions.

A parsed DataFrame keeps the line columns and adds ``reason`` and the schema columns. ``reason`` is
null for accepted lines, and the schema columns are null for rejected lines. Invalid UTF-8 is
rejected as ``bad_encoding``, since replacing the bytes could make distinct names identical.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tallyfold.functions.columns import column, columns, evaluate_once
from tallyfold.functions.text import csv_fields, fully_matches, plain_fields, unquote
from tallyfold.sources.lines import HeaderParser, read_lines
from tallyfold.sources.locations import Location
from tallyfold.sources.publish import publish_together
from tallyfold.sources.tables import read_parquet

REJECT_COLUMNS = ["file", "line_no", "reason", "line"]

# Inferable types, ordered from narrowest to widest.
_INFERRED_TYPES = ["empty", "integer", "float", "text"]

# Accepted format for each numeric type. The digit limits prevent overflow.
_NUMBER_PATTERNS = {
    IntegerType(): "[+-]?[0-9]{1,9}",
    LongType(): "[+-]?[0-9]{1,18}",
    DoubleType(): "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?",
}


class RejectedLinesError(ValueError):
    """Raised when a job in strict mode encounters rejected lines."""


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files whose columns are in schema order; see ``parse_by_position``."""
    return parse_by_position(read_lines(spark, path), schema)


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read quoted CSV files using each file's own header; see ``parse_by_header``."""
    return parse_by_header(read_lines(spark, path, header_layout(schema.names)), schema)


def parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Skip each file's header without validating it, and split the other lines on every comma.

    Quotes are treated as literal text, extra fields are ignored and empty strings are preserved.
    The reject reasons are ``empty``, ``short`` and ``bad_<column>``.
    """
    fields = col("_fields")
    tokenized = _split_data_lines(lines, plain_fields, schema)
    parse_error = when(col("line") == "", "empty").when(
        size(fields) < len(schema), "short"
    )
    raw_cols = {name: get(fields, index) for index, name in enumerate(schema.names)}
    return _validate_and_cast(tokenized.withColumns(raw_cols), parse_error, schema)


def header_layout(column_names: Sequence[str] = ()) -> HeaderParser:
    """Build a parser for a header's field count (``width``) and column positions (``places``).

    Positions are 1-based, with 0 for a missing column. Duplicate names resolve to the first
    occurrence. An empty or incorrectly quoted header yields null.
    """

    def parse_header(line: Column) -> Column:
        header_names = transform(csv_fields(line), unquote)
        positions = transform(
            lit(list(column_names)), lambda name: array_position(header_names, name)
        )
        return when(
            (line != "") & header_names.isNotNull(),
            struct(
                size(header_names).alias("width"),
                positions.cast("array<int>").alias("places"),
            ),
        )

    return parse_header


def parse_by_header(lines: DataFrame, schema: StructType) -> DataFrame:
    """Map fields to columns by each file's ``header_layout``, with RFC 4180 quoting within a line.

    Empty lines are skipped and unknown columns ignored. Empty fields, missing trailing fields and
    columns absent from the file are null. The reject reasons are ``bad_header``, ``bad_quoting``,
    ``surplus_fields`` and ``bad_<column>``.
    """
    fields = col("_fields")
    tokenized = _split_data_lines(lines.filter(col("line") != ""), csv_fields, schema)
    parse_error = (
        when(col("header").isNull(), "bad_header")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) > col("header.width"), "surplus_fields")
    )
    positions = col("header.places")
    raw_cols = {
        name: get(fields, get(positions, i) - 1) for i, name in enumerate(schema.names)
    }
    unquoted_cols = {
        name: when(~column(name).isin("", '""'), unquote(column(name)))
        for name in raw_cols
    }
    return _validate_and_cast(
        tokenized.withColumns(raw_cols).withColumns(unquoted_cols), parse_error, schema
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted, typed rows with the columns that identify their source file."""
    return parsed.filter(col("reason").isNull()).drop("line_no", "line", "reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file, line number and reject reason."""
    return parsed.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def publish_parsed(
    parsed: DataFrame,
    table_path: str,
    rejects_path: str,
    strict: bool = False,
    replace: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the accepted rows and rejected lines, parsing the input only once.

    If ``strict`` is true, any rejected line raises ``RejectedLinesError`` and nothing is published.
    If ``replace`` is false, an existing table is left unchanged.
    """
    spark = parsed.sparkSession
    is_rejected = col("reason").isNotNull()
    table_schema = get_accepted_rows(parsed).schema
    reject_schema = get_rejected_lines(parsed).schema

    def write(staging_path: str) -> list[str]:
        # A write supports only one schema, so serialize rejected lines as JSON in the "file"
        # column. Only those lines then need a second write.
        file_col = when(is_rejected, to_json(struct(*REJECT_COLUMNS))).otherwise(
            col("file")
        )
        flagged = parsed.withColumns({"file": file_col, "reason": is_rejected}).drop(
            "line_no", "line"
        )
        flagged.write.parquet(staging_path, partitionBy="reason")
        accepted_dir, rejected_dir = (
            Location(spark, staging_path) / f"reason={flag}"
            for flag in ("false", "true")
        )
        if not accepted_dir.exists():
            read_parquet(spark, table_schema).write.parquet(str(accepted_dir))
        serialized_rejects = read_parquet(
            spark, table_schema, str(rejected_dir.make_folder())
        )
        rejects = serialized_rejects.select(
            inline(array(from_json("file", reject_schema)))
        )
        if strict:
            fail_on_rejects(rejects)
        rejects.write.parquet(f"{staging_path}/rejects")
        return [accepted_dir.name, "rejects"]

    publish_together(spark, [table_path, rejects_path], write, replace)
    return read_parquet(spark, table_schema, table_path), read_parquet(
        spark, reject_schema, rejects_path
    )


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise ``RejectedLinesError`` with an example line if ``rejects`` is not empty."""
    example = rejects.first()
    if example is not None:
        raise RejectedLinesError(
            f"Rejected line {example.line_no} of {example.file} ({example.reason}): "
            f"{example.line!r}"
        )


def infer_schemas(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Infer each file's schema as ``position``, ``column_name``, ``inferred_type`` and ``filled``.

    The lines must have been read with a ``header_layout``. The type is the narrowest of ``empty``,
    ``integer``, ``float`` and ``text`` that fits all of the column's non-empty values, and
    ``filled`` counts those values. Lines with malformed quoting or extra fields are skipped, as
    are files without a valid header.
    """
    field_values = (
        lines.filter(col("header").isNotNull())
        .withColumn("_fields", evaluate_once(csv_fields(col("line"))))
        .filter(size("_fields") <= col("header.width"))
        .select(
            *columns(file_keys),
            "line_no",
            posexplode("_fields").alias("_index", "_text"),
        )
        .withColumn("_text", unquote(col("_text")))
    )
    text = col("_text")
    is_header = col("line_no") == 1
    has_value = ~is_header & (text != "")
    types = _INFERRED_TYPES
    type_index = (
        when(~has_value, types.index("empty"))
        .when(fully_matches(text, _NUMBER_PATTERNS[LongType()]), types.index("integer"))
        .when(fully_matches(text, _NUMBER_PATTERNS[DoubleType()]), types.index("float"))
        .otherwise(types.index("text"))
    )
    # Group by name first so the large aggregation has no string buffer and can use hash aggregation.
    return (
        field_values.groupBy(
            *columns(file_keys), "_index", when(is_header, text).alias("_name")
        )
        .agg(F.max(type_index).alias("_type"), count_if(has_value).alias("_count"))
        .groupBy(*columns(file_keys), (col("_index") + 1).alias("position"))
        .agg(
            F.max("_name").alias("column_name"),
            get(lit(types), F.max("_type")).alias("inferred_type"),
            F.sum("_count").alias("filled"),
        )
    )


def merge_schemas(schemas: DataFrame, file_count: int) -> DataFrame:
    """Merge ``infer_schemas`` output, keyed by ``file``, into one row per ``column_name``.

    Out of ``file_count`` files, ``files`` counts those with the column and ``lacking_files`` those
    without it. Among the former, ``merged_type`` is the widest type and ``usual_type`` the most
    frequent, with ties going to the narrowest. ``wider_files`` counts files with a type wider than
    ``usual_type``. Duplicate names in a header resolve to the first occurrence.
    """
    type_rank = array_position(lit(_INFERRED_TYPES), col("inferred_type"))
    ranks = range(1, len(_INFERRED_TYPES) + 1)
    mode_rank = array_position("counts", array_max("counts"))

    def get_type_name(rank: Column) -> Column:
        return element_at(lit(_INFERRED_TYPES), rank.cast("int"))

    wider_file_count = sum(
        when(mode_rank < r, element_at("counts", r)).otherwise(0) for r in ranks
    )
    return (
        schemas.groupBy("file", "column_name")
        .agg(min_by(type_rank, "position").alias("width"))
        .groupBy("column_name")
        .agg(
            F.max("width").alias("widest"),
            count("*").alias("files"),
            array(*[count_if(col("width") == r) for r in ranks]).alias("counts"),
        )
        .select(
            "column_name",
            get_type_name(col("widest")).alias("merged_type"),
            get_type_name(mode_rank).alias("usual_type"),
            "files",
            (file_count - col("files")).alias("lacking_files"),
            wider_file_count.alias("wider_files"),
        )
    )


def _split_data_lines(
    lines: DataFrame, tokenize: Callable[[Column], Column], schema: StructType
) -> DataFrame:
    """Drop each file's header line and split the remaining lines into ``_fields``."""
    conflicts = {name.lower() for name in schema.names} & {
        *lines.columns,
        "header",
        "reason",
    }
    if conflicts:
        raise ValueError(
            f"The column names {sorted(conflicts)} are reserved for describing lines"
        )
    data_lines = lines.filter(col("line_no") > 1)
    return data_lines.withColumn("_fields", evaluate_once(tokenize(col("line"))))


def _validate_and_cast(
    df: DataFrame, parse_error: Column, schema: StructType
) -> DataFrame:
    """Add the first applicable reject reason to each line and cast accepted rows to the schema."""
    numeric_errors = [
        when(
            ~fully_matches(column(f.name), _number_pattern(f.dataType)), f"bad_{f.name}"
        )
        for f in schema
        if not isinstance(f.dataType, StringType)
    ]
    encoding_error = when(~is_valid_utf8("line"), "bad_encoding")
    is_accepted = col("reason").isNull()
    return (
        df.withColumn(
            "reason",
            evaluate_once(coalesce(encoding_error, parse_error, *numeric_errors)),
        )
        .withColumn("line", make_valid_utf8("line"))
        .withColumns(
            {f.name: when(is_accepted, column(f.name)).cast(f.dataType) for f in schema}
        )
        .drop("_fields", "header")
    )


def _number_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_pattern = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
        fraction_pattern = (
            f"(?:[.][0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return f"[+-]?{integer_pattern}{fraction_pattern}"
    if data_type not in _NUMBER_PATTERNS:
        raise TypeError(
            f"Delivered files cannot hold {data_type.simpleString()} columns"
        )
    return _NUMBER_PATTERNS[data_type]
