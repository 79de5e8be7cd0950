"""Column and schema transformations. None of them requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyfold.functions.columns import column, columns, row_struct
from tallyfold.functions.text import fully_matches

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_PYTHON_TYPES = {
    StringType: str,
    BooleanType: bool,
    DateType: date,
    TimestampType: datetime,
    TimestampNTZType: datetime,
}


def require_columns(
    table: DataFrame, names: Iterable[str], table_label: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing all required columns that are missing, if any."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(
            f"{table_label} lacks the columns {missing}; it has {table.columns}"
        )


def grouping_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> list[str]:
    """Validate the key and measure columns, and return the deduplicated keys."""
    require_columns(df, [*keys, *measures])
    if not measures or set(keys) & set(measures):
        raise ValueError(
            f"Expected one or more measures that are not keys, got {list(measures)}"
        )
    return list(dict.fromkeys(keys))


def project(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order, raising an error if any is missing."""
    require_columns(table, names)
    return table.select(*columns(names))


def rename_columns(table: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped.

    An existing column with a target name is replaced. A missing source column raises an error.
    """
    require_columns(table, new_names)
    targets = set(new_names.values())
    if len(targets) < len(new_names):
        raise ValueError(f"Several columns would get the same name: {dict(new_names)}")
    source_cols = [
        name for name in table.columns if name in new_names or name not in targets
    ]
    return table.select(
        *[column(name).alias(new_names.get(name, name)) for name in source_cols]
    )


def rename_column(table: DataFrame, name: str, new_name: str) -> DataFrame:
    """Rename one column, replacing any existing column with the new name."""
    return rename_columns(table, {name: new_name})


def conform(
    table: DataFrame,
    schema: StructType,
    new_names: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rename columns, then select, reorder and cast them to match ``schema``.

    Missing columns are added as null, or raise an error if ``strict`` is set.
    """
    renames = {
        old: new
        for old, new in (new_names or {}).items()
        if strict or old in table.columns
    }
    renamed = rename_columns(table, renames)
    if strict:
        require_columns(renamed, schema.names)

    def column_or_null(name: str) -> Column:
        return column(name) if name in renamed.columns else lit(None)

    return renamed.select(
        *[column_or_null(f.name).cast(f.dataType).alias(f.name) for f in schema]
    )


def add_constant(table: DataFrame, name: str, value: object) -> DataFrame:
    """Add or overwrite a column with a literal value."""
    return table.withColumn(name, lit(value))


def cast_columns(table: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. An invalid value fails the job, regardless of ANSI mode."""
    require_columns(table, types)

    def cast_or_raise(name: str) -> Column:
        value = column(name)
        message = concat(lit(f"Cannot convert {name}: "), value.cast("string"))
        return when(
            value.isNotNull(),
            coalesce(value.try_cast(types[name]), raise_error(message)),
        )

    return table.withColumns({name: cast_or_raise(name) for name in types})


def parse_numeric_columns(
    table: DataFrame, types: Mapping[str, NumericType], strict: bool = False
) -> DataFrame:
    """Parse each string column as a number, listing the columns that do not parse in ``failed``.

    Leading and trailing spaces and tabs are ignored. Integers are an optional sign and digits, and
    must be in range for their type. Other numbers may have a decimal point and an exponent, and
    floating-point types also accept ``nan``, ``inf`` and ``infinity``. Any other string becomes
    null, or fails the job if ``strict`` is set. Nulls are preserved.
    """
    require_columns(table, types)
    if "failed" in table.columns:
        raise ValueError("The table already has a column named failed")
    parsed = {
        name: _parse_number(column(name), data_type)
        for name, data_type in types.items()
    }
    is_invalid = {
        name: column(name).isNotNull() & number.isNull()
        for name, number in parsed.items()
    }
    if strict:
        for name in types:
            error = raise_error(concat(lit(f"Cannot convert {name}: "), column(name)))
            parsed[name] = when(is_invalid[name], error).otherwise(parsed[name])
    failed = array_remove(
        array(*[when(is_invalid[n], n).otherwise("") for n in types]), ""
    )
    return table.withColumns({**parsed, "failed": failed})


def fill_null(table: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN with each column's default. Zeros and empty strings are preserved."""
    require_columns(table, defaults)

    def fill_column(field: StructField) -> Column:
        value = column(field.name)
        is_missing = value.isNull()
        if isinstance(field.dataType, FloatType | DoubleType):
            is_missing |= isnan(value)
        return when(
            is_missing, _default_literal(field, defaults[field.name])
        ).otherwise(value)

    return table.withColumns(
        {name: fill_column(table.schema[name]) for name in defaults}
    )


def fill_falsy(table: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null, zero, empty strings and false with each column's default. NaN is preserved.

    Missing columns are added and filled with their default.
    """

    def fill_column(name: str) -> Column:
        if name not in table.columns:
            return lit(defaults[name])
        field, value = table.schema[name], column(name)
        is_falsy = value.isNull()
        if isinstance(field.dataType, StringType):
            is_falsy |= value == ""
        elif isinstance(field.dataType, NumericType | BooleanType):
            is_falsy |= value == lit(0).cast(field.dataType)
        return when(is_falsy, _default_literal(field, defaults[name])).otherwise(value)

    return table.withColumns({name: fill_column(name) for name in defaults})


def key_by(
    table: DataFrame, keys: Sequence[str], value_col: str | None = None
) -> DataFrame:
    """Return a composite ``row_key``, an optional value column and the full row as ``record``."""
    value_cols = [value_col] if value_col else []
    require_columns(table, [*keys, *value_cols])
    return table.select(
        row_struct(keys).alias("row_key"),
        *columns(value_cols),
        row_struct(table.columns).alias("record"),
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_tagged(tables: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union tables like ``union_by_name``, prepending a column that names each row's source."""
    if any(tag in table.columns for table in tables.values()):
        raise ValueError(f"The tag {tag!r} is already a column")
    return union_by_name(
        table.select(lit(key).alias(tag), "*") for key, table in tables.items()
    )


def _parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a number, or return null if invalid. A plain Spark cast also accepts ``1d`` and hex."""
    if not isinstance(data_type, NumericType):
        raise TypeError(f"Expected a numeric type, got {data_type}")
    text = btrim(text, lit(" \t"))
    float_pattern = (
        "(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity"
    )
    pattern = "[0-9]++" if isinstance(data_type, IntegralType) else float_pattern
    return (
        when(fully_matches(text, f"(?i)[+-]?(?:{pattern})"), text)
        .when(fully_matches(text, "(?i)[+-]?nan"), "NaN")
        .try_cast(data_type)
    )


def _default_literal(field: StructField, default: object) -> Column:
    """Validate the default against the field's type and return it as a literal.

    ``DataFrame.fillna`` would silently skip or truncate an incompatible value.
    """
    if not _fits_type(default, field.dataType):
        raise TypeError(
            f"The default {default!r} does not fit {field.name} ({field.dataType.simpleString()})"
        )
    return lit(default).cast(field.dataType)


def _fits_type(value: object, data_type: DataType) -> bool:
    if not isinstance(data_type, NumericType):
        return type(value) is _PYTHON_TYPES.get(type(data_type))
    if type(value) not in (int, float, Decimal):
        return False
    if isinstance(data_type, FloatType | DoubleType):
        return True
    number = Decimal(str(value))
    if not number.is_finite():
        return False
    if isinstance(data_type, DecimalType):
        unscaled = number.scaleb(data_type.scale)
        return unscaled == int(unscaled) and abs(unscaled) < 10**data_type.precision
    limit = 2 ** (_INTEGER_BITS[type(data_type)] - 1)
    return number == int(number) and -limit <= number < limit
