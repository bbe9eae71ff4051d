"""Convert flat DataFrames to and from spreadsheet-compatible string columns."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    replace,
    rint,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martloom.feeds import quoted


def render_table(df: DataFrame) -> DataFrame:
    """Format every column as a string, replacing nulls with empty strings."""
    return df.select(
        [_render_column(field.name, field.dataType) for field in df.schema]
    )


@lru_cache
def _render_column(name: str, data_type: DataType) -> Column:
    return render_cell(col(quoted(name)), data_type).alias(name)


def render_cell(column: Column, data_type: DataType) -> Column:
    """Format each value as a string, independently of other rows.

    Booleans become `True` or `False`. Midnight timestamps omit the time. Doubles are rounded to
    six decimal places, without scientific notation or trailing zeros beyond the first decimal.
    """
    match data_type:
        case BooleanType():
            text = when(column, "True").when(~column, "False")
        case TimestampNTZType() | TimestampType():
            truncated_timestamp = substring(column.cast("string"), 1, 19)
            text = replace(truncated_timestamp, lit(" 00:00:00"))
        case DoubleType() | FloatType():
            text = _format_decimal(column.cast("double"))
        case _:
            text = column.cast("string")
    return coalesce(text, lit(""))


def _format_decimal(number: Column) -> Column:
    # Casting is much cheaper than formatting, and equivalent if no exponent or rounding is needed.
    magnitude = F.abs(number)
    can_cast = (
        (magnitude >= 1e-3) & (magnitude < 1e7) & (rint(number * 1e6) / 1e6 == number)
    )
    formatted = call_function("format_number", number, lit("0.0#####"))
    return (
        when(magnitude <= 5e-7, "0.0")
        .when(can_cast, number.cast("string"))
        .otherwise(formatted)
    )


def parse_table(rendered_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast rendered columns back to their types in `schema`. Other columns remain strings."""
    column_types = {field.name: field.dataType for field in schema}

    def parse_column(name: str) -> Column:
        column = col(quoted(name))
        data_type = column_types.get(name, StringType())
        if isinstance(data_type, DoubleType | FloatType):
            column = replace(column, lit("\N{INFINITY}"), lit("Infinity"))
        return column.cast(data_type).alias(name)

    return rendered_df.select(*map(parse_column, rendered_df.columns))
