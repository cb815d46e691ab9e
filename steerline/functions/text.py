"""Strict number parsing, CSV parsing and serialisation, and map label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "12D", "NaN" and padded strings, which in a feed are codes or malformed values.
NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_QUOTED_FIELD = r'((?:"[^"]*+"|[^",]++)*+),'


def is_number(text: Column) -> Column:
    """Check whether the entire string is a number in decimal or scientific notation."""
    return text.rlike(NUMBER)


def is_bigint(text: Column) -> Column:
    """Check whether the string is an optionally signed integer that fits in a bigint."""
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for invalid input."""
    return F.when(is_number(text), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """Parse decimal or scientific notation exactly and truncate toward zero; null on overflow or invalid input."""
    magnitude = F.abs(text.try_cast("double"))
    truncated = text.try_cast("decimal(38,19)").try_cast("bigint")
    parsed = F.when(magnitude < 0.5, F.lit(0).cast("bigint")).when(
        magnitude < 1e19, truncated
    )
    return F.when(is_number(text), parsed)


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a raw field as ``string``, ``double`` or ``bigint``, returning null if it is empty or invalid."""
    return {"string": empty_as_null, "double": to_double, "bigint": to_bigint}[
        type_name
    ](text)


def _format_csv_field(value: Column) -> Column:
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), "")
        .when((text == "") | text.rlike('[,"\r\n]'), quoted)
        .otherwise(text)
    )


def csv_line(*columns: str) -> Column:
    """Serialise columns to a CSV line that round-trips losslessly.

    Null becomes an empty field and an empty string becomes ``""``. Other values are quoted only if they
    contain a comma, a quote or a line break; ``to_csv`` would also quote a leading ``#``.
    """
    return F.concat_ws(",", *(_format_csv_field(F.col(name)) for name in columns))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields and unescape doubled quotes, returning null if quotes are unbalanced."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_QUOTED_FIELD), 1)
    quotes_balanced = F.regexp_count(line, F.lit('"')) % 2 == 0
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quotes_balanced, F.transform(fields, _unquote)
    )


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding half up; fall back to ``%.2f`` on decimal overflow."""
    decimal_text = value.try_cast("decimal(38,2)").cast("string")
    return F.when(
        value.isNotNull(), F.coalesce(decimal_text, F.format_string("%.2f", value))
    )


def marker_label() -> Column:
    """Build a marker label from the line, vehicle, direction, speed and route, skipping nulls."""
    return F.concat_ws(
        "; ",
        "linha",
        "codigo",
        "sentido",
        format_two_decimals(F.col("velocidade")),
        "trajeto",
    )
