"""Parse snapshots delivered as unquoted CSV, whose headers and lines may be malformed.

Lines end in LF or CRLF and are split on every comma. Spark's CSV reader is not used because it
matches columns by position rather than by name, and ``DROPMALFORMED`` only detects errors in the
columns that a query selects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from steerline.functions.text import is_bigint, is_number, parse_as
from steerline.schema import POSITION_FIELDS, POSITION_TYPES

EXPECTED_HEADER = ",".join(POSITION_FIELDS)

# Inferred types from the narrowest to the widest.
_TYPE_WIDENING_ORDER = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_LINE_END = r"\r?\n"


def with_lines(files: DataFrame, line_end: str = _LINE_END) -> DataFrame:
    """Replace ``body`` with a ``lines`` array and a ``header`` column holding the first line."""
    return (
        files.withColumn("lines", F.split("body", line_end))
        .withColumn("header", F.col("lines")[0])
        .drop("body")
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with its 1-based ``line_no`` and ``line_text``."""
    passthrough_columns = [name for name in files.columns if name != "lines"]
    return (
        files.select(
            *passthrough_columns,
            F.posexplode_outer("lines").alias("_place", "line_text")
        )
        .filter((F.col("_place") > 0) & (F.col("line_text") != ""))
        .select(
            *passthrough_columns, (F.col("_place") + 1).alias("line_no"), "line_text"
        )
    )


def count_lines(line_end: str = _LINE_END) -> Column:
    """Count the non-empty lines after the header in ``body``."""
    data_lines = F.slice(F.split("body", line_end), 2, 2**31 - 2)
    return F.array_size(F.array_remove(data_lines, "")).cast("bigint")


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Add ``fields``. Using a generator stops downstream filters from re-splitting the line on every reference."""
    return lines.withColumn("fields", F.explode_outer(F.array(fields)))


def find_field_indices(header_names: Column, field_names: Sequence[str]) -> Column:
    """Return a struct with the 0-based index of each field's first occurrence in the header, or -1 if absent."""
    return F.struct(
        *(
            (F.array_position(header_names, name) - 1).cast("int").alias(name)
            for name in field_names
        )
    )


def fields_by_name(field_names: Sequence[str]) -> list[Column]:
    """Parse typed columns from ``fields`` using the indices in ``places``, see :func:`find_field_indices`."""
    return [
        parse_as(F.get("fields", F.col("places")[name]), POSITION_TYPES[name]).alias(
            name
        )
        for name in field_names
    ]


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]


def validate_lines(files: DataFrame) -> DataFrame:
    """Return every data line with its ``fields`` and a rejection ``reason``, which is null for valid lines.

    The reasons are ``header`` for an unexpected file header, ``short`` and ``long`` for the wrong
    number of fields, and ``number`` for a non-numeric coordinate, route id or speed.
    """
    lines = with_fields(explode_lines(with_lines(files)), F.split("line_text", ","))
    numeric_fields = [
        F.get("fields", i)
        for i, dtype in enumerate(POSITION_TYPES.values())
        if dtype == "double"
    ]
    num_fields = F.array_size("fields")
    reason = (
        F.when(F.col("header") != EXPECTED_HEADER, "header")
        .when(num_fields < len(POSITION_FIELDS), "short")
        .when(num_fields > len(POSITION_FIELDS), "long")
        .when(
            F.greatest(*((text != "") & ~is_number(text) for text in numeric_fields)),
            "number",
        )
    )
    return lines.withColumn("reason", reason)


def drop_malformed(files: DataFrame) -> DataFrame:
    """Return typed records for the lines that pass :func:`validate_lines`, regardless of later column pruning."""
    typed_columns = [
        parse_as(F.get("fields", i), dtype).alias(name)
        for i, (name, dtype) in enumerate(POSITION_TYPES.items())
    ]
    return (
        validate_lines(files)
        .filter(F.col("reason").isNull())
        .select(*_passthrough_columns(files), *typed_columns)
    )


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return the lines that :func:`drop_malformed` rejects, each with its reason."""
    rejected = validate_lines(files).filter(F.col("reason").isNotNull())
    return rejected.select(
        *_passthrough_columns(files),
        "line_no",
        "reason",
        F.array_size("fields").alias("n_fields"),
        "line_text"
    )


def find_unexpected_headers(files: DataFrame) -> DataFrame:
    """Return the files whose first line is not the expected header, with that line as ``header``."""
    first_line = F.regexp_extract("body", r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    return files.select(
        *_passthrough_columns(files), first_line.alias("header")
    ).filter(F.col("header") != EXPECTED_HEADER)


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines. ``fits`` is true if a line has as many fields as ``names`` and is not a header."""
    lines = with_fields(explode_lines(files), F.split("line_text", ","))
    is_valid = (F.array_size("fields") == F.array_size("names")) & (
        F.col("line_text") != F.col("header")
    )
    return lines.withColumn("fits", is_valid)


def _with_names(files: DataFrame) -> DataFrame:
    return with_lines(files).withColumn("names", F.split("header", ","))


def parse_lines_by_header(files: DataFrame) -> DataFrame:
    """Parse each data line using its own file's header, allowing schema drift between files.

    Columns outside the record schema are kept in ``extra`` as ``name=value;...``. The typed
    columns are only valid where ``fits`` is true.
    """
    names = F.col("names")
    extra_indices = F.filter(
        F.sequence(F.lit(0), F.array_size(names) - 1),
        lambda i: ~names[i].isin(*POSITION_FIELDS)
        | (F.array_position(names, names[i]) <= i),
    )
    df = _with_names(files).withColumns(
        {"places": find_field_indices(names, POSITION_FIELDS), "others": extra_indices}
    )
    extra_pairs = F.transform(
        "others", lambda i: F.concat(names[i], F.lit("="), F.get("fields", i))
    )
    extra = F.when(F.array_size("others") > 0, F.array_join(extra_pairs, ";"))
    return _explode_data_lines(df).select(
        *_passthrough_columns(files),
        "line_no",
        "line_text",
        "fits",
        *fields_by_name(POSITION_FIELDS),
        extra.alias("extra")
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Return typed records for the lines that conform to their file's header."""
    return parse_lines_by_header(files).filter("fits").drop("fits", "line_text")


def infer_columns(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that holds every value, per feed and column name.

    ``n_files_differing`` counts the files that would yield a different type on their own, showing where
    inferring the schema from the first file can go wrong. ``place`` is the column's mean index in the headers.
    """
    files_with_names = _with_names(files.select("feed_id", "file_id", "body"))
    keys = ["feed_id", "file_id", "place"]
    value = F.col("value")
    type_rank = F.when(~is_number(value), 2).when(is_bigint(value), 0).otherwise(1)
    file_stats = (
        _explode_data_lines(files_with_names)
        .filter("fits")
        .select(
            "feed_id", "file_id", F.posexplode_outer("fields").alias("place", "value")
        )
        .filter(value != "")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), F.max(type_rank).alias("rung"))
    )
    name = F.col("column_name")
    columns = files_with_names.select(
        "feed_id",
        "file_id",
        "names",
        F.posexplode_outer("names").alias("place", "column_name"),
    )
    feed_stats = (
        columns.filter(
            (name != "") & (F.array_position("names", name) == F.col("place") + 1)
        )
        .select(*keys, "column_name")
        .join(file_stats, keys, "left")
        .groupBy("feed_id", "column_name")
        .agg(
            F.count("*").alias("n_files"),
            F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
            F.coalesce(F.max("rung"), F.lit(2)).alias("rung"),
            F.array(
                *(
                    F.count_if(F.col("rung") == rank)
                    for rank in range(len(_TYPE_WIDENING_ORDER))
                )
            ).alias("files_on_rung"),
            F.count("rung").alias("files_with_values"),
            F.avg("place").alias("place"),
        )
    )
    return feed_stats.select(
        "feed_id",
        "column_name",
        F.lit(list(_TYPE_WIDENING_ORDER))[F.col("rung")].alias("inferred_type"),
        "n_files",
        "n_values",
        (F.col("files_with_values") - F.col("files_on_rung")[F.col("rung")]).alias(
            "n_files_differing"
        ),
        "place",
    )


def build_feed_schema(inferred_columns: DataFrame, feed_id: int) -> StructType:
    """Build one feed's schema for ``readStream`` from the output of :func:`infer_columns`."""
    rows = (
        inferred_columns.filter(F.col("feed_id") == feed_id)
        .orderBy("place", "column_name")
        .collect()
    )
    return StructType(
        [
            StructField(row.column_name, _TYPE_WIDENING_ORDER[row.inferred_type])
            for row in rows
        ]
    )
