"""Best-effort check that SQL processes each key independently, using a few synthetic rows."""

from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from steerline.streaming.kinds.base import Views

Query = Callable[[Views], DataFrame]

# A row's key column values, and one fill value for all of its non-key columns.
_ProbeRow = tuple[Sequence[int], int | None]


def _synthetic_value(number: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return F.date_from_unix_date(number)
    is_castable = isinstance(
        data_type, (NumericType, StringType, TimestampType, BooleanType)
    )
    return (number if is_castable else F.lit(None)).cast(data_type)


def build_synthetic_views(
    views: Views, key_cols: Sequence[str] = (), rows: Sequence[_ProbeRow] = ()
) -> dict[str, DataFrame]:
    """Build batch DataFrames with the views' schemas and the given probe rows (empty by default)."""

    def build_column(name: str, data_type: DataType) -> Column:
        values = [
            key_values[key_cols.index(name)] if name in key_cols else fill_value
            for key_values, fill_value in rows
        ]
        return _synthetic_value(
            F.get(F.lit(values).cast("array<int>"), F.col("id").cast("int")), data_type
        ).alias(name)

    def build_view(template_df: DataFrame) -> DataFrame:
        range_df = template_df.sparkSession.range(len(rows), numPartitions=1)
        return range_df.select(
            *(build_column(field.name, field.dataType) for field in template_df.schema)
        ).coalesce(1)

    return {view: build_view(template_df) for view, template_df in views.items()}


def _run_probe_batches(
    query: Query,
    views: Views,
    key_cols: Sequence[str],
    batches: Sequence[Sequence[_ProbeRow]],
) -> Counter | None:
    """Run the query on each batch separately and return all output rows as a multiset, or None if it fails."""
    with suppress(PySparkException, Py4JJavaError):
        result_dfs = (
            query(build_synthetic_views(views, key_cols, rows)) for rows in batches
        )
        return Counter(map(repr, reduce(DataFrame.union, result_dfs).collect()))
    return None


def is_key_separable(
    combined_query: Query, per_key_query: Query, views: Views, key_cols: Sequence[str]
) -> bool:
    """Check whether ``combined_query`` over several keys matches ``per_key_query`` run on each key separately.

    This catches a key missing from ``GROUP BY`` or ``PARTITION BY``. It is only a heuristic: SQL that filters out
    the synthetic rows, fails on them individually or is nondeterministic is assumed to be separable.
    """
    key_variants = [
        [1 + (index == changed_index) for index in range(len(key_cols))]
        for changed_index in range(-1, len(key_cols))
    ]
    for shared_value, other_value in ((1, 2), (None, None)) if key_cols else ():
        rows = [
            *((key_values, shared_value) for key_values in key_variants),
            ([3] * len(key_cols), other_value),
        ]
        per_key_batches = [[row] for row in rows]
        if (
            expected := _run_probe_batches(
                per_key_query, views, key_cols, per_key_batches
            )
        ) is not None:
            actual = _run_probe_batches(combined_query, views, key_cols, [rows])
            return actual == expected or (
                actual is not None
                and _run_probe_batches(per_key_query, views, key_cols, per_key_batches)
                != expected
            )
    return True
