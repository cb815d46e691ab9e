"""Test helpers for comparing Spark results with DuckDB results or plain Python values."""

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steerline.sources.archive import SCHEMAS

# Standard output is process-wide, so only one thread may capture it at a time.
_STDOUT_LOCK = threading.Lock()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the archive tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=UTC)
        if isinstance(value, datetime)
        else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session or system time zone."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        (i, f"{value + 0.0:.6e}")
        for i, value in enumerate(row)
        if isinstance(value, float)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (math.isnan(actual) and math.isnan(expected)) or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=1e-7
        )
    return actual == expected


def assert_rows(
    result: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (result, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}; {len(actual)} rows, expected {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query over the archive."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    column_types = [
        [str(dtype).partition("[")[0] for dtype in result.schema.types]
        for result in (actual, expected)
    ]
    assert column_types[0] == column_types[1]
    assert_rows(collect_rows(actual), collect_rows(expected))


def utc(text: str) -> datetime:
    """An instant from text such as ``2025-03-10 08:00:00``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_archive_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the given archive table."""
    return table(spark, SCHEMAS[table_name], rows)


def create_files_df(spark: SparkSession, *bodies: str) -> DataFrame:
    """Create a files DataFrame with one row per body and file IDs starting at 0."""
    return table(
        spark,
        "file_id bigint, feed_id bigint, body string",
        ((file_id, 1, body) for file_id, body in enumerate(bodies)),
    )


def run_in_parallel(
    tasks: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run independent Spark jobs concurrently, since small jobs leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of file writes run within the context. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield plans
    new_plans = (
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    )
    plans += (plan for plan in new_plans if "WriteFiles" in plan)


def haversine_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) pairs."""
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    haversine = (
        math.sin(dlat / 2) ** 2
        + math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(dlon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    conf = df.sparkSession.conf
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = conf.get(coalesce_key)
    conf.set(coalesce_key, "false")
    try:
        counts = dict(
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ).values()
    finally:
        conf.set(coalesce_key, original_value)
    return max(counts) / sum(counts)
