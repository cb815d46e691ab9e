"""Helpers for materializing intermediate results and joining without column name collisions."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.storage.folders import (
    Location,
    OwnedFolder,
    create_scratch_folder,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a query ends instead of waiting for JVM garbage collection."""
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, "false")
        yield


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(f"{folder}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def store(df: DataFrame, label: str) -> DataFrame:
    """Cut lineage with a table under ``spark.checkpoint.dir``, which outlives any executor."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_reload(compute(), folder)


class IterationCheckpointer:
    """Checkpoint an iterative computation, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._parent = Location(spark, create_scratch_folder(spark, label))
        self._latest: OwnedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous checkpoint, which ``df`` may be derived from."""
        folder = OwnedFolder(self._parent)
        checkpointed = _write_and_reload(df, folder.path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return checkpointed


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from ``value``, evaluating ``value`` once per row."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from the matching lookup row (a struct, null if unmatched).

    ``join_keys`` maps each key column of ``lookup_df`` to the corresponding expression on ``df``.
    """
    lookup_col = unique_column_name(df, "fact")
    key_aliases = {key: unique_column_name(df, f"key_{key}") for key in join_keys}
    packed = lookup_df.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()),
        F.struct(
            *(column for column in lookup_df.columns if column not in join_keys)
        ).alias(lookup_col),
    )
    joined = df.join(
        packed,
        [join_keys[key] == F.col(name) for key, name in key_aliases.items()],
        "left",
    )
    return joined.withColumns(derive(F.col(lookup_col))).drop(
        lookup_col, *key_aliases.values()
    )


def document_key() -> dict[str, Column]:
    """Return the composite document key: ``doc_id`` and ``version``, a text hash that disambiguates duplicate ids."""
    return {"doc_id": F.col("doc_id").cast("long"), "version": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for documents with a non-null id."""
    key_columns = [value.alias(name) for name, value in document_key().items()]
    return docs.filter(F.col("doc_id").isNotNull()).select(*key_columns, "text")
