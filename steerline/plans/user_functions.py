"""User-defined functions (UDFs) in a step's SQL.

A step references a UDF as ``module:attribute``. The reference is saved with the step, so a resumed chain uses the
UDFs of its latest edit. A UDF is registered in the session only while the step is bound, so steps and generations
can reuse a name for different functions, and none can call a UDF that it has not declared.
"""

import importlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction


class FunctionValidationError(ValueError):
    """Raised when a declared UDF cannot be loaded or registered."""


def _load(reference: str):
    """Import a UDF. Its module is pickled by value, so it need not be installed on the executors."""
    module_name, _, attribute = reference.partition(":")
    try:
        module = importlib.import_module(module_name)
        udf_or_factory = getattr(module, attribute)
        udf = (
            udf_or_factory if hasattr(udf_or_factory, "evalType") else udf_or_factory()
        )
    except Exception as error:
        raise FunctionValidationError(
            f"cannot load the function {reference}: {error}"
        ) from error
    if not hasattr(udf, "evalType"):
        raise FunctionValidationError(
            f"{reference} is no Spark user-defined function, and returns none"
        )
    cloudpickle.register_pickle_by_value(module)
    return udf


@contextmanager
def registered(spark: SparkSession, name: str, reference: str) -> Iterator[None]:
    """Register a UDF as a temporary SQL function for the duration of the context.

    The referenced attribute is a scalar, aggregate or table function created by a PySpark decorator, or a
    zero-argument factory that returns one. A factory lets the module be imported without an active session.
    """
    udf = _load(reference)
    if not name.isidentifier() or spark.catalog.functionExists(name):
        raise FunctionValidationError(f"{name} is not a free name for a function")
    registry = spark.udtf if isinstance(udf, UserDefinedTableFunction) else spark.udf
    registry.register(name, udf)
    try:
        yield
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION `{name}`")
