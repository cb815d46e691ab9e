"""Chains stored as editable SQL files, along with user-selected parameter values."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from steerline.plans.steps import Step, ParamValue
from steerline.storage.folders import CommitLog, Location

_STEP_FILE_PATTERNS = ("[0-9]*.sql", "[0-9]*/*.sql", "[0-9]*/*/*.sql")


def _resolve_steps_folder(spark: SparkSession, folder: str) -> Location:
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"the steps folder {folder} does not exist")
    return root


def choose(spark: SparkSession, folder: str, **params: ParamValue) -> None:
    """Save parameter values alongside the steps, where a workflow watching the folder picks them up."""
    param_log = CommitLog(_resolve_steps_folder(spark, folder) / "choices")
    param_log.commit((param_log.latest() or {}) | params)


def read_step_files(
    spark: SparkSession, folder: str, defaults: Mapping[str, ParamValue] | None = None
) -> list[Step]:
    """Load the steps in a folder, ordered by step number.

    A step is a file such as ``1-filter.sql``, or the newest ``.sql`` file in or one level below a folder
    such as ``1``. Hidden files, which editors leave behind, are ignored. Each step gets the
    parameters it references, using the values saved by :func:`choose` and falling back to ``defaults``.
    Declarations are parsed from SQL comments, see :meth:`Step.from_text`.
    """
    root = _resolve_steps_folder(spark, folder)
    step_paths = {}
    for pattern in _STEP_FILE_PATTERNS:
        for path in root.glob(pattern):
            if "/." not in path:
                step_paths[int(re.match(r"\d+", path).group())] = path
    missing = sorted(
        int(name)
        for name in root.names()
        if name.isdecimal() and int(name) not in step_paths
    )
    if missing or not step_paths:
        raise FileNotFoundError(
            f"no SQL file in {folder} for step {missing[0] if missing else 1}"
        )

    params = {**(defaults or {}), **(CommitLog(root / "choices").latest() or {})}
    queries = ((root / step_paths[number]).read_text() for number in sorted(step_paths))
    return [
        Step.from_text(
            sql, {name: params[name] for name in params if f":{name}" in sql}
        )
        for sql in queries
    ]
