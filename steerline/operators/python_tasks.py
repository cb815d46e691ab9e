"""Vectorized NumPy processing of many small groups per batch."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _rebatch_by_group(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Realign batch boundaries so that no group is split across batches."""
    buffered: list[pd.DataFrame] = []
    for batch in batches:
        in_last_group = batch[keys].eq(batch[keys].iloc[-1]).all(axis=1)
        if not in_last_group.all():
            yield pd.concat([*buffered, batch[~in_last_group]], ignore_index=True)
            buffered = []
        buffered.append(batch[in_last_group])
    if buffered:
        yield pd.concat(buffered, ignore_index=True)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[..., pd.DataFrame],
    schema: StructType | str,
    *args,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` like ``applyInPandas``, but pass many complete groups per call to reduce per-group overhead.

    ``func(batch, is_group_start, *args)`` receives contiguous groups, each sorted by ``order_by``, and a
    boolean mask marking each group's first row. Keys must be non-null, and each group must fit in a task.
    The function's module is pickled by value, so executors do not need this library installed.
    Input already partitioned by ``keys`` into ``tasks`` partitions is not shuffled again.
    """
    keys = list(keys)
    for module in (__name__, func.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch_by_group(batches, keys):
            key_columns = [batch[key].to_numpy() for key in keys]
            is_group_start = np.append(
                True,
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0),
            )
            yield func(batch, is_group_start, *args)

    repartitioned = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return repartitioned.sortWithinPartitions(*keys, *order_by).mapInPandas(
        process_partition, schema
    )
