"""Bounded-size lookup arrays available to every task, and a Bloom-style filter on top, using only built-in functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.frames import store

_SIEVE_BITS = range(8, 23)


def collect_dense_array(
    values: DataFrame, cell_bits: int, label: str, element_type: str = "int"
) -> Column:
    """Collect the non-negative integer ``value`` of each ``cell`` below ``2 ** cell_bits`` into one zero-filled array."""
    zeros = values.sparkSession.range(1 << cell_bits).select(
        F.col("id").alias("cell"), F.lit(0).alias("value")
    )
    cells = values.unionByName(zeros).groupBy("cell").agg(F.sum("value").alias("value"))
    sorted_cells = F.sort_array(
        F.collect_list(F.shiftleft("cell", 32) + F.col("value"))
    )
    array = F.transform(
        sorted_cells, lambda packed: (packed % (1 << 32)).cast(element_type)
    )
    return store(cells.agg(array.alias("values")), label).scalar()


def sieve(df: DataFrame, key: str) -> Callable[[Column], Column]:
    """Build a predicate that accepts every ``key`` of a materialized table and few other values of the same type.

    Use it before a join to keep rows that cannot match out of the shuffle. The bitmap grows with the table up to 16 MB;
    beyond that the false positive rate rises, leaving more rows for the join to filter out.
    """
    cell_bits = min(
        max(math.ceil(math.log2(1 + df.count())), _SIEVE_BITS[0]), _SIEVE_BITS[-1]
    )

    def cell_index(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - cell_bits).cast("int")

    def bit_mask(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.pmod(F.hash(value), F.lit(31)))

    cell_masks = df.groupBy(cell_index(F.col(key)).alias("cell")).agg(
        F.bit_or(bit_mask(F.col(key))).alias("value")
    )
    bitmap = collect_dense_array(cell_masks, cell_bits, "sieve")
    return (
        lambda value: F.get(bitmap, cell_index(value)).bitwiseAND(bit_mask(value)) != 0
    )
