"""Type inference for string columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from steerline.functions.columns import quoted
from steerline.functions.text import is_bigint, to_double

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a string to an inferred type, returning null on a mismatch. Timestamps without an offset are read as UTC."""
    match data_type:
        case "bigint":
            return F.when(is_bigint(text), text.try_cast("bigint"))
        case "double":
            return to_double(text)
        case "boolean":
            return F.when(
                text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean")
            )
        case "timestamp":
            with_offset = F.when(
                text.rlike(rf"{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
            )
            return with_offset.when(
                text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z"))
            ).try_cast("timestamp")
    return text


def as_schema(types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to DDL types."""
    return StructType(
        [
            StructField(name, DataType.fromDDL(data_type))
            for name, data_type in types.items()
        ]
    )


def text_schema(names: Iterable[str]) -> StructType:
    """Build an all-string schema with the given column names."""
    return as_schema(dict.fromkeys(names, "string"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the given string columns of a batch or streaming DataFrame, cast to their inferred types."""
    return df.select(
        *(
            try_cast_text(F.col(quoted(name)), data_type).alias(name)
            for name, data_type in types.items()
        )
    )


@dataclass(frozen=True)
class Inference:
    """Infer each column as the first of ``bigint`` and ``double`` that fits all its values, falling back to ``string``.

    ``further_types`` adds ``boolean`` and ``timestamp`` as candidates. All-null columns remain strings, as do
    the ``text_columns``: codes such as ``061`` and ``3E1`` only look like numbers.
    """

    further_types: bool = False
    text_columns: Sequence[str] = ("codigo", "linha")

    def _kinds(self) -> tuple[str, ...]:
        return (
            ("bigint", "double", "boolean", "timestamp")
            if self.further_types
            else ("bigint", "double")
        )

    def fitting_types(self, text: Column) -> Column:
        """Aggregate a column into a bitmask of the types that fit all its non-null values; null if it has no values."""
        bits = (
            try_cast_text(text, data_type).isNotNull().cast("int") * (1 << i)
            for i, data_type in enumerate(self._kinds())
        )
        return F.bit_and(F.when(text.isNotNull(), sum(bits)))

    def choose(self, name: str, type_mask: int | None) -> str:
        """Choose a column's type from its :meth:`fitting_types` bitmask."""
        candidates = [
            data_type
            for i, data_type in enumerate(self._kinds())
            if (type_mask or 0) >> i & 1
        ]
        return (
            candidates[0] if candidates and name not in self.text_columns else "string"
        )

    def types_of(self, df: DataFrame) -> dict[str, str]:
        """Infer the type of each string column from all its values."""
        type_masks = df.agg(
            *(self.fitting_types(F.col(quoted(name))) for name in df.columns)
        ).first()
        return {
            name: self.choose(name, type_mask)
            for name, type_mask in zip(df.columns, type_masks)
        }
