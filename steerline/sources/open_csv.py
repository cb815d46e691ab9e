"""Read CSV snapshots with arbitrary columns, using each file's own header and a schema inferred across files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.functions.text import empty_as_null, split_quoted, to_bigint
from steerline.sources.csv_snapshots import explode_lines, with_fields, with_lines
from steerline.sources.inference import Inference, try_cast_text


def _valid_column_indices() -> Column:
    """Return the index of the first occurrence of each non-empty name in ``names``."""
    names = F.col("names")
    indices = F.sequence(F.lit(0), F.array_size(names) - 1)
    return F.filter(
        indices,
        lambda index: (names[index] != "")
        & (F.array_position(names, names[index]) == index + 1),
    )


@dataclass(frozen=True)
class OpenCsv:
    """Reader for CSV files with varying headers. A record is a non-empty line with as many fields as its file's header.

    By default, lines are split on every comma and repeated headers are skipped. With ``quoted``, fields may be enclosed
    in double quotes, with embedded quotes doubled, and lines with an unclosed quote are skipped.

    Schema width is bounded. Besides the requested columns, it includes only the ``further_columns`` most common
    ones. First lines with no requested name add no columns, since they are most likely records rather than
    headers. No value is lost: values without a column are kept in ``other_fields`` as a JSON object.
    """

    quoted: bool = False
    line_end: str = r"\r?\n"
    inference: Inference = Inference()
    further_columns: int = 64

    def _split(self, line: Column) -> Column:
        return split_quoted(line) if self.quoted else F.split(line, ",")

    def _with_names(self, files: DataFrame) -> DataFrame:
        """Split files into lines and headers into ``names``. The generator avoids re-splitting a header on each use."""
        names = F.explode_outer(F.array(self._split(F.col("header"))))
        return with_lines(files, self.line_end).withColumn("names", names)

    def _lines(self, parsed_df: DataFrame) -> DataFrame:
        lines_df = with_fields(
            explode_lines(parsed_df), self._split(F.col("line_text"))
        )
        valid_df = lines_df.filter(F.array_size("fields") == F.array_size("names"))
        return (
            valid_df
            if self.quoted
            else valid_df.filter(F.col("line_text") != F.col("header"))
        )

    def column_types(
        self, files: DataFrame, requested_cols: Collection[str]
    ) -> dict[str, str]:
        """Infer column types across all files, sorted by column name. ``requested_cols`` must be lowercase."""
        parsed_df = self._with_names(files.select("body")).withColumn(
            "places", _valid_column_indices()
        )
        name = F.col("names")[F.col("place")].alias("name")
        index = F.explode("places")
        is_header = F.exists(
            "names", lambda col_name: F.lower(col_name).isin(*requested_cols)
        ).alias("is_header")
        headers_df = parsed_df.withColumn("place", index).select(name, is_header)
        text = empty_as_null(F.col("fields")[F.col("place")]).alias("text")
        values_df = self._lines(parsed_df).withColumn("place", index).select(name, text)
        column_stats_df = (
            headers_df.unionByName(values_df, allowMissingColumns=True)
            .groupBy("name")
            .agg(
                self.inference.fitting_types(F.col("text")).alias("fitting"),
                F.count_if("is_header").alias("n_files"),
            )
            .withColumn("is_wanted", F.lower("name").isin(*requested_cols))
            .filter(F.col("is_wanted") | (F.col("n_files") > 0))
            .orderBy(F.desc("is_wanted"), F.desc("n_files"), "name")
        )
        ranked = column_stats_df.take(len(requested_cols) + self.further_columns)
        selected = ranked[
            : sum(column.is_wanted for column in ranked) + self.further_columns
        ]
        return dict(
            sorted(
                (column.name, self.inference.choose(column.name, column.fitting))
                for column in selected
            )
        )

    def records(self, files: DataFrame, types: Mapping[str, str]) -> DataFrame:
        """Parse records into the files' passthrough columns, ``line_no``, the ``types`` columns and ``other_fields``.

        Values that do not match their type become null. The ``epoch`` type accepts any number and truncates it
        toward zero. Spark column names are case-insensitive, so colliding names get trailing underscores.
        """
        names = F.col("names")
        index_cols = {
            "places": F.array(
                *((F.array_position(names, name) - 1).cast("int") for name in types)
            ),
            "others": F.filter(
                _valid_column_indices(), lambda index: ~names[index].isin(*types)
            ),
        }
        lines_df = self._lines(self._with_names(files).withColumns(index_cols))
        extra_indices = F.filter("others", lambda index: F.get("fields", index) != "")
        extras = F.map_from_entries(
            F.transform(
                extra_indices,
                lambda index: F.struct(names[index], F.get("fields", index)),
            )
        )
        columns = {
            name: F.col(name) for name in (*files.columns, "line_no") if name != "body"
        }

        def add_column(name: str, value: Column) -> None:
            while name.lower() in map(str.lower, columns):
                name += "_"
            columns[name] = value

        for ordinal, (name, data_type) in enumerate(types.items()):
            text = empty_as_null(F.get("fields", F.col("places")[ordinal]))
            add_column(
                name,
                (
                    to_bigint(text)
                    if data_type == "epoch"
                    else try_cast_text(text, data_type)
                ),
            )
        add_column(
            "other_fields", F.when(F.array_size(extra_indices) > 0, F.to_json(extras))
        )
        return lines_df.select(*(value.alias(name) for name, value in columns.items()))
