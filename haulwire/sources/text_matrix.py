"""Read and write numeric matrices as NumPy-style text, with one row per line and support for comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.columns import with_columns_once


@dataclass(frozen=True)
class TextMatrixFormat:
    """A text matrix format. Without a ``delimiter``, values are split on whitespace and written with a single space.

    Null and NaN are written as the first ``missing`` token.
    """

    delimiter: str | None = None
    comment_mark: str = "#"
    missing: Sequence[str] = ("nan",)

    def write(self, numbers: DataFrame, path: str) -> None:
        """Write all columns as doubles with round-trip precision. Each file starts with a commented header."""
        separator = self.delimiter or " "
        line = F.concat_ws(
            separator,
            *(self._spelled(numbers[name].cast("double")) for name in numbers.columns),
        )
        lines_df = numbers.select(
            line.alias(f"{self.comment_mark} {separator.join(numbers.columns)}")
        )
        # Only the CSV writer adds a header to each file. Control characters that appear in no line prevent quoting.
        lines_df.write.options(
            header="true", sep="\x01", quote="\x02", comment="\x03", lineSep="\n"
        ).csv(path)

    def read(
        self, spark: SparkSession, path: str, fill_values: Mapping[str, float | None]
    ) -> DataFrame:
        """Return the ``line_text``, parsed values and ``missing_count`` for each data line.

        ``fill_values`` maps each column name, in order, to the replacement for its missing values. A line with the
        wrong number of values or a non-numeric token raises an error.
        """
        data = F.regexp_replace(
            F.substring_index("line_text", self.comment_mark, 1), r"\A\s++|\s++\z", ""
        )
        lines_df = spark.read.text(path).toDF("line_text").where(data != "")
        tokens = F.split(
            data, rf"\s*\Q{self.delimiter}\E\s*" if self.delimiter else r"\s+"
        )
        error = F.raise_error(
            F.concat(
                F.lit(f"expected {len(fill_values)} values in the line "), "line_text"
            )
        )
        tokens_df = with_columns_once(
            lines_df,
            {
                "tokens": F.when(F.size(tokens) == len(fill_values), tokens).otherwise(
                    error
                )
            },
        )
        cells = [F.col("tokens")[index] for index in range(len(fill_values))]
        values = (
            F.when(cell.isin(*self.missing), F.lit(fill).cast("double"))
            .otherwise(cell.cast("double"))
            .alias(name)
            for cell, (name, fill) in zip(cells, fill_values.items())
        )
        missing_count = sum(cell.isin(*self.missing).cast("int") for cell in cells)
        return tokens_df.select(
            "line_text", *values, missing_count.alias("missing_count")
        )

    def _spelled(self, value: Column) -> Column:
        formatted = F.replace(
            F.format_string("%.18e", value), F.lit("Infinity"), F.lit("inf")
        )
        return F.when(value.isNull() | F.isnan(value), self.missing[0]).otherwise(
            formatted
        )
