"""Read and write fixed-width text files, and parse text records with a regex."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwire.functions.text import extract_all


@dataclass(frozen=True)
class FixedWidthField:
    """A right-aligned field. Dates use a Spark ``pattern``; ``decimals`` optionally sets the decimal places written."""

    name: str
    width: int
    type: str = "string"
    pattern: str | None = None
    decimals: int | None = None

    def parse(self, text: Column) -> Column:
        """Parse ``text`` into the field's data type."""
        value = F.nullif(F.trim(text), F.lit(""))
        return F.to_date(value, self.pattern) if self.pattern else value.cast(self.type)

    def format(self) -> Column:
        """Format the field as left-padded text. Null, non-finite and overflowing values become all spaces."""
        value = F.col(self.name)
        if self.pattern:
            value = F.date_format(value, self.pattern)
        elif self.decimals is not None:
            value = value.try_cast(f"decimal(38, {self.decimals})")
        text = value.cast("string")
        return F.lpad(
            F.when(F.length(text) <= self.width, text).otherwise(""), self.width, " "
        )


def read_fixed_width(
    spark: SparkSession, path: str, fields: Sequence[FixedWidthField]
) -> DataFrame:
    """Parse each line of contiguous ``fields`` into a typed row. Blank fields are null; malformed fields raise."""
    starts = accumulate((field.width for field in fields), initial=1)
    columns = (
        f.parse(F.substring("value", start, f.width)).alias(f.name)
        for f, start in zip(fields, starts)
    )
    return spark.read.text(path).select(*columns)


def infer_widths(spark: SparkSession, path: str) -> list[int]:
    """Infer the widths of right-aligned fields. A field ends where the next position is blank in every line."""
    positions = F.transform(
        F.split("value", ""), lambda char, index: F.when(F.trim(char) != "", index + 1)
    )
    positions_df = (
        spark.read.text(path).select(F.explode(F.array_compact(positions))).distinct()
    )
    non_blank_positions = {row[0] for row in positions_df.collect()}
    ends = sorted(
        position
        for position in non_blank_positions
        if position + 1 not in non_blank_positions
    )
    return [end - start for start, end in pairwise([0, *ends])]


def read_by_pattern(
    spark: SparkSession, path: str, pattern: str, schema: str
) -> DataFrame:
    """Return one row per regex match in each line, mapping capture groups to the columns of the DDL ``schema``."""
    fields = StructType.fromDDL(schema)
    matches_df = spark.read.text(path).select(
        F.inline(extract_all("value", pattern, fields.names))
    )
    return matches_df.select(
        *(F.col(field.name).cast(field.dataType) for field in fields)
    )


def write_fixed_width(
    df: DataFrame, path: str, fields: Sequence[FixedWidthField]
) -> None:
    """Write one fixed-width line per row to ``path``, which must not already exist."""
    df.select(F.concat(*(field.format() for field in fields))).write.text(path)
