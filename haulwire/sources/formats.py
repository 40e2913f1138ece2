"""Lossless round trips of DataFrames through CSV, JSON Lines, Parquet and ORC."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from haulwire.functions.clock import SECOND
from haulwire.sources.csv_records import READ_OPTIONS, WRITE_OPTIONS
from haulwire.sources.storage import Folder

FORMATS = ("csv", "json", "parquet", "orc")

# Spark's default timestamp format only has millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS_BY_FORMAT = {
    "csv": {**WRITE_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
}
_READ_OPTIONS_BY_FORMAT = {
    "csv": {**READ_OPTIONS, **_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}

# Prefix for backup columns, which preserve values that the file format would otherwise lose.
_BACKUP_PREFIX = "_kept_"


def write_with_schema(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` and its schema to ``<path>/<file_format>``, overwriting any existing data."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    output_df = df.select("*", *_build_backup_columns(df, file_format, partition_by))
    folder = Folder(df.sparkSession, f"{path}/{file_format}")
    writer = output_df.write.options(
        **_WRITE_OPTIONS_BY_FORMAT.get(file_format, {}), partitionOverwriteMode="static"
    )
    writer.save(
        folder.path,
        file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
    )
    folder.write_schema(output_df.schema)


def read_with_schema(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the output of :func:`write_with_schema` using the stored schema instead of schema inference."""
    folder = Folder(spark, f"{path}/{file_format}")
    schema = folder.read_schema()
    df = spark.read.load(
        folder.path, file_format, schema, **_READ_OPTIONS_BY_FORMAT.get(file_format, {})
    )

    def restore_column(field: StructField) -> Column:
        backup_col = _BACKUP_PREFIX + field.name
        if backup_col not in schema.names:
            return F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return F.coalesce(F.timestamp_micros(backup_col), field.name)
        return F.col(backup_col)

    return df.select(
        *(
            restore_column(field).alias(field.name)
            for field in schema
            if not field.name.startswith(_BACKUP_PREFIX)
        )
    )


def _build_backup_columns(
    df: DataFrame, file_format: str, partition_by: Sequence[str]
) -> Iterator[Column]:
    for name, data_type in df.dtypes:
        if data_type == "string" and name in partition_by:
            # Partition directory names do not distinguish empty strings from nulls.
            yield F.col(name).alias(_BACKUP_PREFIX + name)
        elif data_type == "timestamp" and file_format == "orc":
            # ORC shifts timestamps in the last second of 1969 forward by one second.
            epoch_micros = F.unix_micros(name)
            yield F.when(epoch_micros.between(-SECOND, -1), epoch_micros).alias(
                _BACKUP_PREFIX + name
            )
