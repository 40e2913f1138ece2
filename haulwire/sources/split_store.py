"""A vertically partitioned store with a narrow table for filtering and a wide table for detail lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from haulwire.sources.batch_tables import BatchTable


class VerticallyPartitionedStore:
    """Two tables joined on a unique ``key``: one for ``selector_columns`` and one for the remaining detail columns."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, selector_columns: Sequence[str]
    ) -> None:
        self.key = key
        self.selector_columns = list(selector_columns)
        self.selector = BatchTable(spark, f"{path}/selector")
        self.details = BatchTable(spark, f"{path}/details")

    def append(self, df: DataFrame) -> None:
        """Append to both tables atomically. Schema mismatches are rejected before anything is written."""
        selector_df = df.select(
            self.key, *(name for name in self.selector_columns if name in df.columns)
        )
        dfs_by_table = {
            self.details: df.drop(*self.selector_columns),
            self.selector: selector_df,
        }
        for table, table_df in dfs_by_table.items():
            if table.exists():
                table.check_schema(table_df)
        # The selector is written last and commits the batch, so details from a failed append are never visible.
        batch_id = self.details.last_batch_id() + 1
        for table, table_df in dfs_by_table.items():
            table.append(table_df, batch_id)

    def select(self, condition: Column) -> DataFrame:
        """Filter the selector table by ``condition`` and join the matching rows to their details."""
        batch_ids = self.selector.batch_ids_after(-1)
        return (
            self.selector.read(batch_ids)
            .where(condition)
            .join(self.details.read(batch_ids), self.key)
        )
