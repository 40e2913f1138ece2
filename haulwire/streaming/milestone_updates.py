"""Stage one of milestone tracking: load change records into the event status table."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulwire.milestones.event_status import (
    StatusTable,
    fold_process_states,
    process_states,
    build_status_changes,
)
from haulwire.milestones.orders import OrderLookupCache, OrderLookups
from haulwire.milestones.payloads import (
    DEFAULT_RETAILER,
    validate_records,
    find_hot_orders,
)
from haulwire.milestones.records import get_processable_records
from haulwire.sources.batch_tables import KeyedTable
from haulwire.streaming.job import SequenceDedupJob


class MilestoneStates(SequenceDedupJob):
    """Validates each milestone and upserts the processing state for its order and status.

    ``lookups`` is called for every micro-batch to pick up newly arrived orders and entitlements.
    """

    lists_customers = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: Callable[[], OrderLookups],
        *,
        retailer: str = DEFAULT_RETAILER,
    ) -> None:
        super().__init__(spark, path)
        self.orders = OrderLookupCache(lookups, with_customers=self.lists_customers)
        self.retailer = retailer
        self.process_states = KeyedTable(
            spark, self.folder / "process_state", fold_process_states
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_processable_records(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process_states.merge(process_states(self._assess(batch_df)), batch_id)

    def _assess(self, batch_df: DataFrame) -> DataFrame:
        return validate_records(
            batch_df,
            self.orders.orders_of(batch_df),
            self.retailer,
            find_hot_orders(batch_df),
        )


class MilestoneUpdates(MilestoneStates):
    """Runs all of stage one: also upserts each milestone's status row, including its payload and customers."""

    lists_customers = True

    @cached_property
    def statuses(self) -> StatusTable:
        """The status table, whose change stream is the input to stage two."""
        return StatusTable(self.spark, self.folder.path)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_changes = self.statuses.changes.merge(
            build_status_changes(self._assess(batch_df)), batch_id
        )
        # Derive states from the stored rows, so a record is only marked Processed once its status row is written.
        self.process_states.merge(process_states(stored_changes), batch_id)
