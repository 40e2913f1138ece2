"""Send stored deliveries through a transport, such as a webhook client or a message broker producer.

Deliveries are sent in pages from executor tasks, with at-least-once semantics: a retried task resends its pages, so
receivers should deduplicate messages. A batch is never resent once its receipts are stored.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.feed.outbox import PAGE_SIZE
from haulwire.sources.batch_tables import BatchTable

# Sends one page of deliveries, each a dict keyed by column name. An ``OSError``, such as a connection error, a timeout
# or an HTTP error, is a retryable failure of the page. Any other exception is treated as a bug and fails the task.
Transport = Callable[[list[dict]], None]


@dataclass(frozen=True)
class Dispatcher:
    """Sends deliveries, retrying a failed page with backoff and then bisecting it to isolate the failing deliveries."""

    transport: Transport
    page_size: int = PAGE_SIZE
    retries: int = 3
    first_pause_seconds: float = 0.5

    def send_new(self, deliveries: BatchTable, receipts: BatchTable) -> None:
        """Send each batch of ``deliveries`` that has no matching batch in ``receipts`` yet."""
        for batch_id in deliveries.batch_ids_after(receipts.last_batch_id()):
            receipts.append(self._receipts(deliveries.read([batch_id])), batch_id)

    def _receipts(self, deliveries: DataFrame) -> DataFrame:
        """Send deliveries lazily, recording errors in ``refusal``. Only failed rows keep ``message``, for a retry."""

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pages = (
                    batch.slice(start, self.page_size)
                    for start in range(0, len(batch), self.page_size)
                )
                errors = [
                    error
                    for page in pages
                    for error in self._send_page(page.to_pylist(), self.retries)
                ]
                yield batch.append_column("refusal", pa.array(errors, pa.string()))

        receipts = deliveries.mapInArrow(
            send_batches,
            deliveries.withColumn("refusal", F.lit(None).cast("string")).schema,
        )
        return receipts.withColumn(
            "message", F.when(F.isnotnull("refusal"), F.col("message"))
        )

    def _send_page(self, page: list[dict], retries: int) -> list[str | None]:
        """Send a page and return each delivery's error message, or None if it succeeded."""
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                self.transport(page)
            except OSError as error:
                error_message = str(error)
            else:
                return [None] * len(page)
        if len(page) == 1:
            return [error_message]
        midpoint = len(page) // 2
        return self._send_page(page[:midpoint], retries=0) + self._send_page(
            page[midpoint:], retries=0
        )
