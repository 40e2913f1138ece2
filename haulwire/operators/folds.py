"""User-defined folds over ordered groups, with real-valued state and any number of outputs.

A fold defines how to merge the states of two adjacent segments rather than how to update the state row by row. This
allows a large group to be processed by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwire.functions.clock import utc_date
from haulwire.operators.lookups import with_group_aggregates
from haulwire.operators.measures import Extent, count_rows
from haulwire.operators.scans import Combine, scan
from haulwire.operators.series import Series
from haulwire.sources.storage import materialize


@dataclass(frozen=True)
class Fold:
    """A fold from the ``inputs`` columns to the ``outputs`` columns, both given as DDL schema strings.

    ``lift(row)`` converts a struct of the inputs to the numeric state of a single row. ``combine`` merges states as
    in :func:`~haulwire.operators.scans.scan`, and ``finish(state, row)`` computes the outputs from a state.
    """

    inputs: str
    outputs: str
    lift: Callable[[Column], Sequence[Column]]
    combine: Combine
    finish: Callable[[Column, Column], Sequence[Column]]

    @property
    def input_names(self) -> list[str]:
        """The names of the input columns."""
        return StructType.fromDDL(self.inputs).names

    def per_row(self, series: Series) -> DataFrame:
        """Add the output columns to each row, computed from the cumulative state up to that row."""
        return self._scan(series).select(*series.columns, *self._results(self._row()))

    def per_group(self, series: Series) -> DataFrame:
        """Return the keys and output columns for each group, computed from its final state.

        Here ``finish`` may use ``row`` only inside aggregate functions. The struct also has a zero-based ``position``
        field, so a state can refer to a specific row.
        """
        scanned_df = self._scan(
            series.extend(_position=count_rows(extent=Extent.BEFORE))
        )
        states_df = materialize(
            scanned_df.select(
                *series.keys, "_position", "_state", self._row().alias("_row")
            )
        )
        final_state = F.max_by("_state", "_position")
        df = with_group_aggregates(
            states_df,
            series.keys,
            spread_by="_position",
            match_nulls=True,
            _final=final_state,
        )
        grouped = df.withColumn("_state", F.col("_final")).groupBy(
            *series.keys, "_state"
        )
        return grouped.agg(
            *self._results(F.col("_row").withField("position", F.col("_position")))
        ).drop("_state")

    def _row(self) -> Column:
        schema = StructType.fromDDL(self.inputs)
        return F.struct(
            *(
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    def _scan(self, series: Series) -> DataFrame:
        state_exprs = (expr.cast("double") for expr in self.lift(self._row()))
        return scan(series, "_state", F.array(*state_exprs), self.combine)

    def _results(self, row: Column) -> list[Column]:
        pairs = zip(
            self.finish(F.col("_state"), row),
            StructType.fromDDL(self.outputs),
            strict=True,
        )
        return [value.cast(field.dataType).alias(field.name) for value, field in pairs]


def refilling_credit(limit: int, refill_per_day: int) -> Fold:
    """Build a token-bucket fold: credit starts at ``limit``, is reduced by charges and refills daily up to the limit.

    The balance never falls below 0. The balance at a segment's last order is ``clip(x + shift, low, high)``, where
    ``x`` is the balance at its first order, and functions of this form are closed under composition. States are stored
    in whole cents, so they are exact.
    """
    limit_cents = 100 * limit
    daily_refill_cents = 100 * refill_per_day

    def lift(row: Column) -> list[Column]:
        day = F.unix_date(utc_date(row["ordered_at"]))
        return [
            F.lit(0),
            F.lit(0),
            F.lit(limit_cents),
            day,
            day,
            100 * F.zeroifnull(row["charges"]),
        ]

    def combine(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        shift, low, high, first_day, last_day, charge = earlier.T
        (
            later_shift,
            later_low,
            later_high,
            later_first_day,
            later_last_day,
            later_charge,
        ) = later.T
        refill = daily_refill_cents * (later_first_day - last_day)

        def advance(balance: np.ndarray) -> np.ndarray:
            refilled = np.minimum(
                np.clip(balance - charge, 0, limit_cents) + refill, limit_cents
            )
            return np.clip(refilled + later_shift, later_low, later_high)

        total_shift = np.clip(
            shift - charge + refill + later_shift, -limit_cents, limit_cents
        )
        return np.column_stack(
            [
                total_shift,
                advance(low),
                advance(high),
                first_day,
                later_last_day,
                later_charge,
            ]
        )

    def finish(state: Column, row: Column) -> list[Column]:
        available = (
            F.least(F.greatest(limit_cents + state[0], state[1]), state[2]).cast(
                "decimal(14,0)"
            )
            / 100
        )
        remaining = available - F.zeroifnull(row["charges"])
        return [
            available,
            F.least(F.greatest(remaining, F.lit(0)), F.lit(limit)),
            F.greatest(-remaining, F.lit(0)),
        ]

    output_schema = (
        "available decimal(12,2), credit_left decimal(12,2), shortfall decimal(12,2)"
    )
    return Fold(
        "ordered_at timestamp, charges decimal(12,2)",
        output_schema,
        lift,
        combine,
        finish,
    )


def longest_positive_run(amount_col: str, label_col: str) -> Fold:
    """Build a per-group fold for the total amount, the longest run of positive amounts and that run's first label.

    Ties are resolved in favour of the earliest run.
    """

    def lift(row: Column) -> list[Column]:
        is_positive = F.coalesce(row[amount_col] > 0, F.lit(False)).cast("int")
        return [is_positive, F.lit(0), F.lit(1), is_positive, is_positive]

    def combine(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        longest, start, size, prefix, suffix = earlier.T
        later_longest, later_start, later_size, later_prefix, later_suffix = later.T
        lengths = np.stack([longest, suffix + later_prefix, later_longest])
        longest_start = np.choose(
            lengths.argmax(axis=0), [start, size - suffix, size + later_start]
        )
        boundary_runs = (
            prefix + (prefix == size) * later_prefix,
            later_suffix + (later_suffix == later_size) * suffix,
        )
        return np.column_stack(
            [lengths.max(axis=0), longest_start, size + later_size, *boundary_runs]
        )

    def finish(state: Column, row: Column) -> list[Column]:
        return [
            F.sum(row[amount_col]),
            state[0],
            F.max(
                F.when((state[0] > 0) & (row["position"] == state[1]), row[label_col])
            ),
        ]

    output_schema = (
        f"total_{amount_col} decimal(22,2), longest_run bigint, run_start string"
    )
    return Fold(
        f"{amount_col} decimal(12,2), {label_col} string",
        output_schema,
        lift,
        combine,
        finish,
    )
