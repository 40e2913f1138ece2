"""Time zone localization of wall-clock times across DST and other offset transitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.clock import DAY, SECOND, floor_div
from haulwire.functions.columns import ColumnOrName, first_matching_label

NORMAL = "normal"
AMBIGUOUS = "ambiguous"
NONEXISTENT = "nonexistent"

# Powers of two, in seconds, whose sum exceeds the longest transition gap in any time zone (one day).
_BINARY_SEARCH_STEPS = [1 << bit for bit in reversed(range(17))]


def localize(wall_time: ColumnOrName, zone: str) -> Column:
    """Interpret the UTC date and time of ``wall_time`` as a local time in ``zone``.

    Returns a struct of ``clock_case`` and the ``earliest`` and ``latest`` instants, which differ for an ambiguous
    time. For a nonexistent time, both are the instant at which the gap ends.
    """
    wall_micros = F.unix_micros(wall_time)

    def to_local_micros(instant: Column) -> Column:
        return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant), zone))

    def get_candidate(shift_days: int) -> Column:
        """Convert the wall-clock time to an instant using the UTC offset in effect ``shift_days`` days away."""
        probe = wall_micros + shift_days * DAY
        return wall_micros - (to_local_micros(probe) - probe)

    def advance_search(epoch_seconds: Column, step: Column) -> Column:
        return F.when(
            to_local_micros((epoch_seconds + step) * SECOND) < wall_micros,
            epoch_seconds + step,
        ).otherwise(epoch_seconds)

    old_offset_instant, new_offset_instant = (
        F.when(to_local_micros(candidate) == wall_micros, candidate)
        for candidate in (get_candidate(-1), get_candidate(1))
    )
    earliest = F.least(old_offset_instant, new_offset_instant)
    latest = F.greatest(old_offset_instant, new_offset_instant)
    gap_end = (
        F.aggregate(
            F.lit(_BINARY_SEARCH_STEPS),
            floor_div(get_candidate(1), SECOND),
            advance_search,
        )
        + 1
    ) * SECOND
    clock_case = first_matching_label(
        {NONEXISTENT: earliest.isNull(), AMBIGUOUS: earliest < latest}, NORMAL
    )
    localized = F.struct(
        clock_case.alias("clock_case"),
        F.timestamp_micros(F.coalesce(earliest, gap_end)).alias("earliest"),
        F.timestamp_micros(F.coalesce(latest, gap_end)).alias("latest"),
    )
    return F.when(wall_micros.isNotNull(), localized)
