"""Convolution and spectral analysis of daily counts.

Both take one row per key and day, so their cost scales with the date range rather than the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.operators.sizing import get_shuffle_partitions

_SPECTRAL_COMPONENT_TYPE = pa.struct(
    {
        "cycle_no": pa.int32(),
        **dict.fromkeys(["period_days", "real", "imaginary"], pa.float64()),
    }
)
_ROUNDING_TOLERANCE = 1e-12


def convolve_days(
    counts_df: DataFrame, kernels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the full convolution of each key's daily ``count`` with its kernel, normalized to sum to 1.

    A kernel has one ``weight`` per ``lag``. The result has a ``convolved`` value for every ``day`` from the first to
    the last plus the maximum lag. Keys without a kernel are dropped. Missing days and lags are treated as 0 and add
    no computation.
    """
    taps_expr = F.collect_list(F.struct("lag", "weight")).alias("taps")
    taps_df = kernels_df.groupBy(*keys).agg(taps_expr, F.sum("weight").alias("total"))
    lagged_df = (
        counts_df.join(taps_df, list(keys))
        .select("*", F.inline("taps"))
        .withColumn("day", F.date_add("day", "lag"))
    )
    sums_df = lagged_df.groupBy(*keys, "day").agg(
        F.expr("sum(double(count) * weight) / max(total)").alias("convolved")
    )
    ranges_df = (
        counts_df.groupBy(*keys)
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .join(taps_df, list(keys))
    )
    date_spine = F.explode(
        F.sequence("first", F.date_add("last", F.array_max("taps.lag")))
    ).alias("day")
    return (
        ranges_df.select(*keys, date_spine)
        .join(sums_df, [*keys, "day"], "left")
        .fillna(0.0, ["convolved"])
    )


def daily_spectrum(
    counts_df: DataFrame,
    keys: Sequence[str],
    kaiser_beta: float,
    noise_floor: float = 1e-6,
) -> DataFrame:
    """Compute the ``amplitude`` and ``phase`` spectrum of each key's daily ``count``, for periods over two days.

    Each series spans its first to last ``day``, is mean-centred, and is tapered with a Kaiser window to limit spectral
    leakage from trends. Amplitudes below ``noise_floor`` are set to 0 and have a null phase.
    """

    @F.arrow_udf(
        "array<struct<cycle_no: int, period_days: double, real: double, imaginary: double>>"
    )
    def compute_fft(series: pa.Array) -> pa.Array:
        return pa.array(
            (_spectral_components(entries.values, kaiser_beta) for entries in series),
            pa.list_(_SPECTRAL_COMPONENT_TYPE),
        )

    entries = F.collect_list(F.struct(F.unix_date("day").alias("day"), "count")).alias(
        "entries"
    )
    series_df = (
        counts_df.repartition(get_shuffle_partitions(counts_df), *keys)
        .groupBy(*keys)
        .agg(entries)
    )
    amplitude = F.hypot("real", "imaginary")
    # Zero out negligible imaginary parts so that rounding error cannot flip the phase between pi and -pi.
    phase = F.atan2(
        F.when(
            F.abs("imaginary") > _ROUNDING_TOLERANCE * amplitude, F.col("imaginary")
        ).otherwise(0.0),
        "real",
    )
    is_signal = amplitude >= noise_floor
    polar_cols = {
        "amplitude": F.when(is_signal, amplitude).otherwise(0.0),
        "phase": F.when(is_signal, phase),
    }
    return (
        series_df.select(*keys, F.inline(compute_fft("entries")))
        .withColumns(polar_cols)
        .drop("real", "imaginary")
    )


def _spectral_components(entries: pa.StructArray, kaiser_beta: float) -> list[tuple]:
    days = entries.field("day").to_numpy()
    signal = np.bincount(days - days.min(), entries.field("count").to_numpy())
    freq_bins = np.arange(1, (len(signal) + 1) // 2)
    coefficients = np.fft.rfft(
        (signal - signal.mean()) * np.kaiser(len(signal), kaiser_beta)
    )[freq_bins]
    return list(
        zip(freq_bins, len(signal) / freq_bins, coefficients.real, coefficients.imag)
    )
