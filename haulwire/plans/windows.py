"""Rolling, expanding and exponentially weighted order statistics, and gap filling for order time series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from fractions import Fraction
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.arrays import adjacent_differences
from haulwire.functions.calendars import add_workdays
from haulwire.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    micros_of_day,
    utc_date,
)
from haulwire.functions.columns import nulls_last
from haulwire.functions.numbers import finite
from haulwire.functions.statistics import complete_pairs
from haulwire.operators import gaps, sequences, trailing
from haulwire.operators.expanding import expanding_quantile, expanding_shape
from haulwire.operators.exponential import Decay, exponential_statistics
from haulwire.operators.measures import Max, Min, Spread, Sum, shifted
from haulwire.operators.rolling import (
    Rolling,
    convolution,
    convolve,
    frame_mean,
    frame_quantile,
    frame_variance,
    gaussian_taper,
    taper,
)
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.plans.orders import (
    ACCOUNT_KEY,
    ORDER_KEY,
    ORDERED_AT,
    read_account_orders,
    build_account_series,
    read_orders,
)

CHARGE_QUANTILES = MappingProxyType(
    {
        "median_charges": (Fraction(1, 2), "linear"),
        **{
            f"p75_{method}": (Fraction(3, 4), method)
            for method in ("linear", "lower", "higher", "midpoint", "nearest")
        },
    }
)
SMOOTHING_ROWS = 5
SMOOTHING_WEIGHTS = MappingProxyType(
    {
        f"{window_type}_mean": taper(window_type, SMOOTHING_ROWS)
        for window_type in ("triangular", "hamming")
    }
)


def rolling_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weight statistics over each account's last seven orders, plus a centred mean and a forward sum."""
    window = Rolling.trailing(7, min_values=3)
    aggregations = {"total": F.sum, "mean": F.avg, "smallest": F.min, "largest": F.max}
    stats_df = build_account_series(
        read_account_orders(spark, tables_dir, _weight_column())
    ).with_columns(
        n=window.count("weight"),
        **{
            name: window.aggregate(agg_func, "weight")
            for name, agg_func in aggregations.items()
        },
        frame=window.values("weight"),
        sample_std=window.aggregate(F.stddev_samp, "weight"),
        sem=window.standard_error("weight"),
        centred_mean=Rolling.centred(5).aggregate(F.avg, "weight"),
        forward_total=Rolling.forward(3, min_values=1).aggregate(F.sum, "weight"),
    )
    median = frame_quantile("frame", Fraction(1, 2)).alias("middle")
    p75_lower = frame_quantile("frame", Fraction(3, 4), "lower").alias("p75_lower")
    return stats_df.select(
        ORDER_KEY,
        "n",
        *aggregations,
        median,
        p75_lower,
        "sample_std",
        "sem",
        "centred_mean",
        "forward_total",
    )


def rolling_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each account's charges over the trailing seven days, for all four combinations of open and closed bounds."""
    orders_df = read_account_orders(spark, tables_dir, "charges")
    totals_df = trailing.compute_rolling_totals(
        orders_df, [ACCOUNT_KEY], ORDERED_AT, ORDER_KEY, "charges", timedelta(days=7)
    )
    sum_cols = (
        F.col(closed)["total"].alias(f"sum_{closed}")
        for closed in ("right", "both", "neither", "left")
    )
    return totals_df.select(
        ORDER_KEY, F.col("right.values").alias("n_right"), *sum_cols
    )


def rolling_time_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of weight per account over the trailing seven days."""
    orders_df = read_account_orders(spark, tables_dir, _weight_column())
    span = timedelta(days=7)
    stats_df = trailing.compute_rolling_aggregates(
        orders_df,
        [ACCOUNT_KEY],
        ORDERED_AT,
        ORDER_KEY,
        "weight",
        span,
        smallest=Min,
        largest=Max,
        spread=Spread,
    )
    sample_std = "sqrt(try_divide(abs(spread.squares), spread.n - 1)) AS sample_std"
    return stats_df.selectExpr(
        ORDER_KEY,
        "nvl(spread.n, 0) AS n",
        "smallest",
        "largest",
        "spread.mean",
        sample_std,
    )


def rolling_time_quantiles(
    spark: SparkSession,
    tables_dir: str,
    *,
    span: timedelta = timedelta(days=30),
    closed: str = "right",
    quantiles: Mapping[str, tuple[Fraction, str]] = CHARGE_QUANTILES,
) -> DataFrame:
    """Compute exact rolling quantiles of each account's charges, by default the 30-day median and upper quartile."""
    orders_df = read_account_orders(spark, tables_dir, "charges")
    return trailing.compute_rolling_quantiles(
        orders_df,
        [ACCOUNT_KEY],
        ORDERED_AT,
        ORDER_KEY,
        "charges",
        span,
        quantiles,
        closed,
    )


def rolling_variable_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum charges over variable-size windows: the last three business days and the last ``pieces`` orders."""
    orders_df = read_account_orders(spark, tables_dir, "charges", "pieces")
    range_frames = {"business": trailing.Since(add_workdays(ORDERED_AT, -3))}
    business_days_df = trailing.compute_range_totals(
        orders_df, [ACCOUNT_KEY], ORDERED_AT, ORDER_KEY, "charges", range_frames
    )
    last_n_df = trailing.add_last_n_totals(
        build_account_series(orders_df),
        "charges",
        F.greatest("pieces", F.lit(1)),
        "custom",
    )
    select_exprs = (
        f"{frame}.{field} AS {frame}_{field}"
        for frame in ("business", "custom")
        for field in ("rows", "total")
    )
    return business_days_df.join(last_n_df, ORDER_KEY).selectExpr(
        ORDER_KEY, *select_exprs
    )


def rolling_pair_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling moments over each account's last twenty orders.

    Includes the covariance and correlation of weight and charges, and the skewness and kurtosis of charges.
    """
    window = Rolling.trailing(20, min_values=5)
    measures = {
        "pair_count": window.count(complete_pairs("weight", "amount")[0]),
        "covariance": window.covariance("weight", "amount"),
        "correlation": window.correlation("weight", "amount"),
        "skew": window.skew("amount"),
        "kurt": window.kurtosis("amount"),
    }
    series = build_account_series(
        read_account_orders(spark, tables_dir, _weight_column(), _amount_column())
    )
    return series.with_columns(**measures).select(ORDER_KEY, *measures)


def largest_step(values: Column) -> Column:
    """Return the maximum absolute difference between consecutive values in a window frame."""
    return F.array_max(F.transform(adjacent_differences(values), F.abs))


def rolling_weighted_and_custom(
    spark: SparkSession,
    tables_dir: str,
    *,
    size: int = SMOOTHING_ROWS,
    weights: Mapping[str, Sequence[float]] = SMOOTHING_WEIGHTS,
    kernel: Sequence[float] = (0.5, 0.3, 0.2),
    function: Callable[[Column], Column] = largest_step,
) -> DataFrame:
    """Smooth each account's charges over ``size`` orders using named ``weights``, a ``kernel`` and a ``function``.

    ``function`` receives the window frame as an array, and its name becomes the output column name. It can also be
    an Arrow or pandas UDF.
    """
    series = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column())
    )
    frame = F.col("frame_values")
    return series.with_columns(
        frame_values=Rolling.trailing(size).values("amount")
    ).select(
        ORDER_KEY,
        frame,
        *(
            frame_mean(frame, window_weights).alias(name)
            for name, window_weights in weights.items()
        ),
        convolve(frame, kernel).alias("convolved"),
        function(frame).alias(function.__name__),
    )


def rolling_gaussian_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Gaussian-weighted mean and variance of charges over seven orders, plus a centred convolution."""
    gaussian_weights = gaussian_taper(7, deviation=2)
    windowed_df = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column())
    ).with_columns(
        frame=Rolling.trailing(len(gaussian_weights)).values("amount"),
        centred=convolution("amount", (0.25, 0.5, 0.25)),
    )
    moments = frame_mean("frame", gaussian_weights).alias("mean"), frame_variance(
        "frame", gaussian_weights
    ).alias("variance")
    return windowed_df.select(ORDER_KEY, *moments, "centred")


def exponential_weighted_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exponentially weighted statistics of each account's charges.

    Includes four variants of the mean, the variance and the correlation with weight.
    """
    alpha = 0.25
    decays = {
        "adjusted": Decay.per_row(alpha),
        "skipping": Decay.per_observation(alpha),
        "timed": Decay.over_time(ORDERED_AT, half_life=timedelta(days=30)),
        "recursive": Decay.recursive(alpha),
    }
    series = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column(), _weight_column())
    )
    return exponential_statistics(
        series, F.col("amount"), decays, y=F.col("weight")
    ).selectExpr(
        ORDER_KEY,
        *(f"`{name}`.mean AS mean_{name}" for name in decays),
        "adjusted.variance AS ew_variance",
        "adjusted.correlation AS ew_correlation",
    )


def expanding_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the expanding mean and variance of each account's charges, and their correlation with weight."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column(), _weight_column())
    )
    stats_df = exponential_statistics(
        series, F.col("amount"), {"so_far": Decay.never()}, y=F.col("weight")
    )
    return stats_df.select(ORDER_KEY, "so_far.*")


def expanding_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the expanding skewness and kurtosis of each account's charges."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column())
    )
    return expanding_shape(series, F.col("amount")).select(
        ORDER_KEY, "n", "skew", "kurt"
    )


def expanding_median_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact expanding median of each account's charges."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _amount_column())
    )
    return expanding_quantile(
        series, F.col("amount"), Fraction(1, 2), "median_so_far"
    ).select(ORDER_KEY, "median_so_far")


def running_totals_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cumulative statistics of charges across all orders as a single series."""
    orders_df = read_orders(spark, tables_dir, ORDER_KEY, ORDERED_AT, "charges")
    series = Series(orders_df, [], [*nulls_last(ORDERED_AT), ORDER_KEY])
    return sequences.with_cumulative_stats(series, "charges", min_values=2).drop(
        ORDERED_AT, "charges"
    )


def shift_diff_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lag and lead values, differences and the percent change of each account's charges."""
    changes_df = sequences.with_lag_changes(
        build_account_series(read_account_orders(spark, tables_dir, "charges")),
        "charges",
        previous_value=shifted("charges", 1),
        second_next=shifted("charges", -2, default=0),
        difference=sequences.difference("charges"),
        second_difference=sequences.difference("charges", order=2),
    )
    return changes_df.select(
        ORDER_KEY,
        "previous_value",
        "second_next",
        "rolled",
        "difference",
        "second_difference",
        "pct_change",
    )


def series_gradient_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the gradient and cumulative integral of each account's charges, and unwrap its order times of day.

    The integral uses the trapezoidal rule with time in hours. Time of day is treated as a phase with a one-day period.
    """
    step_series = build_account_series(
        read_account_orders(spark, tables_dir, "charges").dropna()
    ).extend(
        gradient=sequences.gradient("charges"),
        strip=sequences.trapezoid_area(
            F.col("charges"), F.unix_micros(ORDERED_AT), x_unit=HOUR
        ),
        turn=sequences.phase_step(
            floor_div(micros_of_day(ORDERED_AT), SECOND), period=DAY // SECOND
        ),
    )
    cumulative_df = step_series.with_columns(
        area=Sum("strip"), unwrapped_second=Sum("turn")
    )
    return cumulative_df.select(ORDER_KEY, "gradient", "area", "unwrapped_second")


def daily_charge_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum charges by account and order date, and compute the daily rate of change allowing for uneven date spacing."""
    orders_df = read_account_orders(spark, tables_dir, "charges").dropna()
    daily_df = orders_df.groupBy(
        ACCOUNT_KEY, utc_date(ORDERED_AT).alias("order_day")
    ).agg(F.sum("charges").alias("charges"))
    daily_slope = sequences.slope(
        F.col("charges").cast("double"), F.unix_date("order_day")
    )
    return Series(
        materialize_if_large(daily_df), [ACCOUNT_KEY], ["order_day"]
    ).with_columns(change_per_day=daily_slope)


def series_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the autocorrelation and monotonicity of each account's charges, and the regularity of its orders."""
    diagnostics_df = sequences.diagnose_series(
        build_account_series(read_account_orders(spark, tables_dir, "charges")),
        ORDERED_AT,
        "charges",
    )
    return diagnostics_df.withColumnRenamed("monotonic", "charges_monotonic")


def gap_fill_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill and backfill missing weights for up to two orders, and interpolate them by position and by time."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _weight_column())
    )
    return gaps.with_known_neighbours(
        series, F.col("weight"), time=F.unix_micros(ORDERED_AT)
    ).select(
        ORDER_KEY,
        gaps.fill_from_neighbour("forward", limit=2).alias("filled_forward"),
        gaps.fill_from_neighbour("backward", limit=2).alias("filled_backward"),
        gaps.interpolated().alias("by_position"),
        gaps.interpolated("time").alias("by_time"),
    )


def monotone_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate missing weights with PCHIP, which, unlike a cubic spline, never overshoots adjacent known values."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _weight_column())
    )
    return gaps.interpolate_gaps_pchip(series, F.col("weight"), "filled_kg").select(
        ORDER_KEY, ACCOUNT_KEY, "filled_kg"
    )


def spline_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate missing weights with a cubic spline through each account's known weights."""
    series = build_account_series(
        read_account_orders(spark, tables_dir, _weight_column())
    )
    return gaps.interpolate_gaps_spline(series, F.col("weight"), "spline_kg").select(
        ORDER_KEY, ACCOUNT_KEY, "spline_kg"
    )


def _weight_column() -> Column:
    return finite("weight_kg").alias("weight")


def _amount_column() -> Column:
    return F.col("charges").cast("double").alias("amount")
