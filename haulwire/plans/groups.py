"""Grouped statistics, profiles, pivots, correlations and estimates."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwire.functions import statistics as stats
from haulwire.functions.clock import (
    SECOND,
    format_local_timestamp,
    micros_between,
    utc_date,
)
from haulwire.functions.columns import is_null_or_empty
from haulwire.functions.numbers import finite, nan_to_null
from haulwire.milestones.records import flatten_changes
from haulwire.operators import correlation, pivots, quantiles, summaries
from haulwire.operators.binning import (
    BIN_COUNT_RULES,
    Axis,
    fitted_histograms,
    histogram,
)
from haulwire.operators.folds import Fold, longest_positive_run, refilling_credit
from haulwire.operators.lookups import join_lookup, with_group_aggregates
from haulwire.operators.measures import Extent, Product, count_rows
from haulwire.operators.merges import reindex
from haulwire.operators.reshape import transpose
from haulwire.operators.sampling import (
    bootstrap_totals,
    stratified_sample,
    weighted_sample,
)
from haulwire.operators.scans import FiniteStateCounter, run_state_machine
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.plans.orders import (
    ACCOUNT_KEY,
    MEASURES,
    ORDER_KEY,
    ORDERED_AT,
    SERVICE_LEVELS,
    read_account_orders,
    find_hot_accounts,
    build_account_series,
    read_orders,
)
from haulwire.sources.tables import create_literal_df, read_table

TRIMMED_MEAN = MappingProxyType({"trimmed_mean": summaries.trimmed_mean(10)})


def group_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize weights, destinations and flags per account and service level."""
    keys = [ACCOUNT_KEY, "service_level"]
    weight = F.col("weight")
    columns = [
        finite("weight_kg").alias("weight"),
        "dest_station",
        "hazardous",
        "insured",
    ]
    grouped_orders = (
        read_orders(spark, tables_dir, *keys, *columns)
        .dropna(subset=keys)
        .groupBy(*keys)
    )
    return grouped_orders.agg(
        F.count("*").alias("row_count"),
        F.count(weight).alias("n"),
        stats.total(weight).alias("total"),
        stats.total(weight, min_count=2).alias("total_min2"),
        F.avg(weight).alias("mean"),
        F.min(weight).alias("smallest"),
        F.max(weight).alias("largest"),
        (F.max(weight) - F.min(weight)).alias("spread"),
        stats.variance(weight).alias("sample_var"),
        F.stddev_samp(weight).alias("sample_std"),
        stats.standard_error(weight).alias("sem"),
        F.count_if(weight != 0).alias("nonzero"),
        F.count_distinct("dest_station").alias("dest_count"),
        stats.any_true("hazardous").alias("any_hazardous"),
        stats.all_true("insured").alias("all_insured"),
    )


def group_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the skewness, kurtosis, mean absolute deviation and piece-weighted mean of each account's charges."""
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, "charges", "pieces"
    ).dropna(subset=[ACCOUNT_KEY])
    amount = F.col("charges").cast("double")
    orders_with_mean = with_group_aggregates(
        orders, [ACCOUNT_KEY], spread_by=ORDER_KEY, mean=F.avg(amount)
    )
    return orders_with_mean.groupBy(ACCOUNT_KEY).agg(
        F.count(amount).alias("n"),
        stats.skew(amount).alias("skew"),
        stats.excess_kurtosis(amount).alias("kurt"),
        F.avg(F.abs(amount - F.col("mean"))).alias("mean_abs_dev"),
        stats.weighted_mean("charges", "pieces").alias("weighted_mean"),
    )


def group_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of the price left after compounding discounts: per line, cumulative and per order."""
    items = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_discount"
    )
    grouped_items = items.where(F.isnotnull("l_linenumber")).groupBy(
        "l_orderkey", "l_linenumber"
    )
    line_products = grouped_items.agg(
        stats.product(1 - finite("l_discount")).alias("line_product")
    )
    return Series(
        materialize_if_large(line_products), ["l_orderkey"], ["l_linenumber"]
    ).with_columns(
        running_product=Product("line_product"),
        order_product=Product("line_product", Extent.ALL),
    )


def group_exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact percentiles of charges per service level with all five interpolation methods."""
    orders = read_orders(spark, tables_dir, "service_level", "charges").dropna()
    brackets = quantiles.quantile_brackets(
        orders, ["service_level"], "charges", [25, 50, 75, 90, 99]
    )
    quantile_columns = (
        quantiles.interpolate("around", method).alias(f"q_{method}")
        for method in quantiles.INTERPOLATIONS
    )
    return brackets.select(
        "service_level",
        F.col("step").alias("pct"),
        F.col("size").alias("n"),
        *quantile_columns,
    )


def group_positional_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's first and last non-null weight and its heaviest, lightest, third and second-last order."""
    orders = read_account_orders(
        spark, tables_dir, nan_to_null("weight_kg").alias("weight")
    )
    numbered_orders = build_account_series(orders).with_columns(
        place=count_rows(), size=count_rows(extent=Extent.ALL)
    )
    weight = F.col("weight")
    row_number = F.col("place")
    order_key = F.col(ORDER_KEY)
    return numbered_orders.groupBy(ACCOUNT_KEY).agg(
        stats.first_non_null(weight, row_number).alias("first_weight"),
        stats.last_non_null(weight, row_number).alias("last_weight"),
        stats.first_non_null(F.when(weight.isNotNull(), order_key), row_number).alias(
            "first_weighed_order"
        ),
        stats.argmin_label(order_key, -weight, row_number).alias("heaviest_order"),
        stats.argmin_label(order_key, weight, row_number).alias("lightest_order"),
        F.max(F.when(row_number == 3, order_key)).alias("third_order"),
        F.max(F.when(row_number == F.col("size") - 1, order_key)).alias(
            "second_last_order"
        ),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the order table, returning one row of statistics per numeric and string column."""
    string_columns = ["housebill", ACCOUNT_KEY, "service_level", "origin_station"]
    return summaries.profile(
        read_orders(spark, tables_dir, *MEASURES, *string_columns),
        MEASURES,
        string_columns,
    )


def measure_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the order measures with one row per statistic and one column per measure."""
    measure_stats = summaries.profile_numeric_columns(
        read_orders(spark, tables_dir, *MEASURES), MEASURES
    )
    all_measures = create_literal_df(
        spark, [(name,) for name in MEASURES], "column_name string"
    )
    return transpose(
        reindex(measure_stats, all_measures, n=0), "column_name", MEASURES, "statistic"
    )


def value_counts_and_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the value counts and modes of order status in each account's feed records."""
    return summaries.value_counts(
        read_table(spark, tables_dir, "diff_feed"), [ACCOUNT_KEY], "order_status"
    )


def group_transform_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each order's account mean, z-score and monthly total, for accounts with five or more non-null charges."""
    month = F.trunc(utc_date(ORDERED_AT), "month").alias("month")
    amount = F.col("charges").cast("double")
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, month, "charges"
    ).dropna(subset=[ACCOUNT_KEY])
    account_stats = orders.groupBy(ACCOUNT_KEY).agg(
        F.count(amount).alias("n"),
        F.avg(amount).alias("account_mean"),
        F.when(stats.is_non_constant(amount), F.stddev_samp(amount)).alias("deviation"),
    )
    monthly_totals = orders.groupBy(ACCOUNT_KEY, "month").agg(
        stats.total("charges").alias("total")
    )
    account_month_stats = join_lookup(
        monthly_totals, account_stats.where(F.col("n") >= 5), [ACCOUNT_KEY], "inner"
    )
    return join_lookup(
        orders,
        account_month_stats,
        [ACCOUNT_KEY, "month"],
        "inner",
        match_nulls=True,
        hot=find_hot_accounts(orders),
    ).select(
        ORDER_KEY,
        ACCOUNT_KEY,
        "account_mean",
        F.try_divide(amount - F.col("account_mean"), "deviation").alias("z_score"),
        F.when(F.isnotnull("month"), F.col("total")).alias("month_total"),
    )


def pivot_with_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot mean charges by origin station and service level, with row, column and overall means as margins."""
    orders = read_orders(
        spark, tables_dir, "origin_station", "service_level", "charges"
    )
    pivot_values = {level.lower(): level for level in SERVICE_LEVELS}
    amount = F.col("charges").cast("double")
    return pivots.pivot_table(
        orders,
        "origin_station",
        "service_level",
        pivot_values,
        amount,
        margin_column="all_levels",
    )


def crosstab_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate source system and status, as counts and as shares of the grand, system and status totals."""
    crosstab_df = pivots.crosstab(
        read_table(spark, tables_dir, "diff_feed"), "source_system", "order_status"
    )
    return crosstab_df.selectExpr(
        "source_system",
        "order_status",
        "row_count",
        "row_count / grand_total AS share_of_all",
        "row_count / index_total AS share_of_system",
        "row_count / column_total AS share_of_status",
        "index_total / grand_total AS system_margin",
        "column_total / grand_total AS status_margin",
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute covariance and Pearson and Spearman correlations between pieces, weight, volume and charges."""
    return correlation.correlation_matrix(
        read_orders(spark, tables_dir, ORDER_KEY, *MEASURES), MEASURES
    )


def kendall_rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Kendall's tau between weight and charges over all pairs of orders in each service level."""
    orders = read_orders(
        spark,
        tables_dir,
        "service_level",
        finite("weight_kg").alias("weight"),
        "charges",
    ).dropna()
    return correlation.kendall_tau(orders, ["service_level"], "weight", "charges")


def histogram_two_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orders and pieces in a 2D histogram of weight and charges, including empty bins."""
    axes = {
        "weight_bin": Axis("weight_kg", 0, 500, 20),
        "charge_bin": Axis("charges", 0, 1000, 10),
    }
    histogram_df = histogram(
        read_orders(spark, tables_dir, "weight_kg", "charges", "pieces"),
        axes,
        weight="pieces",
    )
    weight_bin_count = F.sum("row_count").over(Window.partitionBy("weight_bin"))
    return histogram_df.withColumnRenamed("weight_total", "piece_count").withColumn(
        "weight_bin_count", weight_bin_count
    )


def charge_histogram_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a histogram of charges per service level for each standard bin-count rule."""
    orders = read_orders(spark, tables_dir, "service_level", "charges").dropna()
    return fitted_histograms(
        orders, ["service_level"], "charges", list(BIN_COUNT_RULES)
    )


def weighted_group_sample(
    spark: SparkSession, tables_dir: str, *, seed: int = 42
) -> DataFrame:
    """Draw a reproducible audit sample of five orders per origin station, weighted by charges."""
    eligible_orders = (
        read_orders(spark, tables_dir, ORDER_KEY, "origin_station", "charges")
        .dropna()
        .where(F.col("charges") > 0)
    )
    sampled_orders = weighted_sample(
        eligible_orders, ["origin_station"], 5, "charges", ORDER_KEY, seed
    )
    population_sizes = eligible_orders.groupBy("origin_station").agg(
        F.count("*").alias("population")
    )
    return sampled_orders.join(population_sizes, "origin_station").select(
        "origin_station", "draw_no", "population", ORDER_KEY
    )


def stratified_order_sample(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Draw a reproducible stratified sample of exactly ``fraction`` of the orders in each service level."""
    orders = read_orders(spark, tables_dir, ORDER_KEY, "service_level")
    return stratified_sample(orders, ["service_level"], fraction, ORDER_KEY, seed)


def bootstrap_charge_intervals(
    spark: SparkSession, tables_dir: str, *, resamples: int = 100, seed: int = 42
) -> DataFrame:
    """Compute reproducible bootstrap means of charges per service level and their 95% confidence interval."""
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, "service_level", "charges"
    ).dropna()
    totals = bootstrap_totals(
        orders, ["service_level"], "charges", ORDER_KEY, resamples, seed
    )
    means = totals.withColumn("mean_charges", F.col("total") / F.col("draws")).drop(
        "total"
    )
    window = Window.partitionBy("service_level")
    ci_bounds = {
        name: F.percentile("mean_charges", q).over(window)
        for name, q in (("ci_low", 0.025), ("ci_high", 0.975))
    }
    return means.withColumnRenamed("distinct_rows", "distinct_orders").withColumns(
        ci_bounds
    )


def approx_distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct shipment files in the feed per month, per source system and overall."""
    month = F.substring_index(format_local_timestamp("arrived_at"), "-", 2)
    grains = {"month": month, "system": F.col("source_system"), "all": F.lit("all")}
    estimates = summaries.approximate_distinct(
        read_table(spark, tables_dir, "diff_feed"), "file_nbr", grains
    )
    return estimates.withColumnRenamed("estimate", "files")


def approx_capture_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate percentiles of milestone capture lag, in seconds, per status."""
    records = flatten_changes(read_table(spark, tables_dir, "milestone_changes"))
    lag_seconds = (micros_between("event_time", "created_at") / SECOND).alias(
        "lag_seconds"
    )
    capture_lags = records.where(
        ~is_null_or_empty("status_code") & F.isnotnull("event_time")
    ).select("sequence_no", "status_code", lag_seconds)
    return quantiles.approximate_quantiles(
        capture_lags.distinct(), ["status_code"], "lag_seconds", [50, 90, 99]
    )


def build_load_counter(capacity: int) -> FiniteStateCounter:
    """Count loads by next-fit bin packing: an order starts a new load if the current one would exceed ``capacity``.

    State 0 means no order fits, which applies before the first load and when a load is over capacity. Any other state
    is the remaining capacity in pieces plus one.
    """

    def transition(state: int, pieces: int | None) -> tuple[int, int]:
        size = max(pieces or 0, 0)
        return (state - size, 0) if size < state else (max(capacity + 1 - size, 0), 1)

    return FiniteStateCounter(transition, states=capacity + 2)


def group_custom_function(
    spark: SparkSession,
    tables_dir: str,
    *,
    per_row: FiniteStateCounter | Fold = build_load_counter(20),
    counter_columns: tuple[str, str] = ("pieces", "load_no"),
    per_group: Mapping[str, summaries.OrderedAggregate] = TRIMMED_MEAN,
    agg_column: str = "charges",
) -> DataFrame:
    """Apply custom functions per account: by default, pack orders into loads and compute the trimmed mean of charges.

    A fold declares its own input and output columns; for a counter, ``counter_columns`` is the (input, output) pair.
    ``per_group`` maps output names to aggregates over the sorted values of ``agg_column``.
    """
    if isinstance(per_row, Fold):
        input_columns = [
            output_column
            for output_column in per_row.input_names
            if output_column not in (ORDER_KEY, ACCOUNT_KEY, ORDERED_AT)
        ]
        row_results = per_row.per_row(
            build_account_series(read_account_orders(spark, tables_dir, *input_columns))
        ).drop(*input_columns)
    else:
        input_column, output_column = counter_columns
        row_results = run_state_machine(
            build_account_series(read_account_orders(spark, tables_dir, input_column)),
            output_column,
            F.col(input_column),
            per_row,
        ).drop(input_column)
    orders = read_account_orders(spark, tables_dir, agg_column)
    group_results = summaries.aggregate_sorted(
        orders, [ACCOUNT_KEY], agg_column, ORDER_KEY, **per_group
    )
    return join_lookup(
        row_results.drop(ORDERED_AT),
        group_results,
        [ACCOUNT_KEY],
        hot=find_hot_accounts(orders),
    )


def account_credit_ledger(
    spark: SparkSession,
    tables_dir: str,
    *,
    per_row: Fold = refilling_credit(limit=1000, refill_per_day=25),
    per_group: Fold = longest_positive_run("shortfall", ORDER_KEY),
) -> DataFrame:
    """Track a refilling credit balance across each account's orders and summarize the orders with a shortfall.

    Both folds can be overridden. ``per_group`` may read the output columns of ``per_row``.
    """
    header_columns = (
        read_table(spark, tables_dir, "shipment_header")
        .drop(ORDER_KEY, ACCOUNT_KEY, ORDERED_AT)
        .columns
    )
    input_columns = [
        name
        for name in header_columns
        if name in per_row.input_names + per_group.input_names
    ]
    orders = read_account_orders(spark, tables_dir, *input_columns)
    row_results = materialize_if_large(per_row.per_row(build_account_series(orders)))
    group_results = per_group.per_group(build_account_series(row_results))
    return join_lookup(
        row_results.drop(ORDERED_AT, *input_columns),
        group_results,
        [ACCOUNT_KEY],
        hot=find_hot_accounts(orders),
    )
