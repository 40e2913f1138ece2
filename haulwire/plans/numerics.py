"""Element-wise arithmetic, arrays, matrices and least-squares models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions import arrays, numbers
from haulwire.functions.clock import (
    HOUR,
    micros_between,
    utc_date,
    utc_timestamp_literal,
)
from haulwire.milestones.reports import status_transitions
from haulwire.operators import matrices, regression
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.multivariate import correlation_factors, mahalanobis
from haulwire.plans.orders import (
    ACCOUNT_KEY,
    MEASURES,
    ORDER_KEY,
    ORDERED_AT,
    SERVICE_LEVELS,
    read_account_orders,
    read_orders,
)
from haulwire.sources.storage import materialize
from haulwire.sources.tables import read_table

EMBEDDING_WIDTH = 64
# Air freight chargeable weight per cubic metre.
VOLUMETRIC_KG_PER_M3 = 167


def elementwise_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute density, chargeable weight and other arithmetic per order, handling zeros and missing values."""
    weight = numbers.nan_to_null("weight_kg")
    volume = numbers.nan_to_null("volume_m3")
    return read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        numbers.divide(weight, volume).alias("density"),
        numbers.floor_divide("charges", 100).alias("hundreds"),
        numbers.modulo("charges", 100).cast("decimal(12,2)").alias("remainder"),
        F.bround("charges").cast("bigint").alias("rounded"),
        numbers.truncate("charges").cast("bigint").alias("truncated"),
        F.log1p(weight).alias("log_weight"),
        F.cbrt(volume).alias("edge_m"),
        numbers.strict_max(weight, volume * VOLUMETRIC_KG_PER_M3).alias("strict_max"),
        F.greatest(weight, volume * VOLUMETRIC_KG_PER_M3).alias("lenient_max"),
        numbers.gcd("pieces", 12).cast("int").alias("pieces_gcd"),
        F.col("pieces").bitwiseXOR(5).alias("pieces_xor"),
        numbers.to_base("pieces", 2).alias("pieces_binary"),
    )


def array_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder, trim, pad, search and reduce each order's array of finite piece weights."""
    weights = F.col("weights")
    orders = read_orders(spark, tables_dir, ORDER_KEY, "piece_weights").dropna()
    return orders.withColumn("weights", arrays.filter_finite("piece_weights")).select(
        ORDER_KEY,
        F.reverse(weights).alias("flipped"),
        arrays.sort_positions(weights).alias("sort_positions"),
        arrays.trim_zeros(weights).alias("trimmed"),
        arrays.nonzero_positions(weights).alias("nonzero_positions"),
        arrays.pad_array(weights, 2, 2).alias("padded"),
        arrays.adjacent_differences(weights).alias("neighbour_steps"),
        arrays.norm(weights).alias("norm"),
        arrays.dot_product(
            weights, F.transform(weights, lambda _, index: index + 1)
        ).alias("ramp_dot"),
        F.forall(weights, lambda weight: weight > 0).alias("all_positive"),
    )


def pallet_weight_layout(
    spark: SparkSession, tables_dir: str, *, per_pallet: int = 4
) -> DataFrame:
    """Reshape each order's piece weights by pallet (four pieces by default) and by tier, with the cumulative load."""
    weights = F.col("weights")
    orders = read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        arrays.filter_finite("piece_weights").alias("weights"),
    )
    return orders.withColumn(
        "pallets", arrays.reshape_rows(weights, per_pallet)
    ).select(
        ORDER_KEY,
        "pallets",
        arrays.transpose_rows("pallets").alias("tiers"),
        arrays.cumulative_sum(F.transform("pallets", arrays.array_total)).alias(
            "loaded_kg"
        ),
        arrays.delete_at(weights, F.slice(arrays.sort_positions(weights), 1, 1)).alias(
            "without_lightest"
        ),
        arrays.evenly_spaced_values(
            F.array_min(weights), F.array_max(weights), 5
        ).alias("weight_class_edges"),
    )


def account_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each account's orders by weekday as a dense, zero-filled array from Monday to Sunday."""
    entries = read_account_orders(spark, tables_dir).select(
        ACCOUNT_KEY, F.weekday(utc_date(ORDERED_AT)), F.lit(1)
    )
    return matrices.from_coordinates(
        entries.toDF(ACCOUNT_KEY, "weekday", "orders"), 7, "orders_by_weekday"
    )


def status_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute three-step status transition probabilities from the observed transition matrix."""
    transitions = status_transitions(read_table(spark, tables_dir, "milestone_changes"))
    transition_matrix = materialize(
        transitions.select("from_status", "to_status", "share")
    )
    return matrices.einsum(
        "ij,jk,kl->il", transition_matrix, transition_matrix, transition_matrix
    ).toDF("from_status", "to_status", "chance")


def station_measure_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rank, determinant and eigenvalues of the order measures' correlation matrix per origin station."""
    orders = read_orders(spark, tables_dir, "origin_station", *MEASURES).dropna()
    return correlation_factors(orders, ["origin_station"], MEASURES).drop(
        "means", "deviations", "inverse"
    )


def unusual_order_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each order by Mahalanobis distance over pieces, weight, volume and charges within its origin station."""
    group_cols = ["origin_station"]
    orders = read_orders(spark, tables_dir, ORDER_KEY, *group_cols, *MEASURES)
    hot_stations = find_hot_keys(orders, group_cols, spread_by=ORDER_KEY)
    orders_with_stats = join_lookup(
        orders,
        correlation_factors(orders, group_cols, MEASURES),
        group_cols,
        hot=hot_stations,
    )
    return orders_with_stats.select(
        ORDER_KEY, *group_cols, mahalanobis(MEASURES).alias("distance")
    )


def sparse_matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute account-destination affinity: account-origin order counts times origin-destination piece totals."""
    orders = read_orders(
        spark, tables_dir, ACCOUNT_KEY, "origin_station", "dest_station", "pieces"
    )
    order_counts = (
        orders.select(ACCOUNT_KEY, "origin_station")
        .dropna()
        .groupBy(ACCOUNT_KEY, "origin_station")
        .count()
    )
    lane_pieces = (
        orders.drop(ACCOUNT_KEY)
        .dropna()
        .groupBy("origin_station", "dest_station")
        .sum("pieces")
    )
    return matrices.sparse_product(
        order_counts.withColumnRenamed("count", "cell_value"), lane_pieces
    )


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the upper triangle of the embeddings' Gram matrix (inner products between columns)."""
    return matrices.gram_triangle(_read_embeddings(spark, tables_dir), EMBEDDING_WIDTH)


def top_singular_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the top five singular vectors of the embedding matrix and their singular values."""
    return matrices.singular_vectors(
        _read_embeddings(spark, tables_dir), EMBEDDING_WIDTH, count=5
    )


def charge_polynomial_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit charges as a quadratic function of weight per service level and return each order's fitted charges."""
    group_cols = ["service_level"]
    weight = numbers.finite("weight_kg").alias("weight")
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, *group_cols, weight, "charges"
    ).dropna(subset=[*group_cols, "weight"])
    models = regression.fit_polynomials(
        orders, group_cols, "weight", "charges", degree=2
    )
    fitted = regression.evaluate_polynomial(F.col("polynomial"), F.col("weight")).alias(
        "fitted_charges"
    )
    orders_with_model = join_lookup(
        orders,
        models,
        group_cols,
        "inner",
        hot=find_hot_keys(orders, group_cols, spread_by=ORDER_KEY),
    )
    return orders_with_model.select(ORDER_KEY, *group_cols, fitted, "training_rows")


def transit_time_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict transit hours from size and service level with a linear model trained on orders before October 2024."""
    hours = micros_between(ORDERED_AT, "delivered_at") / HOUR
    derived_cols = numbers.finite("weight_kg").alias("weight"), F.when(
        hours > 0, hours
    ).alias("actual_hours")
    orders = (
        read_orders(
            spark,
            tables_dir,
            ORDER_KEY,
            ORDERED_AT,
            "service_level",
            "pieces",
            *derived_cols,
        )
        .dropna(subset=[ORDERED_AT, "pieces", "weight"])
        .where(F.col("service_level").isin(*SERVICE_LEVELS))
        .withColumn(
            "is_training",
            F.isnotnull("actual_hours")
            & (F.col(ORDERED_AT) < utc_timestamp_literal("2024-10-01 00:00:00")),
        )
    )
    features = [
        F.col("pieces"),
        F.col("weight"),
        *(F.col("service_level") == level for level in SERVICE_LEVELS),
    ]
    coefficients = regression.fit_linear(
        orders.where("is_training"), features, F.col("actual_hours")
    )
    predicted = regression.predict_linear(features, coefficients).alias(
        "predicted_hours"
    )
    return orders.select(ORDER_KEY, "is_training", "actual_hours", predicted)


def _read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrices.dense_rows(
        read_table(spark, tables_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
