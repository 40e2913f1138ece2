"""Reshape DataFrames: pivot, unpivot, encode, explode and flatten."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwire.functions.columns import ColumnOrName, as_column


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    var_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``values`` to long format, with one row per input row and non-null value."""
    wide_df = df.select(
        *id_cols, *(column.alias(label) for label, column in values.items())
    )
    return wide_df.unpivot(list(id_cols), list(values), var_col, value_col).where(
        F.isnotnull(value_col)
    )


def wide_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    prefixes: Sequence[str],
    suffixes: Mapping[str, str],
    label_col: str,
) -> DataFrame:
    """Unpivot ``<prefix><suffix>`` columns to one row per prefix; ``suffixes`` maps each suffix to an output column.

    Missing columns are treated as null. Output rows whose values are all null are dropped.
    """

    def col_or_null(column: str) -> Column:
        return F.col(column) if column in df.columns else F.lit(None)

    structs = [
        F.struct(
            F.lit(prefix).alias(label_col),
            *(
                col_or_null(prefix + suffix).alias(name)
                for suffix, name in suffixes.items()
            ),
        )
        for prefix in prefixes
    ]
    return df.select(*id_cols, F.inline(F.array(*structs))).dropna(
        how="all", subset=list(suffixes.values())
    )


def unstack(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    levels: Sequence[str],
    value: Column,
    order: str,
) -> DataFrame:
    """Pivot to one row per key and one column per level, taking the first ``value`` by ``order``.

    ``ambiguous`` is true if any level has more than one row for the key.
    """
    level_filters = {level: F.col(pivot_col) == level for level in levels}
    first_values = (
        F.min_by(value, F.when(cond, F.col(order))).alias(level)
        for level, cond in level_filters.items()
    )
    ambiguous = (
        F.array_max(F.array(*(F.count_if(cond) for cond in level_filters.values()))) > 1
    )
    return (
        df.where(F.col(pivot_col).isin(list(levels)))
        .groupBy(*keys)
        .agg(*first_values, ambiguous.alias("ambiguous"))
    )


def transpose(
    df: DataFrame, label_col: str, labels: Sequence[str], var_col: str
) -> DataFrame:
    """Transpose the rows with the given unique ``labels`` into columns; ``var_col`` holds the original column names.

    Passing the labels explicitly keeps the plan lazy; Spark's own ``transpose`` collects the table to find them.
    """
    long_df = df.unpivot(
        [label_col],
        [column for column in df.columns if column != label_col],
        var_col,
        "_cell",
    )
    columns = (
        F.any_value(F.when(F.col(label_col) == label, F.col("_cell")), True).alias(
            label
        )
        for label in labels
    )
    return long_df.groupBy(var_col).agg(*columns)


def multi_hot_encode(
    array_col: Column, categories: Mapping[str, str]
) -> dict[str, Column]:
    """Return a 0/1 column per category indicating whether ``array_col`` contains it.

    ``categories`` maps output column names to category values. A null array encodes as all zeros.
    """
    return {
        name: F.array_contains(array_col, value).eqNullSafe(True).cast("int")
        for name, value in categories.items()
    }


def category_code(value: ColumnOrName, categories: Sequence) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or -1 for null and unknown values."""
    return (
        F.coalesce(
            F.array_position(F.lit(list(categories)), as_column(value)), F.lit(0)
        )
        - 1
    ).cast("int")


def explode_array(
    df: DataFrame, array_col: str, pos_col: str, element_col: str
) -> DataFrame:
    """Explode an array with zero-based positions. Rows with a null or empty array are kept with position -1."""
    other_cols = [name for name in df.columns if name != array_col]
    return df.select(
        *other_cols, F.posexplode_outer(array_col).alias(pos_col, element_col)
    ).fillna(-1, [pos_col])


def repeat_rows(
    df: DataFrame, count_col: str, pos_col: str, run_length: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0.

    Copies are generated in batches of ``run_length`` to bound the array size for large counts.
    """
    last_pos = F.col(count_col) - 1
    runs_df = df.where(F.col(count_col) > 0).withColumn(
        "_run", F.explode(F.sequence(F.lit(0), last_pos, F.lit(run_length)))
    )
    run_end = F.col("_run") + F.least(last_pos - F.col("_run"), F.lit(run_length - 1))
    return runs_df.withColumn(pos_col, F.explode(F.sequence("_run", run_end))).drop(
        "_run"
    )


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each key's values into a sorted array. Duplicates are shuffled as counts and expanded at the end."""
    counts_df = df.groupBy(*keys, value_col).count()
    runs = F.sort_array(F.collect_list(F.struct(value_col, "count")))
    expanded = F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run[value_col], run["count"].cast("int"))
        )
    )
    return counts_df.groupBy(*keys).agg(expanded.alias(value_col))


def flatten_structs(
    df: DataFrame, separator: str = "_", max_level: int | None = None
) -> DataFrame:
    """Flatten nested structs up to ``max_level`` levels deep, naming each leaf column after its field path."""

    def iter_leaves(
        column: Column, name: str, data_type: object, level: int
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType) and level != max_level:
            for field in data_type:
                yield from iter_leaves(
                    column[field.name],
                    f"{name}{separator}{field.name}",
                    field.dataType,
                    level + 1,
                )
        else:
            yield column.alias(name)

    return df.select(
        *(
            leaf
            for f in df.schema
            for leaf in iter_leaves(F.col(f"`{f.name}`"), f.name, f.dataType, 0)
        )
    )


def flatten_records(
    df: DataFrame, record_path: str, pos_col: str, parent_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Explode and flatten the array of structs at ``record_path``, repeating ``parent_cols`` on each row.

    The struct fields become columns named ``record_<path>``.
    """
    return flatten_structs(
        df.select(*parent_cols, F.posexplode(record_path).alias(pos_col, "record"))
    )
