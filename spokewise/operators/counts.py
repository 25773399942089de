"""Helpers for building and transforming trip count tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_trips(trips: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Group by `keys` and return the row count as `trips`, plus any named aggregates."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return trips.groupBy(*keys).agg(F.count("*").alias("trips"), *agg_exprs)


def roll_up_counts(
    counts: DataFrame, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Sum finer-grained `trips` counts by `keys` and compute any named aggregates."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return counts.groupBy(*keys).agg(F.sum("trips").alias("trips"), *agg_exprs)


def sum_trips_over(*keys: Column | str) -> Column:
    """Sum `trips` over a window partitioned by `keys`."""
    return F.sum("trips").over(Window.partitionBy(*keys))


def global_aggregate(counts: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole count table as a scalar subquery column."""
    # The filter is always true, but it stops Spark from pruning `trips` from the subquery. Its
    # shuffle then matches the outer query's and is reused, so the trips are scanned only once.
    return counts.filter(F.col("trips") > 0).agg(agg_expr).scalar()


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based `position`."""
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def fill_missing_codes(
    df: DataFrame, code_col: str, codes: Sequence, within: Sequence[str] = ()
) -> DataFrame:
    """Return exactly one row per group for each of `codes`, with null values for missing codes.

    `df` must have at most one row per group and code. Rows with other codes are dropped, but their
    groups still appear in the output. Without `within` there is one group, even if `df` is empty.
    """
    value_cols = [
        name for name in df.columns if name != code_col and name not in within
    ]
    expected_codes = F.lit(list(codes))
    map_entry = F.when(
        F.array_contains(expected_codes, F.col(code_col)),
        F.struct(code_col, F.struct(*value_cols)),
    )
    groups = df.groupBy(*within).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("found")
    )
    exploded = groups.withColumn(code_col, F.explode(expected_codes))
    matched_values = F.try_element_at("found", F.col(code_col))
    return exploded.select(
        *within, code_col, *(matched_values[name].alias(name) for name in value_cols)
    )
