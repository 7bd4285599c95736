"""Row numbers, ranks and medians that avoid processing a whole table or group in a single task.

A window function sorts each window partition in one task. These operators use range partitioning
instead, so a large group spans many tasks, and then work with positions in the global sort order.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, monotonically_increasing_id

from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by ``order_by``, which must not have ties.

    The sorted rows are materialized, so the numbers are stable across reads.
    Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "sorted"
    )
    partition_expr = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(
        materialized_df.groupBy(expr(partition_expr)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return materialized_df.withColumn(
        output_col, expr(f"{offset_expr} + {output_col} % {2**_ROW_BITS}")
    )


def with_surrogate_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique, unordered numeric ID, which is a cheaper join key than a string for iterative algorithms."""
    return materialize(
        df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the per-group limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    row_key: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add ``first_rank`` and ``last_rank``, the 1-based range of positions a row and its ties occupy in their group.

    Rows are ranked by ``value`` ascending, and ``row_key`` must be unique within a group.
    ``aggregates`` are computed per group and added to each of its rows.
    """
    numbered = with_row_number(
        df.withColumn("_value", value), [*group_by, "_value", *row_key]
    )
    ties = numbered.groupBy(*group_by, "_value").agg(
        F.min("position").alias("_from"), F.max("position").alias("_to")
    )
    group_stats = numbered.groupBy(*group_by).agg(
        (F.min("position") - 1).alias("_before"), *_alias_columns(aggregates)
    )
    ranks = lookup(
        ties,
        group_stats,
        group_by,
        "inner",
        match_nulls=True,
        hot=find_hot_keys(numbered, group_by),
    ).selectExpr(
        *group_by,
        "_value",
        "_from - _before AS first_rank",
        "_to - _before AS last_rank",
        *aggregates,
    )
    return salted_lookup(
        numbered, ranks, [*group_by, "_value"], "inner", match_nulls=True
    ).drop("_value", "position")


def exact_median(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    row_key: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each group's ``aggregates`` and exact ``median``, averaging the two middle values for an even count."""
    numbered = with_row_number(df, [*group_by, value_col, *row_key])
    group_stats = numbered.groupBy(*group_by).agg(
        (F.min("position") + F.max("position")).alias("_ends"),
        *_alias_columns(aggregates),
    )
    middle_positions = group_stats.selectExpr(
        "*", "explode(array(_ends DIV 2, (_ends + 1) DIV 2)) AS position"
    )
    middle_values = middle_positions.join(
        numbered.select("position", value_col), "position"
    )
    return middle_values.groupBy(*group_by, *aggregates).agg(
        avg(value_col).alias("median")
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
