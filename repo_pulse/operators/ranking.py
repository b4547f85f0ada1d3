"""Exact order statistics over groups of any size.

Sorting a group in a window moves all of its rows to a single task. These operators first build a
histogram of the values, which benefits from partial aggregation, and sort only the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, substring

from repo_pulse.operators.frames import explode_literals

# Length of the name prefix used to split members of equal weight into blocks for ranking.
BLOCK_CHARACTERS = 4


def count_covering_members(
    members_df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Count the fewest members needed to cover each given percentage of a group's total weight.

    ``members_df`` has one row per member, with a count in ``weight_col``. Counts that sum to n
    have at most sqrt(2n) distinct values, which bounds the window size. Integer arithmetic
    avoids rounding errors when a threshold is met exactly.

    Returns one row per threshold for each group with nonzero weight: the grouping columns,
    ``threshold_pct``, ``total_weight``, ``total_members`` and ``members_needed``.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError("give at least one threshold, each between 1 and 100 percent")
    histogram_df = members_df.groupBy(*group_cols, col(weight_col).alias("level")).agg(
        count("*").alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("level"))
    level_weight = expr("level * size")
    size = col("size")
    histogram_df = histogram_df.withColumns(
        {
            "total_weight": F.sum(level_weight).over(group_window),
            "total_members": F.sum(size).over(group_window),
            "weight_above": F.sum(level_weight).over(cumulative_window) - level_weight,
            "members_above": F.sum(size).over(cumulative_window) - size,
        }
    )
    # ``lacking`` is the weight still needed after all higher levels, scaled by 100.
    return (
        histogram_df.withColumn(
            "threshold_pct", explode_literals(sorted(set(percents)))
        )
        .withColumn(
            "lacking", expr("threshold_pct * total_weight - 100 * weight_above")
        )
        .filter("lacking > 0 AND lacking <= 100 * level * size")
        .selectExpr(
            *group_cols,
            "threshold_pct",
            "total_weight",
            "total_members",
            "members_above + (lacking - 1) div (100 * level) + 1 AS members_needed",
        )
    )


def rank_covering_members(
    members_df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    weight_col: str,
    percent: int,
) -> DataFrame:
    """Return the members ``count_covering_members`` counts, with ``rank`` and ``running_share``.

    Members are ranked by descending weight, then lexicographically by name; no column may be null.
    Consecutive members are grouped into blocks. A member's rank is the total size of all preceding
    blocks plus its row number within its own block, so no task sorts more than one block.
    """
    members_df = members_df.withColumn(
        "block", substring(member_col, 1, BLOCK_CHARACTERS)
    )
    block_keys = [*group_cols, weight_col, "block"]
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc(weight_col), "block")
    block_weight = expr(f"{weight_col} * size")
    size = col("size")
    offsets_df = (
        members_df.groupBy(*block_keys)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "total": F.sum(block_weight).over(group_window),
                "weight_above": F.sum(block_weight).over(cumulative_window)
                - block_weight,
                "members_above": F.sum(size).over(cumulative_window) - size,
            }
        )
        .filter(f"100 * weight_above < {percent} * total")
    )
    return (
        members_df.join(offsets_df, block_keys)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*block_keys).orderBy(member_col)),
        )
        .filter(
            f"100 * (weight_above + (place - 1) * {weight_col}) < {percent} * total"
        )
        .selectExpr(
            *group_cols,
            member_col,
            weight_col,
            "members_above + place AS rank",
            f"(weight_above + place * {weight_col}) / total AS running_share",
        )
    )


def with_positions(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the total and cumulative counts that ``exact_percentile`` needs to a histogram.

    The histogram's ``size`` column must hold the frequency of each value.
    """
    window = Window.partitionBy(*group_cols)
    return histogram_df.withColumns(
        {
            "total": F.sum("size").over(window),
            "position": F.sum("size").over(window.orderBy(value_col)),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``with_positions``.

    The result is the value at position ceil(n * percent / 100).
    """
    return expr(f"min(if(100 * position >= {percent} * total, {value_col}, NULL))")
