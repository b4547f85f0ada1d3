"""Window operators that compare each row with the previous row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, last, row_number, when


def monthly_change(value_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return the change in ``value_col`` from the series' previous row, skipping missing months.

    A series has one row per ``month``, so the number of months bounds the window size.
    """
    return col(value_col) - lag(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("month")
    )


def with_previous(
    df: DataFrame,
    key_col: str,
    order_col: str,
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``lag(value_col)`` per key as ``output_col``, spreading each key across multiple tasks.

    ``bucket`` splits a key's rows into contiguous ranges, so it must be non-decreasing in
    ``order_col``. Buckets are processed independently. Only the first row of each, which carries
    the bucket's last value, is shuffled into a shared window to compute the lag across bucket
    boundaries. ``order_col`` must be unique within a key.
    """
    bucket_window = Window.partitionBy(key_col, "_stretch").orderBy(order_col)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed_df = df.withColumn("_stretch", bucket).withColumns(
        {
            "_opens": row_number().over(bucket_window) == 1,
            "_before": lag(value_col).over(bucket_window),
            "_closing": last(value_col).over(full_window),
        }
    )
    # The first rows of a key's buckets share one window. Other rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        key_col, expr("if(_opens, NULL, _stretch)")
    ).orderBy(order_col)
    previous = when(col("_opens"), lag("_closing").over(boundary_window)).otherwise(
        col("_before")
    )
    return bucketed_df.select(*df.columns, previous.alias(output_col))
