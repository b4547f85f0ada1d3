"""Small helpers for combining and reusing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from repo_pulse.entities import Entity

# Bloom filter size in 64-bit words. The false positive rate is about 1% with a million keys.
BLOOM_FILTER_WORDS = 2**18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading column that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def union_by_entity(dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union one DataFrame per entity, storing the entity name in the ``entity`` column."""
    return union_with_source("entity", {entity.name: df for entity, df in dfs.items()})


def explode_literals(values: Iterable) -> Column:
    """Return a generator column that repeats each row once per value in a short literal list."""
    return explode(lit(list(values)))


def fill_missing_rows(
    rows: DataFrame, keys: Sequence[str], category_col: str, categories: Sequence[str]
) -> DataFrame:
    """Return one row per key and category, with null measures for missing combinations.

    ``categories`` should be short, and ``rows`` must have at most one row per key and category.
    A row whose ``category_col`` is null only ensures that its key appears in the output.
    """
    measures = ", ".join(
        name for name in rows.columns if name not in (*keys, category_col)
    )
    map_entries = (
        f"'{name}', max(if({category_col} = '{name}', struct({measures}), NULL))"
        for name in categories
    )
    return (
        rows.groupBy(*keys)
        .agg(expr(f"map({', '.join(map_entries)}) AS found"))
        .selectExpr(*keys, f"explode(found) AS ({category_col}, measures)")
        .selectExpr(*keys, category_col, "measures.*")
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``totals``, aggregated by ``on``, to rows that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of an aggregate already partitioned by the join key. Rebalancing
    the aggregate, the smaller side, re-enables the skew join optimisation.
    """
    return rows.join(totals.hint("rebalance"), on, how)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep ``rows`` whose key is in ``keys_df``, plus false positives for an exact join to remove.

    ``rows`` is not shuffled: the keys are broadcast as a Bloom filter, whose size is bounded
    regardless of the number of keys. The columns in ``on`` must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits")
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
