"""Maintain the latest snapshot of each record as raw rows arrive, without storing payloads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, unix_micros

from repo_pulse.operators.frames import cached, bloom_prefilter
from repo_pulse.operators.snapshots import get_latest_snapshots
from repo_pulse.sources.tables import Feed
from repo_pulse.sources.versioned import VersionedTable

ORDER_KEYS = ("loaded_at", "updated_at", "digest", "repo_id")


@dataclass(frozen=True)
class CurrentRecords:
    """A table of the latest snapshot per key, storing only ``columns`` and ``ORDER_KEYS``.

    Payloads only break ties between different snapshots with the same ``loaded_at`` and
    ``updated_at``. If these arrive in different batches, payloads are reread from the raw table.

    Attributes:
        snapshots: Takes a function that reads a raw table by name and returns typed snapshots.
    """

    feed: Feed
    snapshots: Callable[[Callable[[str], DataFrame]], DataFrame]
    table: VersionedTable
    columns: Sequence[str]

    def stream(self) -> DataFrame:
        """Return the snapshots as a streaming DataFrame."""
        return self.snapshots(self.feed.stream)

    def take(self, batch_df: DataFrame, label: str) -> None:
        """Idempotently upsert a micro-batch of ``stream``, reading only the affected buckets."""
        if self.table.ends_with(label):
            return
        with cached(
            self._last(batch_df.withColumn("digest", md5("data")))
        ) as incoming_df:
            if not self.table.exists():
                self.table.upsert(incoming_df, label)
                return
            existing_df = self.table.read(
                near=incoming_df,
                pick=lambda df: df.join(incoming_df, self.table.key, "semi"),
            )
            with cached(
                self._contenders(incoming_df.unionByName(existing_df))
            ) as candidates_df:
                self.table.upsert(self._winners(candidates_df), label)

    def _last(self, snapshots_df: DataFrame) -> DataFrame:
        columns = list(dict.fromkeys([*self.columns, *ORDER_KEYS]))
        return get_latest_snapshots(snapshots_df, self.table.key, columns)

    def _contenders(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.table.key)
        rank = F.rank().over(window.orderBy(desc("loaded_at"), desc("updated_at")))
        is_tied = ~F.min("digest").over(window).eqNullSafe(F.max("digest").over(window))
        return (
            df.withColumn("place", rank)
            .filter("place = 1")
            .withColumn("is_tied", is_tied)
        )

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        tied_df = candidates_df.filter("is_tied").select(
            "record_id", "loaded_at", "digest"
        )
        untied_df = self._last(
            candidates_df.filter("NOT is_tied").withColumn("data", col("digest"))
        )
        load_micros = unix_micros("loaded_at")
        start, end = tied_df.agg(F.min(load_micros), F.max(load_micros)).first()
        if start is None:
            return untied_df
        time_filter = (
            f"loaded_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )

        def read_tied_rows(table_name: str) -> DataFrame:
            # A few ties can span all loads. Prefilter to avoid parsing or shuffling other payloads.
            raw_df = self.feed.table(table_name).filter(time_filter)
            return bloom_prefilter(raw_df, tied_df, ["record_id", "loaded_at"])

        reread_df = self.snapshots(read_tied_rows).withColumn("digest", md5("data"))
        return untied_df.unionByName(
            self._last(reread_df.join(tied_df, tied_df.columns, "semi"))
        )
