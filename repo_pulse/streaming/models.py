"""Models maintained incrementally from streams of raw rows.

A state table tracks the current snapshot of each record. It stores no payloads and is partitioned
into buckets, so each micro-batch reads only the buckets it affects. Choose ``num_buckets`` when a
job first starts, aiming for a few hundred megabytes per bucket.

Jobs that need retractions first upsert the batch into a table of records, then derive their
result from that table's before and after rows, which stay the same across retries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct

from repo_pulse.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity
from repo_pulse.functions.payload import time, with_fields
from repo_pulse.functions.periods import period_start, utc_date
from repo_pulse.models import history, intermediate, marts, staging
from repo_pulse.models.catalog import STAGING_MODELS
from repo_pulse.operators.frames import cached, join_totals, union_all
from repo_pulse.settings import Settings
from repo_pulse.sources.storage import Location
from repo_pulse.sources.tables import Feed
from repo_pulse.sources.versioned import VersionedTable
from repo_pulse.streaming.records import CurrentRecords
from repo_pulse.streaming.runner import StreamJob, upsert_once

DEFAULT_BUCKETS = 8


def build_staging_job(
    feed: Feed, entity: Entity, folder: Location, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Build an entity's staging job. A late-arriving older snapshot never replaces a newer one."""
    model = STAGING_MODELS[entity]
    table = VersionedTable(folder / model.name, ["record_id"], num_buckets)
    current_records = CurrentRecords(
        feed,
        lambda read: staging.snapshots(read(entity.table), entity),
        table,
        model.columns,
    )
    return StreamJob(
        current_records.stream(),
        folder,
        current_records.take,
        lambda: table.read().select(*model.columns),
    )


def commit_daily_counts(raw_commits_df: DataFrame, folder: Location) -> StreamJob:
    """Build a job that counts distinct commits per repository and UTC commit date."""
    daily_key = ["repo_id", "commit_date"]
    commits_df = (
        with_fields(raw_commits_df, {"committed_at": time(COMMITS.date_path)})
        .filter("committed_at IS NOT NULL")
        .select("record_id", "repo_id", "committed_at")
        .withColumn("commit_date", utc_date("committed_at"))
    )
    # Deduplicate for the count only: duplicates may have different timestamps that affect min/max.
    distinct_commits_df = commits_df.select(*daily_key, "record_id").distinct()
    counts_df = (
        union_all([distinct_commits_df, commits_df.drop("record_id")])
        .groupBy(*daily_key)
        .agg(
            count("record_id").alias("commit_count"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("last_commit_at"),
        )
    )
    table = VersionedTable(folder / "commit_daily_counts", daily_key)
    return StreamJob(counts_df, folder, partial(upsert_once, table), table.read)


def issues_monthly(
    feed: Feed, folder: Location, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Build a job that counts opened and closed issues per repository and month.

    Includes the current partial month. A new snapshot retracts the issue's previous counts.
    """
    monthly_key = ["repo_id", "month"]
    issues_table = VersionedTable(folder / "counted_issues", ["record_id"], num_buckets)
    monthly_table = VersionedTable(folder / "issues_monthly", monthly_key, num_buckets)

    def build_deltas(issues_df: DataFrame, sign: int) -> DataFrame:
        return intermediate.build_issue_events(issues_df).select(
            "repo_id",
            period_start("event_at", "month").alias("month"),
            expr(f"if(is_opening, {sign}, 0) AS opened_count"),
            expr(f"if(is_opening, 0, {sign}) AS closed_count"),
            lit(True).alias("is_touched"),
        )

    def compute_totals(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        deltas_df = build_deltas(updates_df, 1).union(
            build_deltas(previous_df.join(updates_df, "record_id", "left_semi"), -1)
        )
        measures = intermediate.build_closing_measures(
            F.sum("opened_count"), F.sum("closed_count")
        )
        return (
            union_all(
                [deltas_df, monthly_table.read(near=deltas_df)]
                if monthly_table.exists()
                else [deltas_df]
            )
            .groupBy(*monthly_key)
            .agg(*measures, bool_or("is_touched").alias("is_touched"))
            .filter("is_touched")
            .drop("is_touched")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        current_records.take(batch_df, label)
        totals_df = compute_totals(*issues_table.read_upsert(label))
        upsert_once(
            monthly_table,
            totals_df,
            label,
            delete_where="opened_count = 0 AND closed_count = 0",
        )

    time_columns = ["created_at", "closed_at"]
    current_records = CurrentRecords(
        feed,
        lambda read: staging.snapshots(read(ISSUES.table), ISSUES),
        issues_table,
        time_columns,
    )
    return StreamJob(
        current_records.stream(), folder, process_batch, monthly_table.read
    )


def build_contributors_job(
    feed: Feed, folder: Location, settings: Settings, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Build a job that maintains the contributor dimension from commit and pull request streams.

    Earliest timestamps and latest logins cannot be retracted incrementally. Instead, accounts
    currently or previously linked to a batch's new or changed contributions are recomputed from
    all their contributions, which are also stored by account for this lookup.
    """
    record_key = ["record_id", "entity"]
    attribution_key = ["author_id", "record_id", "entity"]
    columns = ["author_login", "is_bot", "contributed_at"]
    by_record = VersionedTable(folder / "contributions", record_key, num_buckets)
    by_account = VersionedTable(
        folder / "contributions_by_account", attribution_key, num_buckets
    )
    dimension_table = VersionedTable(folder / "dim_contributors", ["author_id"])

    def read_snapshots(read: Callable[[str], DataFrame]) -> DataFrame:
        snapshot_dfs = (
            staging.snapshots(read(entity.table), entity)
            for entity in (COMMITS, PULL_REQUESTS)
        )
        return intermediate.contributions(
            *snapshot_dfs, extra=["loaded_at", "updated_at", "data"]
        )

    def diff_contributions(replaced_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        contribution = struct("author_id", *columns)
        previous_df = replaced_df.select(*record_key, contribution.alias("was"))
        changed_df = updates_df.join(previous_df, record_key, "left").filter(
            ~contribution.eqNullSafe(col("was"))
        )
        stack_expr = (
            "stack(2, author_id, 'given', nullif(was.author_id, author_id), 'lost')"
        )
        attributions_df = changed_df.selectExpr(
            *record_key, *columns, f"{stack_expr} AS (author_id, change)"
        )
        return attributions_df.filter("author_id IS NOT NULL").select(
            *attribution_key, *columns, "change"
        )

    def recompute_accounts(author_ids_df: DataFrame) -> DataFrame:
        contributions_df = by_account.read(
            near=author_ids_df,
            pick=lambda df: join_totals(df, author_ids_df, "author_id", "semi"),
        )
        # An account with no remaining contributions still needs a row so the upsert can delete it.
        combined_df = union_all([contributions_df, author_ids_df])
        return intermediate.accounts(
            combined_df, count("record_id").alias("contributions")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        current_records.take(batch_df, label)
        with cached(
            diff_contributions(*by_record.read_upsert(label, only_replaced=True))
        ) as changes_df:
            upsert_once(by_account, changes_df, label, delete_where="change = 'lost'")
            accounts_df = recompute_accounts(changes_df.select("author_id").distinct())
            upsert_once(
                dimension_table, accounts_df, label, delete_where="contributions = 0"
            )

    def read_result() -> DataFrame:
        # Compute the active flag at read time, because it can expire without any new data.
        return marts.with_active_flag(
            dimension_table.read().drop("contributions"), settings
        )

    current_records = CurrentRecords(
        feed, read_snapshots, by_record, ["author_id", *columns]
    )
    return StreamJob(current_records.stream(), folder, process_batch, read_result)


def build_pull_request_transitions_job(
    feed: Feed, folder: Location, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Build a job that tracks pull request transitions between draft, open, closed and merged.

    A late-arriving snapshot can fall between two existing ones, so transitions are recomputed for
    every pull request in a batch, and those that are no longer valid are deleted.
    """
    statuses_table = VersionedTable(
        folder / "statuses", ["record_id", "updated_at"], num_buckets
    )
    transitions_table = VersionedTable(
        folder / "transitions", ["record_id", "changed_at"]
    )

    def read_snapshots(read: Callable[[str], DataFrame]) -> DataFrame:
        return history.extract_pull_request_statuses(read(PULL_REQUESTS.table))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        current_records.take(batch_df, label)
        _, updates_df = statuses_table.read_upsert(label)
        affected_ids_df = updates_df.select("record_id").distinct()
        history_df = join_totals(
            statuses_table.read(near=updates_df), affected_ids_df, "record_id", "semi"
        )
        upsert_once(
            transitions_table,
            history.with_previous_status(history_df),
            label,
            "from_status = to_status",
        )

    current_records = CurrentRecords(feed, read_snapshots, statuses_table, ["status"])
    return StreamJob(
        current_records.stream(), folder, process_batch, transitions_table.read
    )
