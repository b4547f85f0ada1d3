"""Ingestion of pull request sizes, which the host returns for only one pull request at a time.

No high-water mark applies. A response is loaded if the stored details of its pull request are
missing, or are older than both the pull request and the response.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from repo_pulse.entities import PULL_REQUEST_DETAILS, PULL_REQUESTS
from repo_pulse.functions.payload import text, time, with_fields
from repo_pulse.models import marts, staging
from repo_pulse.sources.raw_store import LoadRun, RawStore
from repo_pulse.sources.storage import materialize, resolve_work_folder

log = logging.getLogger(__name__)

TABLES = (PULL_REQUESTS, PULL_REQUEST_DETAILS)
OUTCOME = """CASE WHEN data IS NULL THEN 'no_response'
    WHEN details_status = 'missing' OR response_updated_at > details_updated_at THEN 'appended'
    ELSE 'not_newer' END AS outcome"""


def load_details(responses: DataFrame, store: RawStore, run: LoadRun) -> DataFrame:
    """Append the latest usable response for each pull request with missing or stale details.

    Returns a row for each of those pull requests: its ``outcome``, the data stored for it, and its
    status before and after. Those that are not ``fresh`` afterwards still need fetching.
    """
    store.create(TABLES).check_schema(PULL_REQUEST_DETAILS)
    pull_requests = staging.stage_fields(store.read(PULL_REQUESTS), PULL_REQUESTS)
    outcomes = (
        _build_pull_request_sizes(pull_requests, store.read(PULL_REQUEST_DETAILS))
        .filter("details_status != 'fresh'")
        .join(get_latest_usable_responses(responses), "record_id", "left")
        .selectExpr(
            "record_id",
            "repo_id",
            "updated_at",
            "details_status AS status_before",
            OUTCOME,
            "response_id",
            "data",
        )
    )
    outcomes = materialize(outcomes, resolve_work_folder(store.spark, "details"))
    new_details = outcomes.filter("outcome = 'appended'")
    if appended_count := new_details.count():
        store.append(PULL_REQUEST_DETAILS, new_details, run)
    log.info("%s: appended %d rows", PULL_REQUEST_DETAILS.table, appended_count)

    affected_details = store.read(PULL_REQUEST_DETAILS).join(
        outcomes, "record_id", "left_semi"
    )
    return (
        _build_pull_request_sizes(outcomes.drop("data"), affected_details)
        .join(
            store.read_run(PULL_REQUEST_DETAILS, run).drop("repo_id"),
            "record_id",
            "left",
        )
        .selectExpr(
            *"record_id repo_id status_before outcome response_id data loaded_at batch_id".split(),
            "details_status AS status_after",
            "lines_changed",
        )
    )


def get_latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per pull request, by ``updated_at`` then ``fetched_at``.

    A response is *usable* if its status is 200 and its body is one JSON object with an id.
    """
    bodies = responses.filter("status = 200").selectExpr(
        "response_id", "fetched_at", "body AS data"
    )
    fields = {"record_id": text("id"), "response_updated_at": time("updated_at")}
    latest_first = map(
        desc, ("response_updated_at", "fetched_at", "response_id", "data")
    )
    rank = row_number().over(Window.partitionBy("record_id").orderBy(*latest_first))
    return (
        with_fields(bodies, fields)
        .filter("record_id IS NOT NULL")
        .withColumn("rank", rank)
        .filter("rank = 1")
        .select("record_id", "response_id", "response_updated_at", "data")
    )


def _build_pull_request_sizes(
    pull_requests: DataFrame, raw_details: DataFrame
) -> DataFrame:
    return marts.build_pull_request_sizes(
        pull_requests, staging.stage(raw_details, PULL_REQUEST_DETAILS)
    )
