"""Entity types fetched from the code host."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A record type and its ingestion rules.

    Attributes:
        name: The entity name used in landed pages.
        id_path: The payload field that identifies a record across repositories.
        date_path: The payload field that is compared with the high-water mark.
        account_path: The payload object that describes the author's account.
        keeps_undated: Whether an item without a date is loaded.
        stray_key: A top-level key that marks an item as belonging to another entity.
    """

    name: str
    id_path: str = "id"
    date_path: str = "updated_at"
    account_path: str = "user"
    keeps_undated: bool = True
    stray_key: str | None = None

    @property
    def table(self) -> str:
        """The name of the raw table that holds the entity's snapshots."""
        return f"raw_{self.name}"


COMMITS = Entity(
    "commits", id_path="sha", date_path="commit.committer.date", account_path="author"
)
PULL_REQUESTS = Entity("pull_requests", keeps_undated=False)
ISSUES = Entity("issues", stray_key="pull_request")
PULL_REQUEST_DETAILS = Entity("pull_request_details")

# Entities fetched from list endpoints, in load order.
ENTITIES = (COMMITS, PULL_REQUESTS, ISSUES)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)
