"""Generate random input tables with a high rate of edge cases.

All data is synthetic, and malformed payloads are intentional. IDs and timestamps are drawn from
small pools so that ties, duplicates and period boundaries occur often.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.builders import at, page, repository, response, row

ABSENT = object()

LOAD_TIMES = (
    "2024-06-03",
    "2025-01-01",
    "2025-07-07 03:00",
    "2025-07-07 23:59",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2026-02-02",
    "2026-03-09",
)
BOUNDARY_TIMES = (
    "2022-12-31T23:59:59Z",
    "2023-01-01T00:00:00Z",
    "2023-01-01T00:30:00+01:00",
    "2024-02-14T23:59:59Z",
    "2024-02-15T00:00:00Z",
    "2024-02-29T12:00:00.5Z",
    "2025-03-30T01:30:00Z",
    "2025-03-31T23:30:00-02:00",
    "2025-12-14T23:59:59.999999Z",
    "2025-12-15T00:00:00Z",
    "2025-12-31T23:59:59Z",
    "2026-01-01T00:00:00Z",
    "2026-02-28T23:59:59Z",
    "2026-03-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "1970-01-01T00:00:00Z",
)
LATE_TIMES = (
    "2026-03-15T12:00:00Z",
    "2026-03-15T12:00:01Z",
    "2031-05-05T05:05:05Z",
    "unknown",
)
BAD_TIMES = (
    "",
    "2025-02-30T00:00:00Z",
    "2025-01-01",
    "2025-01-01 10:00:00Z",
    "2025-01-01T10:00:00",
    "2025-01-01T24:00:00Z",
    "2025-01-01T10:00:00Z\n",
    "17/05/2024 09:30",
    1700000000,
    {"date": "2025-01-01T00:00:00Z"},
    None,
    ABSENT,
)
BAD_COUNTS = (
    "7",
    "007",
    -1,
    2.5,
    3.0,
    "",
    " 4",
    "n/a",
    10**18,
    True,
    {"n": 1},
    None,
    ABSENT,
)
TITLES = (
    "Crash",
    "[cli] crash",
    "[]",
    '{"a":1}',
    'say "größer"\n\\ 缓存 🐛',
    "",
    5,
    ["x"],
    None,
)
LABELS = (
    "bug",
    " Bug ",
    "BUG",
    "docs",
    "question",
    "ÜBER",
    "über",
    "🐛",
    "[x]",
    "",
    " ",
    7,
    None,
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by table name."""
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_commits": self.raw_rows(self.commit, [f"c{n}" for n in range(300)]),
            "raw_pull_requests": self.raw_rows(self.pull_request, range(900, 1300)),
            "raw_issues": self.raw_rows(self.issue, range(900, 1200)),
            "raw_pull_request_details": self.raw_rows(self.details, range(950, 1350)),
            "api_pages": [self.page() for _ in range(250)],
            "repositories": [
                repository(n, self.choice(["acme", "Acme", "zeta"]), archived=n == 3)
                for n in (1, 2, 3, 4, 5, 6, 7, 10, 11, 40)
            ],
            "api_detail_responses": [self.response(number) for number in range(600)]
            * 2,
        }

    def mostly(
        self, default: object, alternatives: tuple, alternative_rate: float = 0.15
    ) -> object:
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def time(self, since: str = "2025-02-20", days: int = 330) -> object:
        timestamp = at(since) + timedelta(minutes=self.randrange(days * 24 * 60))
        valid_time = self.mostly(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", BOUNDARY_TIMES, 0.2)
        return self.mostly(self.mostly(valid_time, BAD_TIMES, 0.1), LATE_TIMES, 0.01)

    def account(self) -> object:
        user_id = self.choice([7, self.randrange(1, 15), self.randrange(1, 130)])
        login = "AbBOTt" if user_id % 17 == 0 else f"person{user_id}"
        user_type = "Bot" if user_id % 13 == 10 else "User"
        account = {
            "id": self.mostly(user_id, (str(user_id), None, ABSENT, [user_id]), 0.1),
            "login": self.mostly(
                login, (login.upper(), "émile", "\U0001f600", "￮", ABSENT)
            ),
            "type": self.mostly(user_type, ("bot", None, ABSENT), 0.1),
        }
        return self.mostly(account, (None, {}, "ghost", [account], ABSENT), 0.1)

    def commit(self, sha: object) -> dict:
        parents = [
            {"sha": f"c{self.randrange(330)}"}
            for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        email = f"{self.choice(['', ' '])}{self.choice('mM')}{self.randrange(250)}@mail.example"
        return {
            "sha": self.mostly(sha, (None, "c1"), 0.03),
            "commit": {
                "author": {
                    "email": self.mostly(email, ("", " ", None)),
                    "date": self.time(),
                },
                "committer": self.mostly(
                    {"date": self.time()}, (None, "", ABSENT), 0.05
                ),
            },
            "author": self.account(),
            "parents": self.mostly(
                parents, ([], None, ABSENT, {"sha": "c1"}, [None, 5], "[1,2]")
            ),
        }

    def work_item(self, record_id: object) -> dict:
        return {
            "id": record_id,
            "number": self.mostly(record_id, (None, 1, "1", ABSENT), 0.05),
            "state": self.mostly(
                self.choice(["open", "closed"]), ("Open", None, ABSENT)
            ),
            "user": self.account(),
            "created_at": self.time(),
            "updated_at": self.mostly(self.time(), ("2025-05-05T05:05:05Z",), 0.3),
            "closed_at": self.choice([None, self.time(), self.time("2025-05-29", 5)]),
        }

    def pull_request(self, record_id: object) -> dict:
        return {
            **self.work_item(record_id),
            "draft": self.mostly(
                False, (True, "true", "TRUE", 1, None, ABSENT, {}), 0.2
            ),
            "merged_at": self.mostly(self.time(), (None,), 0.3),
            "merge_commit_sha": self.mostly(
                f"c{self.randrange(330)}", ("C1", "c1", None)
            ),
            "commits": self.mostly(3, BAD_COUNTS, 0.5),
        }

    def issue(self, record_id: object) -> dict:
        labels = [
            self.mostly(
                {"name": self.choice(LABELS), "color": "ff"},
                (None, "bug", {"name": {}}),
            )
            for _ in range(self.randrange(4))
        ]
        return {
            **self.work_item(record_id),
            "title": self.choice(TITLES),
            "body": self.choice(
                [None, 'see "pull_request": 1', {"pull_request": None}]
            ),
            "comments": self.mostly(2, BAD_COUNTS, 0.3),
            "labels": self.mostly(
                labels, (None, ABSENT, "bug", "[]", {"name": "bug"}, 3)
            ),
        }

    def details(self, record_id: object) -> dict:
        fields = ("additions", "deletions", "changed_files", "commits")
        sizes = (0, 1, 9, 10, 90, 99, 900, 999, 10**18 - 1)
        counts = {
            field: self.mostly(self.choice(sizes), BAD_COUNTS) for field in fields
        }
        return {"id": record_id, "updated_at": self.time(), **counts}

    def text(self, value: object) -> str:
        json_options = self.choice([{"separators": (",", ":")}, {}, {"indent": 1}])
        text = json.dumps(
            _drop_absent(value), ensure_ascii=self.random() < 0.5, **json_options
        )
        edge_cases = (f" \n{text}\n", f"[{text}]", "{}", "null", "7")
        malformed = (
            text[: len(text) // 2],
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            "",
        )
        return self.mostly(text, edge_cases + malformed, 0.08)

    def raw_rows(self, make_payload, record_ids) -> list[dict]:
        rows = []
        for record_id in record_ids:
            repo_id = self.choice([1, 1, 1, self.randrange(1, 30)])
            payload = None
            for _ in range(self.choice([1, 1, 2, 3, 7])):
                payload = (
                    payload
                    if payload and self.random() < 0.3
                    else self.text(make_payload(record_id))
                )
                raw_row = row(
                    payload,
                    self.choice(LOAD_TIMES),
                    self.mostly(repo_id, (2, 10), 0.05),
                    record_id,
                )
                raw_row["batch_id"] = self.mostly(
                    raw_row["batch_id"], ("another run",), 0.05
                )
                rows += [raw_row] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def page(self) -> dict:
        entity = self.mostly(
            self.choice(["commits", "pull_requests", "issues"]), ("stars",), 0.03
        )
        body = self.text([self.element(entity) for _ in range(self.randrange(6))])
        errors = ('{"message": "API Rate Limit exceeded"}', "<html>", None)
        return page(
            entity,
            self.mostly(body, errors),
            self.choice(["2026-03-11", "2026-03-11 23:59:59.999999", "2026-03-12"]),
            listing_id=self.randrange(2),
            repo_id=self.choice([1, 2, 5, 6, 12, 50, 51]),
            page_no=self.choice([1, 1, 2, 3, 6]),
            status=self.mostly(200, (403, 403, 500, None), 0.2),
        )

    def response(self, number: int) -> dict:
        record_id = self.mostly(
            self.randrange(880, 1320), (None, ABSENT, {"n": 1}), 0.1
        )
        return response(
            number,
            self.mostly(
                self.text(self.details(record_id)), ('{"message": "Not Found"}', None)
            ),
            self.choice(["2026-03-11", "2026-03-13"]),
            status=self.mostly(200, (403, 404, None)),
        )

    def element(self, entity: str) -> object:
        record_id = self.mostly(
            self.randrange(1150, 1230), (None, ABSENT, {"n": 1}), 0.1
        )
        recent_time = self.time("2026-02-15", 25)
        if entity == "commits":
            element = self.commit(f"c{self.randrange(280, 340)}")
            element["commit"]["committer"] = {"date": recent_time}
        elif entity == "issues":
            pr_marker = self.mostly(ABSENT, (None, {"url": "x"}), 0.2)
            element = {
                **self.issue(record_id),
                "updated_at": recent_time,
                "pull_request": pr_marker,
            }
        else:
            element = {**self.pull_request(record_id), "updated_at": recent_time}
        return self.mostly(
            element, (None, 5, [element], '{"id": 1, "sha": "c1"}', {}), 0.1
        )


def _drop_absent(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: _drop_absent(child)
            for key, child in value.items()
            if child is not ABSENT
        }
    if isinstance(value, list):
        return [_drop_absent(child) for child in value]
    return value
