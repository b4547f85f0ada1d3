"""Issue label parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from repo_pulse.functions.payload import member_text_sql


def extract_label_names(labels_col: str) -> Column:
    """Extract the distinct names from a JSON array of labels, trimmed and lowercased.

    Null and empty names are dropped. Non-array input returns an empty array, never null.
    """
    elements = f"try_cast(try_parse_json({labels_col}) AS array<variant>)"
    names = (
        f"transform({elements}, item -> lower(trim({member_text_sql('item', 'name')})))"
    )
    return expr(
        f"coalesce(array_distinct(filter({names}, name -> name != '')), array())"
    )
