"""Author account fields and bot detection."""

from __future__ import annotations

from repo_pulse.functions.payload import Field, text

# Bots are detected by the host's account type or a case-insensitive substring match on the
# login. The substring match also flags logins such as "Abbott".
HAS_BOT_TYPE = "author_type = 'Bot'"
HAS_BOT_LOGIN = "author_login RLIKE '(?i)bot'"

# The flag is null if neither condition is true and at least one is null.
IS_BOT = f"({HAS_BOT_TYPE} OR {HAS_BOT_LOGIN})"


def build_author_fields(path: str) -> dict[str, Field]:
    """Build the id, login and type fields for the account object at ``path``."""
    return {f"author_{key}": text(f"{path}.{key}") for key in ("id", "login", "type")}
