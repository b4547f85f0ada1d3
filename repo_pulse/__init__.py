"""PySpark analytics for commits, pull requests and issues across many code repositories."""

from repo_pulse.session import build_session
from repo_pulse.settings import Settings

__all__ = ["Settings", "build_session"]
