"""Entry point for ``python -m repo_pulse`` and spark-submit."""

import sys

from repo_pulse.cli import main

sys.exit(main())
