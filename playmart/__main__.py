"""CLI entry point for ``python -m playmart`` and ``spark-submit``."""

import sys

from playmart.cli import main

sys.exit(main())
