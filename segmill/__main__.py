"""CLI entry point for ``python -m segmill`` and ``spark-submit``."""

import sys

from segmill.cli import main

sys.exit(main())
