"""CLI entry point, also used as the application file for spark-submit."""

import sys

from watchlake.cli import main

sys.exit(main())
