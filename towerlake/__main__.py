"""CLI entry point. Run ``python -m towerlake`` or pass this file to ``spark-submit``."""

import sys

from towerlake.cli import main

sys.exit(main())
