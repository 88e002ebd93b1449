"""CLI entry point for ``python -m rosterlake`` and ``spark-submit``."""

import sys

from rosterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
