"""Entry point for ``python -m driftless`` and ``spark-submit``."""

import sys

from driftless.cli import main

if __name__ == "__main__":
    sys.exit(main())
