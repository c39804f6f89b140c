"""Entry point for ``python -m tillwatch`` and ``spark-submit``."""

import sys

from tillwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
