"""CLI entry point: run ``python -m boardcast`` or pass this file to ``spark-submit``."""

import sys

from boardcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
