"""CLI entry point for ``python -m embergrid`` and ``spark-submit embergrid/__main__.py``."""

import sys

from embergrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
