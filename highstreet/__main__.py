"""Entry point for ``python -m highstreet`` and spark-submit."""

import sys

from highstreet.cli import main

if __name__ == "__main__":
    sys.exit(main())
