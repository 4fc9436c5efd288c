"""Entry point for ``python -m roadworthy`` and for ``spark-submit``."""

import sys

from roadworthy.cli import main

if __name__ == "__main__":
    sys.exit(main())
