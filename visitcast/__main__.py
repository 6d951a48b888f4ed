"""Entry point for running jobs with ``python -m visitcast`` or ``spark-submit``."""

import sys

from visitcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
