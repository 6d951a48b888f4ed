"""Command-line entry point for corpus jobs."""

import sys

from visitcast.cli import get_module_jobs, main
from visitcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=get_module_jobs(jobs)))
