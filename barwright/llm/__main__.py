"""Run a corpus job: ``python -m barwright.llm JOB DATA_DIR``."""

import sys

from barwright.cli import main
from barwright.llm import jobs
from barwright.plans import catalog

if __name__ == "__main__":
    sys.exit(main(offered=catalog.discover_jobs([jobs])))
