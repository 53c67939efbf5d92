"""Run a corpus job with ``python -m musterbook.llm``. This file can also be passed to ``spark-submit``."""

import sys

from musterbook.cli import main
from musterbook.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
