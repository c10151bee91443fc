"""Run a job with ``python -m meterfold``, or pass this file to ``spark-submit``."""

import sys

from meterfold.cli import main

sys.exit(main())
