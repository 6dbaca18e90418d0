"""Run a job with ``python -m tallyroad``, or pass this file to ``spark-submit``."""

from tallyroad.cli import main

main()
