"""Run a job with ``python -m prepwright``, or pass this file to ``spark-submit``."""

from prepwright.cli import main

main()
