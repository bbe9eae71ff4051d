"""CLI entry point, run as `python -m martloom` or as the spark-submit application file."""

import sys

from martloom.cli import main

sys.exit(main())
