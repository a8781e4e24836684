"""CLI entry point for `python -m coverbook` and `spark-submit`."""

import sys

from coverbook.cli import main

sys.exit(main())
