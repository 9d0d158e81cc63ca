"""CLI entry point: ``python -m wattledger --help``."""

import sys

from wattledger.cli import main

sys.exit(main())
