"""CLI entry point: run `python -m scene_ledger`, or pass this file to spark-submit."""

import sys

from scene_ledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
