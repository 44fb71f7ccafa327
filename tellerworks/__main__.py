"""CLI entry point. Run with `python -m tellerworks`, or pass this file to `spark-submit`."""

import sys

from tellerworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
