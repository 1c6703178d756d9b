"""CLI entry point: `python -m molinete --help`."""

import sys

from molinete.cli.parser import main

if __name__ == "__main__":
    sys.exit(main())
