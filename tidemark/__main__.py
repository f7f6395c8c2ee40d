"""Entry point for `python -m tidemark` and application file for `spark-submit`."""

import sys

from tidemark.cli import main

if __name__ == "__main__":
    sys.exit(main())
