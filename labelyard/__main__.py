"""Entry point for `python -m labelyard` and for `spark-submit`."""

import sys

from labelyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
