"""Entry point for `python -m starward` and spark-submit."""

import sys

from starward.cli import main

if __name__ == "__main__":
    sys.exit(main())
