"""Entry point for ``python -m mailtally`` and ``spark-submit``."""

import sys

from mailtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
