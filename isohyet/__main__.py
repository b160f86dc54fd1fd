"""Entry point for ``python -m isohyet`` and ``spark-submit``."""

import sys

from isohyet.cli import main

sys.exit(main())
