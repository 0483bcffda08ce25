"""Entry point for ``python -m chartsift`` and ``spark-submit``."""

import sys

from chartsift.cli import main

sys.exit(main())
