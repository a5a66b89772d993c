"""Entry point for ``python -m threadmill`` and ``spark-submit``."""

import sys

from threadmill.cli import main

sys.exit(main())
