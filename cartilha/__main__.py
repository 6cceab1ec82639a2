"""Entry point for ``python -m cartilha`` and ``spark-submit``."""

from cartilha.cli import main

raise SystemExit(main())
