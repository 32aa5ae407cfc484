"""CLI entry point for ``python -m tabwright`` and ``spark-submit``."""

from tabwright.cli import main

raise SystemExit(main())
