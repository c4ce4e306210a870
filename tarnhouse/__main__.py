"""CLI entry point for `python -m tarnhouse` and `spark-submit tarnhouse/__main__.py`."""

from tarnhouse.cli import main

raise SystemExit(main())
