"""CLI entry point for ``python -m hearthrisk`` and ``spark-submit``."""

from hearthrisk.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
