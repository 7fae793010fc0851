"""CLI entry point for ``python -m reelmill`` and ``spark-submit reelmill/__main__.py``."""

from reelmill.cli import main

if __name__ == "__main__":
    main()
