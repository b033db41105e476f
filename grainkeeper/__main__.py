"""Entry point for ``python -m grainkeeper`` and ``spark-submit``."""

from grainkeeper.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
