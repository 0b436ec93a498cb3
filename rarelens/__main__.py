"""Entry point for ``python -m rarelens``; this file can also be passed to ``spark-submit``."""

from rarelens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
