"""Entry point for ``python -m gablework`` and ``spark-submit``."""

from gablework.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
