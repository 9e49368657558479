"""Entry point for ``python -m modelkeel`` and ``spark-submit``."""

from modelkeel.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
