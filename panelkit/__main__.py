"""Entry point for ``python -m panelkit`` and ``spark-submit``."""

from panelkit.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
