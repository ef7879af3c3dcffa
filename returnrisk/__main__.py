"""Entry point for ``python -m returnrisk`` and for ``spark-submit``."""

from returnrisk.cli import main

if __name__ == "__main__":
    main()
