"""Entry point for ``python -m facetide`` and ``spark-submit``."""

from facetide.cli import main

if __name__ == "__main__":
    main()
