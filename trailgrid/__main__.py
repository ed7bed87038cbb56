"""Entry point for ``python -m trailgrid`` and ``spark-submit``."""

from trailgrid.cli import main

if __name__ == "__main__":
    main()
