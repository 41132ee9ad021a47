"""Entry point for ``python -m factorloom`` and application file for ``spark-submit``."""

from factorloom.cli import main

if __name__ == "__main__":
    main()
