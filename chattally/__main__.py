"""Entry point for ``python -m chattally`` and for ``spark-submit``."""

from chattally.cli import main

if __name__ == "__main__":
    main()
