"""Entry point for ``python -m epitally`` and for ``spark-submit``."""

from epitally.cli import main

if __name__ == "__main__":
    main()
