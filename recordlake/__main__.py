"""Entry point for ``python -m recordlake`` and ``spark-submit``."""

from recordlake.cli import main

if __name__ == "__main__":
    main()
